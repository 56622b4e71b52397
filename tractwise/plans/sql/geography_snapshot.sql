SELECT table_name, kind, count(*) AS row_count, count(DISTINCT geo_id) AS place_count
FROM (
    SELECT 'geography_index' AS table_name, geo_level AS kind, geo_id FROM geography_index
    UNION ALL
    SELECT 'geography_characteristics', relationship_type, geo_id FROM geography_characteristics
    UNION ALL
    SELECT 'geography_relationships', relationship_type, geo_id FROM geography_relationships
)
GROUP BY table_name, kind
