WITH pairs AS (
    SELECT geo_id AS zip_id, related_geo_id AS tract FROM geography_relationships
    WHERE relationship_type = 'Overlaps'
    UNION
    SELECT related_geo_id, geo_id FROM geography_relationships
    WHERE relationship_type = 'Overlaps'
),
links AS (
    SELECT zip_id, tract, count(*) OVER (PARTITION BY tract) AS n_zips
    FROM pairs
    WHERE zip_id LIKE 'zip/%' AND regexp_full_match(tract, 'geoId/[0-9]{11}')
),
populations AS (
    SELECT DISTINCT geo_id AS tract, date, value
    FROM survey_series
    WHERE variable = 'B90001_001E_5YR' AND value IS NOT NULL
)
SELECT zip_id, date, count(*) AS n_tracts, sum(value / n_zips) AS population
FROM links
JOIN populations USING (tract)
GROUP BY zip_id, date
