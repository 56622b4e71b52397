WITH RECURSIVE steps AS (
    SELECT DISTINCT geo_id AS outer_id, related_geo_id AS inner_id
    FROM geography_relationships
    WHERE relationship_type = 'Contains' AND geo_id <> related_geo_id
),
paths AS (
    SELECT [outer_id, inner_id] AS places FROM steps
    UNION ALL
    SELECT list_append(places, inner_id)
    FROM paths
    JOIN steps ON outer_id = places[-1]
    WHERE NOT list_contains(places, inner_id)
)
SELECT places[1] AS ancestor_id, places[-1] AS geo_id, CAST(min(len(places)) - 1 AS INTEGER) AS hops
FROM paths
GROUP BY ALL
