WITH facts AS (
    SELECT geo_id, date, value,
           coalesce(string_split(string_split(variable_name, ' | ')[2], ', ')[1], 'null') AS category
    FROM survey_series
    WHERE regexp_matches(geo_id, '^(geoId|censusBlockGroup)/03901')
      AND variable LIKE 'B02001%' AND variable LIKE '%1YR'
),
cells AS (
    SELECT geo_id, date, unnest((SELECT list(DISTINCT category) FROM facts)) AS category
    FROM (SELECT DISTINCT geo_id, date FROM facts)
)
SELECT geo_id, date, category, CAST(dense_rank() OVER (ORDER BY category) AS INTEGER) AS column_no,
       sum(value) AS value
FROM cells
LEFT JOIN facts USING (geo_id, date, category)
GROUP BY geo_id, date, category
