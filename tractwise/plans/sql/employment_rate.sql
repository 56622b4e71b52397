WITH yearly AS (
    SELECT s.date,
           sum(s.value) FILTER (a.variable = 'B23025_001E_1YR') AS total,
           sum(s.value) FILTER (a.variable = 'B23025_004E_1YR') AS employed
    FROM survey_series s
    JOIN survey_attributes a USING (variable_name)
    WHERE regexp_matches(s.geo_id, '^(geoId|censusBlockGroup)/03901')
      AND a.variable IN ('B23025_001E_1YR', 'B23025_004E_1YR')
    GROUP BY s.date
)
SELECT date, total, employed, employed * 100 / nullif(total, 0) AS pct_employed
FROM yearly
ORDER BY date
