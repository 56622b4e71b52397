WITH counts AS (
    SELECT DISTINCT geo_id, variable, date, value
    FROM survey_series
    WHERE value IS NOT NULL AND variable NOT LIKE 'B90002%'
),
group_sums AS (
    SELECT 'geoId/' || geo_id[18:28] AS geo_id, variable, date, sum(value) AS summed, count(*) AS n_groups
    FROM counts
    WHERE regexp_full_match(geo_id, 'censusBlockGroup/[0-9]{12}')
    GROUP BY ALL
)
SELECT geo_id, variable, date, value AS published, summed, n_groups
FROM counts
JOIN group_sums USING (geo_id, variable, date)
WHERE abs(value - summed) > 0.5
