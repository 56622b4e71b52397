-- A county's poverty rate per year, pivoted out of its stored long table.
WITH counts AS (
    SELECT DISTINCT date, variable, value FROM survey_03901 WHERE geo_id = 'geoId/03901'
)
SELECT year(date) AS year, try_divide(poor, residents) AS share, round(100 * share, 1) AS pct_poor
FROM counts PIVOT (max(value) FOR variable IN ('B90003_001E_5YR' AS residents, 'B90003_002E_5YR' AS poor))
ORDER BY year
