WITH published AS (
    SELECT DISTINCT geo_id, variable, date, value FROM survey_series WHERE value IS NOT NULL
)
SELECT later.geo_id, later.variable, later.date, later.value,
       earlier.date AS previous_date, earlier.value AS previous_value,
       later.value - earlier.value AS change,
       100 * (later.value - earlier.value) / nullif(earlier.value, 0) AS pct_change
FROM published later
ASOF JOIN published earlier
  ON later.geo_id = earlier.geo_id AND later.variable = earlier.variable AND later.date > earlier.date
