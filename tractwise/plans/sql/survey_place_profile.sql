SELECT geo_id, date,
       sum(value) FILTER (variable = 'B90001_001E_5YR') AS population,
       sum(value) FILTER (variable = 'B90002_001E_5YR') AS median_income,
       100 * sum(value) FILTER (variable = 'B23025_004E_5YR')
           / nullif(sum(value) FILTER (variable = 'B23025_001E_5YR'), 0) AS pct_employed,
       100 * sum(value) FILTER (variable = 'B90003_002E_5YR')
           / nullif(sum(value) FILTER (variable = 'B90003_001E_5YR'), 0) AS pct_poor
FROM (SELECT DISTINCT geo_id, variable, date, value FROM survey_series)
WHERE variable IN ('B90001_001E_5YR', 'B90002_001E_5YR', 'B23025_001E_5YR', 'B23025_004E_5YR',
                   'B90003_001E_5YR', 'B90003_002E_5YR')
GROUP BY geo_id, date
