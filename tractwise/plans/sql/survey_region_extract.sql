SELECT regexp_extract(geo_id, '^(geoId|censusBlockGroup)/(03901|03903)', 2) AS county_code,
       geo_id, variable, variable_name, date, value
FROM survey_series
WHERE regexp_matches(geo_id, '^(geoId|censusBlockGroup)/(03901|03903)')
