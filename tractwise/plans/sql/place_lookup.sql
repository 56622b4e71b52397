SELECT geo_id, geo_name, geo_level
FROM geography_index
WHERE geo_name ILIKE '%St. Varren%'
