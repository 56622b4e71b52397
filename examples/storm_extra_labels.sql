-- Per storm point, the markup labels that have no column of their own, folded back into one map.
SELECT item_number,
       any_value(relative_path) AS export,
       map_from_entries(collect_list(struct(label, text))) AS extras
FROM storm_points
LATERAL VIEW explode(properties) AS label, text
WHERE label ILIKE 'photo%'
GROUP BY item_number
