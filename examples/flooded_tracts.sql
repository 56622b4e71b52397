-- The ten tracts with the most people in the 1% floodplain, with their names and block groups.
WITH groups AS (
    SELECT bgrp, max(CASE WHEN fp1_pop_c >= 0 THEN fp1_pop_c ELSE 0 END) AS people FROM floodplain GROUP BY bgrp
)
SELECT geo_id, geo_name, sum(people) AS people, array_join(sort_array(collect_set(right(bgrp, 1))), ', ') AS groups
FROM groups
JOIN geography_index ON geo_id = concat('geoId/', substring(bgrp, 1, 11))
GROUP BY ALL
ORDER BY people DESC, geo_id
LIMIT 10
