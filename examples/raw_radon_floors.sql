-- Read attributes straight from the raw pages, for one that the typed table lacks or has refused.
SELECT coalesce(upper(trim(feature.value:attributes.Loc_Code::string)), 'not given') AS floor,
       count(*) AS n_tests,
       max(try_variant_get(feature.value, '$.attributes.Final_Result', 'decimal(8, 1)')) AS highest
FROM radon_raw, LATERAL variant_explode(parse_json(body):features) AS feature
GROUP BY ALL
ORDER BY highest DESC NULLS LAST
