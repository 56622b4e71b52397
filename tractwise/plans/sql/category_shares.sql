WITH lines AS (
    SELECT DISTINCT geo_id, date, variable, value, string_split(variable_name, ' | ') AS segments
    FROM survey_series
    WHERE value > 0 AND variable LIKE 'B02001%5YR'
),
categories AS (
    SELECT geo_id, date, lower(string_split(segments[2], ', ')[1]) AS category, sum(value) AS members
    FROM lines
    WHERE len(segments) = 2
    GROUP BY ALL
)
SELECT geo_id, date, CAST(count(*) AS INTEGER) AS n_categories, sum(members) AS people,
       first(category ORDER BY members DESC, category) AS largest_category,
       max(members) / sum(members) AS largest_share
FROM categories
WHERE category <> 'total'
GROUP BY geo_id, date
