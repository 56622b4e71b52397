WITH labels AS (
    SELECT variable,
           string_split(regexp_extract(variable_name, '(?s)^(.*)(, .*)$', 1), ' | ') AS levels,
           regexp_extract(variable_name, '(?s)^(.*)(, .*)$', 2) AS ending
    FROM survey_attributes
    WHERE contains(variable_name, ' | ') AND contains(variable_name, ', ')
),
tree AS (
    SELECT line.variable AS child, total.variable AS parent
    FROM labels line
    JOIN labels total
      ON total.ending = line.ending
     AND total.levels = CASE WHEN len(line.levels) = 2 AND line.levels[2] <> 'Total'
                             THEN [line.levels[1], 'Total']
                             ELSE array_pop_back(line.levels) END
),
counts AS (
    SELECT DISTINCT geo_id, variable, date, value FROM survey_series WHERE value IS NOT NULL
),
line_sums AS (
    SELECT geo_id, parent AS variable, date, sum(value) AS summed, count(*) AS n_children
    FROM counts
    JOIN tree ON counts.variable = child
    GROUP BY geo_id, parent, date
)
SELECT geo_id, variable, date, value AS published, summed, n_children
FROM counts
JOIN line_sums USING (geo_id, variable, date)
WHERE abs(value - summed) > 0.5
