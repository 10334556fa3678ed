SELECT 'ticker' AS menu, choice, (row_number() OVER (ORDER BY choice <> 'ALL', choice) - 1)::INT AS menu_position,
       count(*) AS row_count, least(count(*), 5000) AS shown_rows
FROM (SELECT unnest(['ALL', ticker]) AS choice FROM feature_rows)
GROUP BY choice
UNION ALL
SELECT 'scope', model_scope, row_number() OVER (ORDER BY model_scope)::INT, count(*), count(*)
FROM experiment_results WHERE split_name = 'test'
GROUP BY model_scope
