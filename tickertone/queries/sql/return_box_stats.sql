-- uses: sentiment_quintiles
WITH fenced AS (
    SELECT target_type, quintile, target_return AS x, quantile_cont(x, 0.25) OVER box AS q1,
           quantile_cont(x, 0.5) OVER box AS q2, quantile_cont(x, 0.75) OVER box AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-12 AND q3 + 1.5 * (q3 - q1) + 1e-12 AS inside
    FROM sentiment_quintiles
    WINDOW box AS (PARTITION BY target_type, quintile)
)
SELECT target_type, quintile, count(*) AS row_count, q1, q2, q3, least(q1, min(x) FILTER (inside)) AS whisker_low,
       greatest(q3, max(x) FILTER (inside)) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_rows
FROM fenced
GROUP BY target_type, quintile, q1, q2, q3
