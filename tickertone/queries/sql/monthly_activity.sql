SELECT date_trunc('month', ts)::DATE AS month_start, count(*) AS post_rows, avg(sentiment) AS avg_sentiment,
       count(DISTINCT ticker) AS ticker_count
FROM post_archive WHERE ts >= TIMESTAMP '2024-06-01'
GROUP BY month_start
