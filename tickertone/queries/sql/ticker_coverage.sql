SELECT ticker, count(*) AS post_rows, count(DISTINCT ts) AS ticker_hours, avg(sentiment) AS avg_sentiment,
       row_number() OVER (ORDER BY count(*) DESC, ticker)::INT AS coverage_rank, coverage_rank <= 12 AS is_top
FROM post_archive
GROUP BY ticker
