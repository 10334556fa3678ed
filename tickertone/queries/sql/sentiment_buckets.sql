SELECT sentiment_bucket, bucket_order, count(row_id) AS post_rows
FROM (VALUES ('Negative', 1), ('Neutral', 2), ('Positive', 3)) buckets(sentiment_bucket, bucket_order)
LEFT JOIN post_archive
  ON bucket_order = CASE WHEN sentiment < -0.05::DOUBLE THEN 1 WHEN sentiment > 0.05::DOUBLE THEN 3 ELSE 2 END
GROUP BY ALL
