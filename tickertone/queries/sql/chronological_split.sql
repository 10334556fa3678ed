SELECT model_scope, sample_id, row_no,
       CASE WHEN row_no > rest THEN 'test' WHEN row_no > rest - ceil(rest / 4) THEN 'validation' ELSE 'train' END
           AS split_name
FROM (
    SELECT *, row_number() OVER (PARTITION BY model_scope ORDER BY ts, ticker, target_type, sample_id) AS row_no,
           count(*) OVER (PARTITION BY model_scope) AS n, n - ceil(n / 5) AS rest
    FROM (SELECT unnest(['combined', target_type]) AS model_scope, * FROM feature_rows)
)
