SELECT *, greatest(1, ceil(5 * (row_number() OVER (ORDER BY sentiment_mean, sample_id) - 1)
                           / greatest(count(*) OVER () - 1, 1)))::INT AS quintile
FROM feature_rows
