-- uses: null_counts
WITH numbers AS (
    SELECT column_name, avg(v) AS mean_value, stddev_samp(v) AS std_value, list(v ORDER BY v) AS ranked
    FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (row_id, ticker, ts, text))::DOUBLE FROM post_archive)
          ON COLUMNS(*) INTO NAME column_name VALUE v)
    GROUP BY column_name
), texts AS (
    SELECT column_name, min(v) AS min_text, max(v) AS max_text
    FROM (UNPIVOT (SELECT ticker, ts::VARCHAR AS ts, text FROM post_archive)
          ON COLUMNS(*) INTO NAME column_name VALUE v)
    GROUP BY column_name
)
SELECT column_name, (SELECT count(*) FROM post_archive) - null_count AS value_count, null_count, mean_value, std_value,
       ranked[1] AS min_value, ranked[(len(ranked) + 1) // 4 + 1] AS p25, ranked[len(ranked) // 2 + 1] AS p50,
       ranked[(3 * len(ranked) - 1) // 4 + 1] AS p75, ranked[-1] AS max_value, min_text, max_text
FROM null_counts LEFT JOIN numbers USING (column_name) LEFT JOIN texts USING (column_name)
