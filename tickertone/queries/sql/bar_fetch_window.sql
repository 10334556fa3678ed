-- uses: read_posts
SELECT *, (SELECT count(*) FROM price_bars
           WHERE local_start::DATE >= start_date AND local_start::DATE < end_date) AS bar_rows
FROM (
    SELECT run_id, min(ts) AS first_ts, max(ts) AS last_ts,
           greatest(min(ts), started_at - INTERVAL 700 DAY)::DATE AS start_date,
           max(ts)::DATE + 1 AS end_date,
           started_at - INTERVAL 700 DAY > min(ts) AS clamped
    FROM read_posts JOIN collection_runs USING (run_id)
    GROUP BY run_id, started_at
)
