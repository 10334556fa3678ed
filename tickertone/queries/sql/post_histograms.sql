WITH points AS (
    SELECT 'sentiment' AS column_name, 60 AS bins, sentiment AS x FROM post_archive
    UNION ALL
    SELECT 'volume', 50, volume FROM post_archive
), grid AS (
    SELECT column_name, bins, if(min(x) = max(x), 0.5, 0)::DOUBLE AS margin,
           min(x) - margin AS lo, max(x) + margin AS hi, unnest(range(bins))::INT AS bin_no
    FROM points WHERE x IS NOT NULL
    GROUP BY column_name, bins
)
SELECT g.column_name, bin_no, lo + bin_no * (hi - lo) / g.bins AS bin_start,
       lo + (bin_no + 1) * (hi - lo) / g.bins AS bin_end,
       count(x) FILTER (least(floor((x - lo) / (hi - lo) * g.bins), g.bins - 1) = bin_no) AS post_rows
FROM grid g JOIN points USING (column_name)
GROUP BY ALL
