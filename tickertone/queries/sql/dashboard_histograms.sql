WITH points AS (
    SELECT unnest(['ALL', ticker]) AS view_name, sentiment_mean AS x FROM feature_rows
), grid AS (
    SELECT view_name, if(min(x) = max(x), 0.5, 0)::DOUBLE AS margin, min(x) - margin AS lo, max(x) + margin AS hi,
           unnest(range(50))::INT AS bin_no
    FROM points
    GROUP BY view_name
)
SELECT view_name, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start, lo + (bin_no + 1) * (hi - lo) / 50 AS bin_end,
       count(*) FILTER (least(floor((x - lo) / (hi - lo) * 50), 49) = bin_no) AS row_count
FROM grid JOIN points USING (view_name)
GROUP BY ALL
