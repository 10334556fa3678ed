WITH cut AS (
    SELECT line_id, raw_line, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS raw
    FROM legacy_lines
), fields AS (
    SELECT line_id,
           list_transform(raw, lambda x: nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM cut
    WHERE len(raw) = 10 AND array_to_string(raw, ',') = raw_line
)
SELECT line_id, f[1] AS ticker, date_trunc('hour', try_cast(f[2][:19] AS TIMESTAMP)) AS ts, f[3] AS text,
       try_cast(f[4] AS DOUBLE) AS sentiment, try_cast(f[5] AS BIGINT) AS post_count,
       try_cast(f[6] AS DOUBLE) AS open_price, try_cast(f[7] AS DOUBLE) AS high_price,
       try_cast(f[8] AS DOUBLE) AS low_price, try_cast(f[9] AS DOUBLE) AS close_price,
       try_cast(f[10] AS BIGINT) AS volume
FROM fields
WHERE f[1] IS NOT NULL AND try_cast(f[2][:19] AS TIMESTAMP) IS NOT NULL
  AND regexp_full_match(f[2], '[\d-]{10}( [\d:]{8} UTC|T[\d:]{8}(Z|\.\d{6}(\+0000)?))')
  AND len(list_filter(f[4:], lambda x: NOT regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))) = 0
  AND len(list_filter([f[5], f[10]], lambda x: try_cast(x AS DOUBLE) % 1 <> 0)) = 0
