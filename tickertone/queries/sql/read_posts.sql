SELECT hit_id, run_id, ticker, created_ts, date_trunc('hour', created_ts) AS ts,
       regexp_replace(replace(text, chr(10), ' '), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text,
       CASE WHEN scores IS NOT NULL THEN
           coalesce(list_filter(scores, lambda s: s.label = 'positive')[1].score, 0)
           - coalesce(list_filter(scores, lambda s: s.label = 'negative')[1].score, 0)
       END AS sentiment
FROM (
    SELECT DISTINCT *,
           try_cast(regexp_extract(created_at, '^.{19}(\.\d{1,6})?') AS TIMESTAMP) - to_minutes(CASE
               WHEN created_at[-6] IN ('+', '-')
               THEN try_cast(created_at[-6:-4] AS INT) * 60 + try_cast(created_at[-6] || created_at[-2:] AS INT)
               ELSE 0 END) AS created_ts
    FROM search_hits
    WHERE text <> '' AND regexp_full_match(
        created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?')
)
WHERE created_ts IS NOT NULL
