-- uses: read_posts read_bars
WITH priced AS (SELECT * FROM read_bars WHERE open_price IS NOT NULL AND close_price IS NOT NULL)
SELECT p.hit_id, p.ticker, p.ts, b.ts AS previous_ts, b.close_price AS previous_close,
       a.ts AS next_ts, a.open_price AS next_open
FROM read_posts p
ASOF LEFT JOIN priced b ON p.ticker = b.ticker AND p.ts >= b.ts
ASOF LEFT JOIN priced a ON p.ticker = a.ticker AND p.ts <= a.ts
