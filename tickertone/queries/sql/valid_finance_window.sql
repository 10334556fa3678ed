SELECT * FROM post_archive
WHERE ts >= TIMESTAMP '2024-06-01' AND volume > 0
  AND open_price + high_price + low_price + close_price + sentiment IS NOT NULL
