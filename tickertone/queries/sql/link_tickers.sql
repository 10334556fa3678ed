SELECT post_id, ticker,
       EXISTS (FROM search_hits h WHERE h.post_id = m.post_id AND h.ticker = m.ticker) AS found_by_search
FROM (SELECT DISTINCT post_id, upper(unnest(regexp_extract_all(text, '\$[A-Za-z]+'))) AS ticker FROM search_hits) m
WHERE ticker IN (SELECT ticker FROM watchlist)
