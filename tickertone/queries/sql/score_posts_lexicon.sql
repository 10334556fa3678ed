WITH hits AS (
    SELECT DISTINCT hit_id, regexp_extract_all(text, '[A-Za-z]+') AS words FROM search_hits WHERE text <> ''
), counts AS (
    SELECT hit_id, count_if(tone = 'positive') AS positive, count_if(tone = 'negative') AS negative
    FROM (SELECT hit_id, lower(unnest(words)) AS word FROM hits) JOIN tone_words USING (word)
    GROUP BY hit_id
)
SELECT hit_id, len(words)::INT AS word_count,
       coalesce(positive / word_count, 0) AS positive_score, coalesce(negative / word_count, 0) AS negative_score,
       1 - positive_score - negative_score AS neutral_score, positive_score - negative_score AS sentiment
FROM hits LEFT JOIN counts USING (hit_id)
