-- uses: sentiment_quintiles
SELECT target_type, quintile, ['Lowest', 'Low', 'Middle', 'High', 'Highest'][quintile] AS quintile_name,
       count(*) AS row_count, avg(target_direction) AS up_rate
FROM sentiment_quintiles
GROUP BY target_type, quintile
