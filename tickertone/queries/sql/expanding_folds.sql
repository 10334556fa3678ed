-- uses: chronological_split
SELECT model_scope, fold_no, sample_id, if(row_no <= n - (4 - fold_no) * (n // 4), 'fit', 'check') AS fold_role
FROM (
    SELECT *, unnest([1, 2, 3]) AS fold_no
    FROM (SELECT *, count(*) OVER (PARTITION BY model_scope) AS n FROM chronological_split WHERE split_name = 'train')
)
WHERE n >= 4 AND row_no <= n - (3 - fold_no) * (n // 4)
