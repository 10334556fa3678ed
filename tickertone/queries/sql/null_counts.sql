SELECT column_name, null_count, row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS null_rank
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id))) FROM post_archive)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
