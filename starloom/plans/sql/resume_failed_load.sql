WITH progress AS (
    SELECT
        *,
        count(*) FILTER (NOT delivered OR worst_chunk > 5) OVER so_far AS strict_failures,
        count(*) FILTER (NOT delivered OR worst_chunk > 10) OVER so_far AS usual_failures
    FROM extract_counts
    WINDOW so_far AS (ORDER BY load_order)
), runs AS (
    SELECT 1 AS run_no, *, strict_failures AS failures FROM progress
    UNION ALL
    SELECT 2, *, usual_failures FROM progress
)
SELECT
    run_no,
    table_name,
    CASE
        WHEN run_no = 2 AND strict_failures = 0 THEN 'kept'
        WHEN failures = 0 THEN 'loaded'
        WHEN lag(failures, 1, 0) OVER (PARTITION BY run_no ORDER BY load_order) = 0 THEN 'failed'
        ELSE 'skipped'
    END AS status,
    if(failures = 0, accepted, row_count) AS rows_visible
FROM runs
JOIN raw_row_counts USING (table_name)
