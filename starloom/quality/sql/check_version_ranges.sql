SELECT
    prd_id, prd_key, prd_start_dt::DATE AS start_date, prd_end_dt::DATE AS source_end, rebuilt_end,
    CASE
        WHEN source_end < start_date THEN 'inverted'
        WHEN source_end IS NOT DISTINCT FROM rebuilt_end THEN NULL
        WHEN source_end IS NULL THEN 'left_open'
        WHEN rebuilt_end IS NULL THEN 'closed_current'
        ELSE if(source_end > rebuilt_end, 'overlap', 'gap')
    END AS issue
FROM validity_end_date
WHERE issue IS NOT NULL
