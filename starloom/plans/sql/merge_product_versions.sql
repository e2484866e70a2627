WITH winners AS (
    SELECT DISTINCT ON (prd_id) * EXCLUDE (delivered_at)
    FROM crm_prd_increments
    WHERE prd_id IS NOT NULL
    ORDER BY delivered_at DESC, prd_key NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST,
        prd_start_dt NULLS FIRST
), merged AS (
    SELECT * FROM crm_prd_info ANTI JOIN winners USING (prd_id)
    UNION ALL
    SELECT * FROM winners
)
SELECT
    prd_id,
    translate(v.prd_key[:5], '-', '_') AS cat_id,
    v.prd_key[7:] AS prd_key,
    prd_nm,
    coalesce(v.prd_cost, 0) AS prd_cost,
    coalesce(label, 'n/a') AS prd_line,
    v.prd_start_dt::DATE AS prd_start_dt,
    lead(v.prd_start_dt::DATE) OVER versions - 1 AS prd_end_dt
FROM merged AS v
LEFT JOIN product_line_codes ON code = upper(trim(v.prd_line, ' '))
WINDOW versions AS (
    PARTITION BY upper(rtrim(v.prd_key, ' '))
    ORDER BY v.prd_start_dt NULLS FIRST, prd_id NULLS FIRST, v.prd_key NULLS FIRST, prd_nm NULLS FIRST,
        v.prd_cost NULLS FIRST, v.prd_line NULLS FIRST
)
