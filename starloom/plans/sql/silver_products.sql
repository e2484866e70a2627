SELECT
    prd_id,
    translate(v.prd_key[:5], '-', '_') AS cat_id,
    v.prd_key[7:] AS prd_key,
    prd_nm,
    coalesce(v.prd_cost, 0) AS prd_cost,
    coalesce(label, 'n/a') AS prd_line,
    v.prd_start_dt::DATE AS prd_start_dt,
    rebuilt_end AS prd_end_dt
FROM validity_end_date AS v
LEFT JOIN product_line_codes ON code = upper(trim(v.prd_line, ' '))
