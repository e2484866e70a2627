SELECT * EXCLUDE (raw)
FROM clean_sales_lines
QUALIFY if(
    sls_ord_num IS NULL,
    delivered_at IS NULL,
    delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY upper(rtrim(sls_ord_num, ' ')))
)
