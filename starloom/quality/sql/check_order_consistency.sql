SELECT
    upper(rtrim(sls_ord_num, ' ')) AS order_number,
    count(*) AS line_count,
    count(DISTINCT sls_cust_id) AS customers,
    count(DISTINCT sls_order_dt) AS order_dates,
    count(sls_prd_key) - count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS repeated_lines
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY ALL
HAVING customers > 1 OR order_dates > 1 OR repeated_lines > 0
