SELECT
    delivered_at::DATE AS delivery_date,
    count(*) AS line_count,
    count(*) FILTER (sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL) AS bad_dates,
    count(*) FILTER (raw.sls_sales IS DISTINCT FROM sls_sales OR raw.sls_price IS DISTINCT FROM sls_price) AS repaired,
    count(*) FILTER (delivered_at::DATE - sls_order_dt > 7) AS late_lines,
    count(*) - count(cst_id) AS unknown_customers
FROM clean_sales_lines
LEFT JOIN silver_customers ON cst_id = sls_cust_id
WHERE delivered_at IS NOT NULL
GROUP BY ALL
