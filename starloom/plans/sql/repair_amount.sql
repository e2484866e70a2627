SELECT sls_ord_num, raw.sls_sales, sls_quantity, raw.sls_price, sls_sales AS sales_amount
FROM clean_sales_lines
WHERE delivered_at IS NULL
