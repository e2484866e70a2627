SELECT sls_ord_num, raw.sls_sales, sls_quantity, raw.sls_price, sls_price AS sales_price
FROM clean_sales_lines
WHERE delivered_at IS NULL
