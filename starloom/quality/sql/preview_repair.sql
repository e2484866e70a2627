SELECT DISTINCT raw.sls_sales AS old_sls_sales, sls_quantity, raw.sls_price AS old_sls_price, sls_sales, sls_price
FROM clean_sales_lines
WHERE delivered_at IS NULL
    AND (least(raw.sls_sales, sls_quantity, raw.sls_price) > 0 AND raw.sls_sales = sls_quantity::BIGINT * raw.sls_price)
        IS NOT TRUE
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
