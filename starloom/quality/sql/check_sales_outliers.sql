SELECT *,
    coalesce(abs(sls_quantity::BIGINT) > 100 * usual_quantity::BIGINT, false) AS odd_quantity,
    coalesce(sls_price > 0 AND (sls_price > 10 * usual_price OR usual_price > 10 * sls_price), false) AS odd_price
FROM (
    SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_sales, sls_quantity, sls_price,
        quantile_disc(sls_quantity, 0.5) FILTER (sls_quantity > 0) OVER product AS usual_quantity,
        quantile_disc(sls_price, 0.5) FILTER (sls_price > 0) OVER product AS usual_price
    FROM silver_sales
    WHERE sls_prd_key IS NOT NULL
    WINDOW product AS (PARTITION BY upper(rtrim(sls_prd_key, ' ')))
)
WHERE odd_quantity OR odd_price
