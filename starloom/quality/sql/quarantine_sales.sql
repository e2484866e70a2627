WITH current_products AS (
    SELECT upper(rtrim(prd_key, ' ')) AS number FROM silver_products WHERE prd_end_dt IS NULL
), checked AS (
    SELECT *, concat_ws(
        ',',
        if(sls_order_dt IS NULL, 'no_order_date', NULL),
        if(sls_order_dt > least(sls_ship_dt, sls_due_dt), 'date_order', NULL),
        if(least(sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::HUGEINT * sls_price, NULL, 'measures'),
        if(upper(rtrim(sls_prd_key, ' ')) IN (SELECT number FROM current_products), NULL, 'unknown_product'),
        if(sls_cust_id IN (SELECT cst_id FROM silver_customers), NULL, 'unknown_customer')
    ) AS reasons
    FROM silver_sales
)
SELECT * FROM checked WHERE reasons <> ''
