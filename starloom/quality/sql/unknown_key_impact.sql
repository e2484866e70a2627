SELECT
    dimension, key_value,
    count(*) AS line_count,
    coalesce(sum(sls_sales), 0)::BIGINT AS revenue,
    min(sls_order_dt) AS first_order,
    max(sls_order_dt) AS last_order
FROM (
    SELECT 'dim_customers' AS dimension, sls_cust_id::VARCHAR AS key_value, sls_sales, sls_order_dt
    FROM silver_sales
    ANTI JOIN dim_customers ON customer_id = sls_cust_id
    UNION ALL
    SELECT 'dim_products', upper(rtrim(sls_prd_key, ' ')), sls_sales, sls_order_dt
    FROM sales_with_products
    WHERE product_key IS NULL
)
WHERE key_value IS NOT NULL
GROUP BY ALL
