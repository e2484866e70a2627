SELECT *, count(*) AS row_count
FROM (
    SELECT 'dim_customers', customer_id::VARCHAR FROM dim_customers
    UNION ALL SELECT 'dim_products', upper(rtrim(product_number, ' ')) FROM dim_products
) AS members(dimension, key_value)
GROUP BY ALL
HAVING row_count > 1
