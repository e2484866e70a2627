SELECT
    fact.*, product_number, product_name, customer_id, customer_number,
    product.product_key IS NULL AS missing_product,
    customer.customer_key IS NULL AS missing_customer
FROM fact_sales AS fact
LEFT JOIN dim_products AS product USING (product_key)
LEFT JOIN dim_customers AS customer USING (customer_key)
WHERE missing_product OR missing_customer
