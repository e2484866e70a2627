SELECT
    fact.*,
    year(order_date)::INT AS order_year,
    customer_id, country, marital_status, gender, birthdate,
    product_number, product_name, category, sub_category, product_line, product_cost
FROM fact_sales AS fact
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_products USING (product_key)
