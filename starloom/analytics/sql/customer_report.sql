SELECT
    customer_key, customer_id, country,
    count(DISTINCT upper(rtrim(order_number, ' '))) AS orders,
    count(DISTINCT product_key) AS products,
    coalesce(sum(sales_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
    min(order_date) AS first_order,
    max(order_date) AS last_order,
    (DATE '2025-01-01' - last_order)::INT AS recency_days,
    revenue / nullif(orders, 0) AS average_order_value
FROM dim_customers
LEFT JOIN fact_sales USING (customer_key)
GROUP BY customer_key, customer_id, country
