SELECT
    product_key, product_number, category,
    count(DISTINCT upper(rtrim(order_number, ' '))) AS orders,
    count(DISTINCT customer_key) AS customers,
    coalesce(sum(sales_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
    max(order_date) AS last_order,
    revenue / if(quantity > 0, quantity, NULL) AS average_price,
    rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS category_rank
FROM dim_products
LEFT JOIN fact_sales USING (product_key)
GROUP BY product_key, product_number, category
