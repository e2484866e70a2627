SELECT
    grouping(order_year, country, category)::INT AS rolled_up,
    order_year, country, category,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(sales_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM sales_mart
GROUP BY CUBE (order_year, country, category)
HAVING line_count > 0
