SELECT
    category,
    order_date,
    coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
    (sum(revenue) OVER (PARTITION BY category ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT
        AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY category ORDER BY order_date RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT
        AS revenue_28d,
    revenue_28d / 28 AS daily_average_28d
FROM sales_mart
WHERE order_date IS NOT NULL
GROUP BY category, order_date
