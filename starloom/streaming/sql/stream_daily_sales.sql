SELECT
    sls_order_dt AS order_date,
    category,
    count(*) AS line_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sls_sales), 0)::BIGINT AS revenue
FROM sales_with_products
GROUP BY ALL
