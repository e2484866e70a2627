SELECT
    category,
    count(*) AS line_count,
    count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS orders,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sls_sales), 0)::BIGINT AS revenue,
    revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM sales_with_products
GROUP BY category
