SELECT
    country,
    order_year,
    (row_number() OVER (PARTITION BY country, order_year ORDER BY revenue DESC, customer_key))::INT AS place,
    customer_key,
    customer_id,
    revenue,
    revenue / if(sum(revenue) OVER market > 0, sum(revenue) OVER market, NULL) AS revenue_share
FROM (
    SELECT country, order_year, customer_key, customer_id, coalesce(sum(sales_amount), 0)::BIGINT AS revenue
    FROM sales_mart
    WHERE customer_key IS NOT NULL AND order_year IS NOT NULL
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY country, order_year)
QUALIFY place <= 10
