WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM order_products)
SELECT
    a.product AS product_a,
    b.product AS product_b,
    count(*) AS orders_both,
    a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_number) FROM order_products) / (a.orders * b.orders) AS lift
FROM counted AS a
JOIN counted AS b ON a.order_number = b.order_number AND a.product < b.product
GROUP BY product_a, product_b, orders_a, orders_b
HAVING orders_both >= 3
