WITH RECURSIVE all_orders AS (
    SELECT count(DISTINCT order_number) AS n FROM order_products
), occurrences(order_number, members) AS (
    SELECT order_number, [product] FROM order_products
    UNION ALL
    SELECT order_number, list_append(members, product) AS grown
    FROM occurrences
    JOIN order_products USING (order_number)
    WHERE product > members[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(10, n / 2000) FROM all_orders)
)
SELECT
    array_to_string(members, ',') AS products,
    len(members)::INT AS set_size,
    count(*) AS order_count,
    count(*) / (SELECT n FROM all_orders) AS support
FROM occurrences
WHERE len(members) > 1
GROUP BY members
