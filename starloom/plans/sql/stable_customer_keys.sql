SELECT customer_id, row_number() OVER (ORDER BY first_delivered_at NULLS FIRST, customer_id) AS customer_key,
    first_delivered_at
FROM (
    SELECT cst_id AS customer_id, first(delivered_at ORDER BY delivered_at NULLS FIRST) AS first_delivered_at
    FROM clean_customer_records
    GROUP BY cst_id
)
