SELECT
    product_number,
    revenue,
    row_number() OVER best_first AS place,
    sum(revenue) OVER best_first / sum(revenue) OVER () AS cumulative_share,
    CASE
        WHEN 100 * (sum(revenue) OVER best_first - revenue) < 80 * sum(revenue) OVER () THEN 'A'
        WHEN 100 * (sum(revenue) OVER best_first - revenue) < 95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, sum(sls_sales)::BIGINT AS revenue
    FROM silver_sales
    GROUP BY ALL
)
WHERE product_number IS NOT NULL AND revenue > 0
WINDOW best_first AS (ORDER BY revenue DESC, product_number)
