WITH yearly AS (
    SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, year(sls_order_dt)::INT AS order_year,
        coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM silver_sales
    WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    previous.revenue AS previous_revenue,
    ['down', 'flat', 'up'][sign(this.revenue - previous.revenue) + 2] AS trend,
    avg(this.revenue) OVER (PARTITION BY this.product_number) AS average_revenue
FROM yearly AS this
LEFT JOIN yearly AS previous ON previous.product_number = this.product_number
    AND previous.order_year = this.order_year - 1
