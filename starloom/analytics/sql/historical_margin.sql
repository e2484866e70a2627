WITH costed AS (
    SELECT DISTINCT ON (line_no) *
    FROM (SELECT *, row_number() OVER () AS line_no FROM silver_sales WHERE sls_order_dt IS NOT NULL)
    LEFT JOIN silver_products ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
        AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE 'infinity')
    ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC, prd_line
)
SELECT
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    prd_line AS product_line,
    count(*) AS line_count,
    coalesce(sum(sls_sales), 0)::BIGINT AS revenue,
    sum(coalesce(sls_quantity, 0)::BIGINT * prd_cost)::BIGINT AS cost,
    revenue - cost AS margin
FROM costed
GROUP BY order_month, product_line
