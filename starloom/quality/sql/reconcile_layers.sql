WITH loaded AS (
    SELECT
        date_trunc('month', sls_order_dt)::DATE AS order_month,
        count(*) AS bronze_rows,
        coalesce(sum(raw.sls_sales), 0)::BIGINT AS bronze_amount,
        coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount,
        count(*) FILTER (raw.sls_sales IS DISTINCT FROM sls_sales) AS amounts_repaired,
        count(*) FILTER (raw.sls_price IS DISTINCT FROM sls_price) AS prices_repaired
    FROM clean_sales_lines
    WHERE delivered_at IS NULL
    GROUP BY ALL
), published AS (
    SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS gold_rows,
        coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount
    FROM fact_sales
    GROUP BY ALL
)
SELECT * EXCLUDE (month) FROM loaded JOIN published ON order_month IS NOT DISTINCT FROM month
