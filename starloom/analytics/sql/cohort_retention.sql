WITH cohorts AS (
    SELECT
        sls_cust_id,
        date_trunc('month', min(sls_order_dt))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL
    GROUP BY sls_cust_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, sls_order_dt)::INT AS months_since,
    cohort_size,
    count(DISTINCT sls_cust_id) AS active_customers,
    coalesce(sum(sls_sales), 0)::BIGINT AS revenue,
    active_customers / cohort_size AS retention
FROM silver_sales
JOIN cohorts USING (sls_cust_id)
WHERE sls_order_dt IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
