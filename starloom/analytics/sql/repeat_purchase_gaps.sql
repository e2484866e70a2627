SELECT
    sls_cust_id AS customer_id,
    count(*) AS purchase_days,
    list(gap ORDER BY sls_order_dt)[1] AS first_gap,
    max(gap) AS longest_gap,
    median(gap) AS median_gap
FROM (
    SELECT sls_cust_id, sls_order_dt,
        (lead(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) - sls_order_dt)::INT AS gap
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY sls_cust_id, sls_order_dt
)
GROUP BY ALL
HAVING purchase_days > 1
