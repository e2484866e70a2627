WITH months AS (
    SELECT
        date_trunc('month', sls_order_dt)::DATE AS order_month,
        count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS orders,
        count(DISTINCT sls_cust_id) AS customers,
        coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM silver_sales
    WHERE sls_order_dt IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    (sum(this.revenue) OVER (ORDER BY this.order_month))::BIGINT AS running_revenue,
    (sum(this.revenue) OVER (PARTITION BY year(this.order_month) ORDER BY this.order_month))::BIGINT AS year_to_date,
    (this.revenue - last_month.revenue) / if(last_month.revenue > 0, last_month.revenue, NULL) AS month_growth,
    (this.revenue - last_year.revenue) / if(last_year.revenue > 0, last_year.revenue, NULL) AS year_growth
FROM months AS this
LEFT JOIN months AS last_month ON last_month.order_month = this.order_month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year ON last_year.order_month = this.order_month - INTERVAL 1 YEAR
