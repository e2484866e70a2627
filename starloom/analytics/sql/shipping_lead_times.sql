SELECT
    country,
    order_year,
    count(*) AS line_count,
    avg(days) AS mean_days,
    list(days ORDER BY days)[(line_count + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * line_count + 9) // 10] AS p90_days,
    max(days) AS max_days,
    count(*) FILTER (shipping_date > due_date) AS shipped_after_due
FROM (SELECT *, (shipping_date - order_date)::INT AS days FROM sales_mart)
WHERE days >= 0
GROUP BY country, order_year
