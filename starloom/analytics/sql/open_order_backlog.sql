WITH spans AS (
    SELECT sls_order_dt AS ordered, sls_ship_dt AS shipped, sls_sales FROM silver_sales WHERE shipped >= ordered
)
SELECT
    calendar_date,
    count(*) FILTER (ordered = calendar_date) AS lines_ordered,
    count(*) FILTER (shipped = calendar_date) AS lines_shipped,
    count(*) FILTER (shipped > calendar_date) AS open_lines,
    coalesce(sum(sls_sales) FILTER (shipped > calendar_date), 0)::BIGINT AS open_amount
FROM (SELECT ordered AS calendar_date FROM spans UNION SELECT shipped FROM spans)
JOIN spans ON calendar_date BETWEEN ordered AND shipped
GROUP BY ALL
