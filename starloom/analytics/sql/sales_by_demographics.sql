SELECT
    product_line, gender, marital_status,
    if(
        birthdate <= order_date,
        (strftime(order_date, '%Y%m%d')::INT - strftime(birthdate, '%Y%m%d')::INT) // 100000 * 10,
        NULL
    ) AS age_decade,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM sales_mart
GROUP BY ALL
