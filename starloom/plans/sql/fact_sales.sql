SELECT *
FROM (
    SELECT sls_ord_num, product_key, customer_key, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
        sls_price
    FROM sales_with_products
    LEFT JOIN dim_customers ON customer_id = sls_cust_id
) AS fact(
    order_number, product_key, customer_key, order_date, shipping_date, due_date,
    sales_amount, sales_quantity, sales_price
)
