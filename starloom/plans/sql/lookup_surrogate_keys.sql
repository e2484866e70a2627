SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price, product_key, customer_key
FROM sales_with_products
LEFT JOIN dim_customers ON customer_id = sls_cust_id
