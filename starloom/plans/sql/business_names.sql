SELECT sls_ord_num AS order_number, sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
    sls_sales AS sales_amount, sls_quantity AS sales_quantity, sls_price AS sales_price
FROM silver_sales
