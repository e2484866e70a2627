SELECT sls_ord_num, raw.sls_order_dt, raw.sls_ship_dt, raw.sls_due_dt,
    sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date
FROM clean_sales_lines
WHERE delivered_at IS NULL
