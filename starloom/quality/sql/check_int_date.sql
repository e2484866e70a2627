SELECT sls_ord_num, column_name, nullif(number, 0) AS value
FROM crm_sales_details UNPIVOT (number FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
WHERE number NOT BETWEEN 19000101 AND 20500101
