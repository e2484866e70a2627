SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_sales, TIMESTAMP '2025-01-01' AS dwh_create_date FROM silver_sales
