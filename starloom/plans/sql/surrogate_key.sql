SELECT rank() OVER (ORDER BY cst_id) AS customer_key, * FROM silver_customers
