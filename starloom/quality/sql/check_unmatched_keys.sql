SELECT * FROM erp_numbers WHERE upper(rtrim(cid, ' ')) NOT IN (SELECT upper(rtrim(cst_key, ' ')) FROM silver_customers)
