SELECT cid, regexp_replace(cid, '^NAS', '', 'i') AS customer_number FROM erp_cust_az12
