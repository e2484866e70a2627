SELECT cid, bdate, if(bdate <= DATE '2025-01-01', bdate, NULL) AS birthdate FROM erp_cust_az12
