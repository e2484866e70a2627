SELECT * FROM erp_numbers ANTI JOIN silver_customers ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
