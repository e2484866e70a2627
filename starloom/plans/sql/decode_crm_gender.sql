SELECT cst_id, cst_gndr, coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS gender
FROM crm_cust_info
