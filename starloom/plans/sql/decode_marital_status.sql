SELECT cst_id, cst_material_status,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_material_status, ' '))], 'n/a') AS marital_status
FROM crm_cust_info
