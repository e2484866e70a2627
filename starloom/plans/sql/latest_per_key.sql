SELECT DISTINCT ON (cst_id) *
FROM crm_cust_info
WHERE cst_id IS NOT NULL
ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
    cst_material_status NULLS FIRST, cst_gndr NULLS FIRST
