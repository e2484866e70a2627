SELECT prd_id, prd_line, coalesce(label, 'n/a') AS product_line
FROM crm_prd_info
LEFT JOIN product_line_codes ON code = upper(trim(prd_line, ' '))
