SELECT cid, gen, coalesce(label, 'n/a') AS gender
FROM erp_cust_az12
LEFT JOIN erp_gender_codes ON code = upper(trim(translate(gen, e'\r\n', ''), ' '))
