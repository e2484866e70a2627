SELECT
    regexp_replace(cid, '^NAS', '', 'i') AS cid,
    if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate,
    coalesce(label, 'n/a') AS gen
FROM erp_cust_az12 AS raw
LEFT JOIN erp_gender_codes ON code = upper(trim(translate(raw.gen, e'\r\n', ''), ' '))
