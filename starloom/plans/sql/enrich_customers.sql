SELECT customer.*, person.bdate, person.gen, home.cntry
FROM silver_customers AS customer
LEFT JOIN silver_demographics AS person ON upper(rtrim(person.cid, ' ')) = upper(rtrim(cst_key, ' '))
LEFT JOIN silver_locations AS home ON upper(rtrim(home.cid, ' ')) = upper(rtrim(cst_key, ' '))
