SELECT *
FROM silver_customers
JOIN (SELECT cst_id, count(*) AS records_seen FROM crm_cust_info GROUP BY ALL) USING (cst_id)
