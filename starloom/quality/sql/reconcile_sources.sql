SELECT cst_gndr AS crm_gender, gen AS erp_gender, gender, count(*) AS row_count
FROM source_precedence
GROUP BY ALL
ORDER BY ALL NULLS FIRST
