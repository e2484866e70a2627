SELECT sls_ord_num, sls_prd_key, sls_cust_id, sale.delivered_at AS sale_delivered_at, record.cst_key,
    record.delivered_at AS customer_delivered_at
FROM crm_sales_increments AS sale
ANTI JOIN crm_cust_info AS known ON known.cst_id = sls_cust_id
LEFT JOIN crm_cust_increments AS record ON record.cst_id = sls_cust_id
    AND record.delivered_at BETWEEN sale.delivered_at - INTERVAL 168 HOURS AND sale.delivered_at + INTERVAL 168 HOURS
WHERE sls_cust_id IS NOT NULL
