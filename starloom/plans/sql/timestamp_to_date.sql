SELECT prd_id, prd_start_dt, prd_start_dt::DATE AS start_date FROM crm_prd_info
