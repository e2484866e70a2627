WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS number FROM crm_cust_info WHERE cst_id IS NOT NULL
), reach(cst_id, other) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION
    SELECT reach.cst_id, sharer.cst_id
    FROM reach
    JOIN numbers AS holder ON holder.cst_id = reach.other
    JOIN numbers AS sharer ON sharer.number = holder.number
)
SELECT cst_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY cst_id
