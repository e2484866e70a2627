SELECT cid, cntry, trim(translate(cntry, e'\r\n', ''), ' ') AS stripped FROM erp_loc_a101
