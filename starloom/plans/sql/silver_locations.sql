SELECT translate(cid, '-', '') AS cid, country AS cntry FROM standardize_country
