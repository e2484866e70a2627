SELECT id, cat, subcat, flag AS maintenance FROM category_flags
