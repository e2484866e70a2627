SELECT * EXCLUDE (fields) FROM parsed_lines WHERE reason IS NOT NULL
