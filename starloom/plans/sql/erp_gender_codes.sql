-- The ERP's ways of writing a gender.
SELECT * FROM (VALUES ('F', 'Female'), ('FEMALE', 'Female'), ('M', 'Male'), ('MALE', 'Male')) AS codes(code, label)
