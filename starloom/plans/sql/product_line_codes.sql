-- The CRM's codes for its product lines.
SELECT * FROM (VALUES ('M', 'Mountain'), ('R', 'Road'), ('S', 'Other Sales'), ('T', 'Touring')) AS codes(code, label)
