-- The first copy of each event, if that copy is valid.
SELECT * EXCLUDE (copy_number, failed_fields)
FROM checked_bronze
WHERE copy_number = 1 AND failed_fields = ''
