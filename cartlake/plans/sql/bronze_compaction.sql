SELECT * EXCLUDE (copy_number, failed_fields)
FROM checked_bronze
