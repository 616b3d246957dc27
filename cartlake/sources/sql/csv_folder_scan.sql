SELECT file_path, order_id, user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order
FROM inbox_rows
WHERE folder = 'orders'
