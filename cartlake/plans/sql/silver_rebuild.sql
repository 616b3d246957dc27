-- Without silver_processed_timestamp, which is the time of the run.
SELECT * EXCLUDE (ingestion_date)
FROM silver_events
