"""Data quality checks that identify bad records in the topic, exports, bronze, silver and catalog."""
