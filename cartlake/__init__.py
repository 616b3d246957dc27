"""A bronze, silver and gold lakehouse for grocery order events, built on PySpark."""
