"""Food delivery analytics on Spark: ETL from raw exports to a data warehouse and reports."""

__version__ = "0.1.0"
