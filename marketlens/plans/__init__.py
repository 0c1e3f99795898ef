"""Whole queries: each function takes ``(spark, data_dir)``, reads the tables it needs and
returns a lazy DataFrame. Reference SQL beside a query states the same result for DuckDB
over the same tables (registered as views under the table names)."""
