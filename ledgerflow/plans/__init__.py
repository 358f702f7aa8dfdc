"""End-to-end jobs.  Each public job takes ``(spark, source_dir)``, where
``source_dir`` holds the landed Parquet tables, and returns a DataFrame."""
