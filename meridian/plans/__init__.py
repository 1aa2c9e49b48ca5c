"""End-to-end jobs, one module per data domain.  Every job takes ``(spark, data_dir)``."""
