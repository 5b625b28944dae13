"""End-to-end jobs over a folder of loan tables; each takes ``(spark, data_dir)``."""
