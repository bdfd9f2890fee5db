"""End-to-end jobs. Each module offers DataFrame functions and ``(spark,
tables_dir)`` entry points that read the named tables."""
