"""End-to-end batch jobs, each a function of (spark, data_dir), with DuckDB statements of their results."""
