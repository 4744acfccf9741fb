"""Structured Streaming jobs over folders of Parquet files, restartable from a checkpoint."""
