"""Runnable jobs. Each takes a SparkSession and the folder holding the raw tables
(`detections.parquet`, `raw_telemetry.parquet`, ...) and returns a DataFrame."""
