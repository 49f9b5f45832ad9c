"""sensorlake: Spark-native pipelines for station detection events and sensor time series.

The package turns raw station snapshots (classifier detections, enclosure sensor
readings, label and taxonomy lists) into bronze, silver and gold tables, and answers
dashboard, metric and data-quality questions over them. Every operator is a function
from DataFrames to a DataFrame, so Catalyst plans each answer as one query.

Layout:
  functions/  column expressions (time, text, formatting, checksums)
  sources/    readers and writers (Parquet, CSV, snapshot files)
  operators/  generic operators (sync and merge, range joins, checks, metrics, time series)
  plans/      the model layer: staged, silver and gold tables, alerts, reports
  streaming/  Structured Streaming versions of the sync and monitoring jobs
  jobs/       runnable jobs taking (spark, data_dir)
"""

__all__ = ["settings"]
