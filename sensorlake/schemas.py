"""Explicit schemas of the raw inputs and the column contracts of the gold tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw inputs -------------------------------------------------------------------

DETECTIONS = _schema(
    ("id", LongType()),
    ("label_id", LongType()),
    ("detected_at", LongType()),
    ("confidence", DoubleType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("clip_name", StringType()),
    ("processing_time_ms", LongType()),
    ("unlikely", IntegerType()),
    ("station_id", LongType()),
)

RAW_TELEMETRY = _schema(
    ("recorded_at", StringType()),
    ("station_id", LongType()),
    ("temperature_c", DoubleType()),
    ("humidity_pct", DoubleType()),
    ("pressure_hpa", DoubleType()),
)

SPECIES_LABELS = _schema(("id", LongType()), ("scientific_name", StringType()))

TAXONOMY_FEED = _schema(
    ("sciName", StringType()),
    ("comName", StringType()),
    ("speciesCode", StringType()),
    ("category", StringType()),
    ("taxonOrder", DoubleType()),
    ("familyComName", StringType()),
    ("bandingCodes", ArrayType(StringType())),
)

# The hand-kept seed and the ingested taxonomy lookup share this shape.
NAME_LOOKUP = _schema(("scientific_name", StringType()), ("common_name", StringType()))

SNAPSHOT_FILES = _schema(
    ("path", StringType()),
    ("modificationTime", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

INPUT_SCHEMAS = {
    "detections": DETECTIONS,
    "bronze_detections": DETECTIONS,
    "raw_telemetry": RAW_TELEMETRY,
    "species_labels": SPECIES_LABELS,
    "taxonomy_feed": TAXONOMY_FEED,
    "species_common_names": NAME_LOOKUP,
    "snapshot_files": SNAPSHOT_FILES,
}

# Staged, silver and gold tables ----------------------------------------------------

STAGED_DETECTIONS = _schema(
    ("raw_id", LongType()),
    ("detected_at_utc", TimestampNTZType()),
    ("scientific_name", StringType()),
    ("common_name", StringType()),
    ("confidence_score", DoubleType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("audio_clip_name", StringType()),
    ("processing_time_ms", LongType()),
    ("is_unlikely", IntegerType()),
    ("station_id", LongType()),
)

STAGED_TELEMETRY = _schema(
    ("recorded_at_utc", TimestampNTZType()),
    ("station_id", LongType()),
    ("enclosure_temp_c", DoubleType()),
    ("enclosure_temp_f", DoubleType()),
    ("enclosure_humidity_pct", DoubleType()),
    ("pressure_hpa", DoubleType()),
)

CLEAN_DETECTIONS = _schema(
    ("detection_id", LongType()),
    ("detected_at_utc", TimestampNTZType()),
    ("common_name", StringType()),
    ("scientific_name", StringType()),
    ("confidence_score", DoubleType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("audio_clip_name", StringType()),
    ("processing_time_ms", LongType()),
    ("is_unlikely", IntegerType()),
    ("station_id", LongType()),
)

DETECTION_FACT = _schema(
    ("detection_id", LongType()),
    ("detected_at", TimestampNTZType()),
    ("common_name", StringType()),
    ("scientific_name", StringType()),
    ("confidence_score", DoubleType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("audio_clip_name", StringType()),
    ("processing_time_ms", LongType()),
    ("confidence_tier", StringType()),
    ("station_id", LongType()),
)

SENSOR_FACT = _schema(
    ("detection_id", LongType()),
    ("detected_at", TimestampNTZType()),
    ("common_name", StringType()),
    ("scientific_name", StringType()),
    ("confidence_score", DoubleType()),
    ("confidence_tier", StringType()),
    ("enclosure_temp_f", DoubleType()),
    ("enclosure_humidity_pct", DoubleType()),
    ("pressure_hpa", DoubleType()),
    ("station_id", LongType()),
)

DAILY_ALERTS = _schema(
    ("detection_id", LongType()),
    ("detected_at", TimestampNTZType()),
    ("scientific_name", StringType()),
    ("common_name", StringType()),
    ("confidence_score", DoubleType()),
    ("alert_type", StringType()),
    ("alert_message", StringType()),
)

# Declared column contracts checked before a gold table is published.
GOLD_CONTRACTS = {
    "detection_fact": DETECTION_FACT,
    "sensor_fact": SENSOR_FACT,
    "daily_alerts": DAILY_ALERTS,
}

# Metric measures share these types at every grain.
MEASURE_TYPES = {
    "detection_count": LongType(),
    "distinct_species": LongType(),
    "high_confidence_rate": DoubleType(),
    "avg_confidence": DoubleType(),
    "avg_enclosure_temp_f": DoubleType(),
}
