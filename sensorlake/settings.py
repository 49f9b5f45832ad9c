"""Defaults of the pipeline: thresholds, time zone, dates and limits.

Operators take these as keyword arguments; the model layer binds the defaults.
"""

import datetime as _dt

# Wall-clock zone of every station; gold tables carry local time in this zone.
LOCAL_ZONE = "America/Chicago"

# Quality gate of the gold detection fact.
MIN_CONFIDENCE = 0.30
# Lower bounds (inclusive) of the High and Medium confidence tiers.
HIGH_TIER = 0.70
MEDIUM_TIER = 0.50
TIER_VALUES = ("High", "Medium", "Low")

# UTC calendar dates dropped from gold (test days of the classifier).
EXCLUDED_UTC_DATES = ("2026-08-16", "2026-08-17")

# Nearest-reading join tolerance and the sensor cadence.
TOLERANCE_MINUTES = 15
CADENCE_MINUTES = 5
READINGS_PER_HOUR = 12

# Incremental sensor-fact rebuild: days recomputed behind the newest row.
LOOKBACK_DAYS = 2
# Floor used when the previous state is empty.
EMPTY_STATE_FLOOR = _dt.datetime(1900, 1, 1)

# New-species alerts.
ALERT_MIN_CONFIDENCE = 0.70
ALERT_WINDOW_HOURS = 24
ALERT_TYPE = "NEW_SPECIES_UNLOCKED"

# Default "now" of the checks and alerts: the snapshot time of the data set.
DEFAULT_AS_OF = _dt.datetime(2026, 12, 1, 0, 0, 0)

# Freshness limits: telemetry table (minutes) and landed snapshot files (seconds).
FRESHNESS_MINUTES = 180
SNAPSHOT_MAX_AGE_SECONDS = 900

# Snapshot guard: the deduplicated source must hold at least this share of the target.
GUARD_MIN_RATIO = 0.9

# Dashboard limits.
TOP_SPECIES_K = 15
HEATMAP_K = 10
NEW_ARRIVALS_K = 5
DEFAULT_SEARCH_TERM = "warbler"

# Input that one micro-batch of a table stream takes.
STREAM_BATCH_BYTES = 16 * 1024**3

# A station that sends nothing for longer than this (minutes) is silent.
SILENCE_MINUTES = 30
