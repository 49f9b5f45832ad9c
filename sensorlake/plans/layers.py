"""Bronze to gold for detections and telemetry.

Lineage:
  detections snapshot + bronze_detections -> bronze state (snapshot merge)
  bronze state + labels + taxonomy lookup + seed -> staged detections -> clean detections
  clean detections -> detection fact (quality gate, local time, tier)
  raw_telemetry -> bronze telemetry (keyed load) -> staged telemetry -> clean telemetry

Timestamps stay naive UTC through silver and become America/Chicago wall-clock time
in gold. Dimension lookups are broadcast behind a row-count check, so the detection
table is never shuffled for them, and the skewed label (one species with a tenth of
the rows) costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.functions.text import lookup_key, strip_whitespace, title_case_name, trim_spaces
from sensorlake.functions.time import epoch_seconds_to_utc, iso_to_utc, to_local, utc_date
from sensorlake.operators.sync import dedup_by_key

DETECTION_KEY = ["id"]
TELEMETRY_KEY = ["station_id", "recorded_at"]
TELEMETRY_ORDER = ["temperature_c", "humidity_pct", "pressure_hpa"]


# Taxonomy ---------------------------------------------------------------------------

def ingest_taxonomy(feed: DataFrame) -> DataFrame:
    """Raw taxonomy feed -> lookup of lower-case scientific name to common name.

    Both names are stripped of Unicode whitespace; entries with a missing or blank
    name are dropped; every category is kept and repeated names stay repeated.
    """
    sci = F.lower(strip_whitespace("sciName"))
    com = strip_whitespace("comName")
    return (
        feed.select(sci.alias("scientific_name"), com.alias("common_name"))
        .filter(F.col("scientific_name").isNotNull() & (F.col("scientific_name") != "")
                & F.col("common_name").isNotNull() & (F.col("common_name") != ""))
    )


# Bronze -----------------------------------------------------------------------------

def telemetry_bronze(raw: DataFrame) -> DataFrame:
    """One row per (station_id, recorded_at text); duplicates keep the smallest values."""
    return dedup_by_key(raw, TELEMETRY_KEY, TELEMETRY_ORDER)


# Staged -----------------------------------------------------------------------------

def attach_labels(detections: DataFrame, labels: DataFrame, name: str = "_label_name") -> DataFrame:
    """Left join of the label list on `label_id = id`; an unknown label keeps a NULL name.
    Spark broadcasts the label list while it is small."""
    lab = labels.select(F.col("id").alias("_label_id"), F.col("scientific_name").alias(name))
    return detections.join(lab, detections["label_id"] == lab["_label_id"], "left")


def lookup_cascade(df: DataFrame, key: Column, lookups: list[tuple[str, DataFrame]], fallback: Column,
                   out: str = "common_name") -> DataFrame:
    """First non-NULL value from a chain of (name, lookup) tables keyed on `key`, else
    `fallback`. Each lookup has columns (scientific_name, common_name); a key repeated in a lookup repeats the row. Adds `_<name>_key`
    columns telling which lookups matched."""
    out_df = df.withColumn("_key", key)
    for n, lookup in lookups:
        t = lookup.select(F.col("scientific_name").alias(f"_{n}_key"), F.col("common_name").alias(f"_{n}_name"))
        out_df = out_df.join(t, F.col("_key") == F.col(f"_{n}_key"), "left")
    value = F.coalesce(*[F.col(f"_{n}_name") for n, _ in lookups], fallback)
    return out_df.withColumn(out, value)


def _name_lookups(bronze: DataFrame, labels: DataFrame, taxonomy: DataFrame, seed: DataFrame) -> DataFrame:
    labelled = attach_labels(bronze, labels)
    return lookup_cascade(labelled, lookup_key(F.col("_label_name")), [("tax", taxonomy), ("seed", seed)],
                          title_case_name(F.col("_label_name")), out="_common_name")


def _name_source() -> Column:
    return (
        F.when(F.col("_tax_key").isNotNull(), "taxonomy")
        .when(F.col("_seed_key").isNotNull(), "seed")
        .when(F.col("_label_name").isNotNull(), "fallback")
        .otherwise("none")
    )


def stage_detections(bronze: DataFrame, labels: DataFrame, taxonomy: DataFrame, seed: DataFrame,
                     with_name_source: bool = False) -> DataFrame:
    """Bronze detections -> staged: epoch seconds to naive UTC, the label's scientific
    name as spelt, and the common name from the taxonomy, else the seed, else the
    title-cased scientific name. The lookup key is lower-cased but not trimmed, and a
    key repeated in the taxonomy repeats the row."""
    j = _name_lookups(bronze, labels, taxonomy, seed)
    common = F.col("_common_name")
    cols = [
        F.col("id").alias("raw_id"),
        epoch_seconds_to_utc("detected_at").alias("detected_at_utc"),
        F.col("_label_name").alias("scientific_name"),
        common.alias("common_name"),
        F.col("confidence").alias("confidence_score"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("clip_name").alias("audio_clip_name"),
        F.col("processing_time_ms"),
        F.col("unlikely").cast("int").alias("is_unlikely"),
        F.col("station_id"),
    ]
    if with_name_source:
        cols.append(_name_source().alias("name_source"))
    return j.select(*cols)


def stage_telemetry(bronze_telemetry: DataFrame) -> DataFrame:
    """Bronze readings -> staged: ISO text to naive UTC, Fahrenheit added as (c * 9) / 5 + 32."""
    c = F.col("temperature_c")
    return bronze_telemetry.select(
        iso_to_utc("recorded_at").alias("recorded_at_utc"),
        F.col("station_id"),
        c.alias("enclosure_temp_c"),
        ((c * F.lit(9.0)) / F.lit(5.0) + F.lit(32.0)).alias("enclosure_temp_f"),
        F.col("humidity_pct").alias("enclosure_humidity_pct"),
        F.col("pressure_hpa"),
    )


# Silver -----------------------------------------------------------------------------

def clean_detections(staged: DataFrame) -> DataFrame:
    """Staged -> silver: `raw_id` becomes `detection_id`; the scientific name is
    lower-cased and stripped of surrounding spaces (U+0020 only). No deduplication."""
    return staged.select(
        F.col("raw_id").alias("detection_id"),
        "detected_at_utc",
        "common_name",
        trim_spaces(F.lower(F.col("scientific_name"))).alias("scientific_name"),
        "confidence_score",
        "latitude",
        "longitude",
        "audio_clip_name",
        "processing_time_ms",
        "is_unlikely",
        "station_id",
    )


def clean_telemetry(staged: DataFrame) -> DataFrame:
    """Silver telemetry: the staged readings unchanged, still UTC."""
    return staged.select("recorded_at_utc", "station_id", "enclosure_temp_c", "enclosure_temp_f",
                         "enclosure_humidity_pct", "pressure_hpa")


# Gold -------------------------------------------------------------------------------

def quality_filter(df: DataFrame, min_confidence: float = settings.MIN_CONFIDENCE) -> DataFrame:
    """Keep confidence at or above the floor with `is_unlikely = 0`; a NULL in either drops the row."""
    return df.filter((F.col("confidence_score") >= F.lit(min_confidence)) & (F.col("is_unlikely") == 0))


def exclude_dates(df: DataFrame, ts: str, dates=settings.EXCLUDED_UTC_DATES) -> DataFrame:
    """Drop rows whose UTC calendar date is listed, and rows without a time."""
    return df.filter(~utc_date(ts).isin([F.lit(d).cast("date") for d in dates]))


def confidence_tier(col: str = "confidence_score", high: float = settings.HIGH_TIER,
                    medium: float = settings.MEDIUM_TIER) -> Column:
    """'High', 'Medium' or 'Low'; lower bounds inclusive."""
    c = F.col(col)
    return F.when(c >= F.lit(high), "High").when(c >= F.lit(medium), "Medium").otherwise("Low")


FACT_COLUMNS = ["detection_id", "detected_at", "common_name", "scientific_name", "confidence_score",
                "latitude", "longitude", "audio_clip_name", "processing_time_ms", "confidence_tier", "station_id"]


def detection_fact_with_utc(clean: DataFrame, zone: str = settings.LOCAL_ZONE,
                            min_confidence: float = settings.MIN_CONFIDENCE,
                            excluded_dates=settings.EXCLUDED_UTC_DATES) -> DataFrame:
    """The gold detection fact plus `detected_at_utc`, which the sensor pairing needs.

    Local time repeats when daylight saving ends, so the UTC time is carried along
    rather than recovered from local time."""
    kept = exclude_dates(quality_filter(clean, min_confidence), "detected_at_utc", excluded_dates)
    return kept.select(
        "detection_id",
        to_local("detected_at_utc", zone).alias("detected_at"),
        "common_name",
        "scientific_name",
        "confidence_score",
        "latitude",
        "longitude",
        "audio_clip_name",
        "processing_time_ms",
        confidence_tier().alias("confidence_tier"),
        "station_id",
        "detected_at_utc",
    )


def detection_fact(clean: DataFrame, **kwargs) -> DataFrame:
    """Gold detection fact: quality-filtered detections in local time with a tier."""
    return detection_fact_with_utc(clean, **kwargs).select(*FACT_COLUMNS)


def gold_filter_reason() -> Column:
    """The first gold rule that drops a silver row, or 'kept'."""
    conf = F.col("confidence_score")
    return (
        F.when(conf.isNull(), "null_confidence")
        .when(conf < F.lit(settings.MIN_CONFIDENCE), "low_confidence")
        .when(F.col("is_unlikely").isNull() | (F.col("is_unlikely") != 0), "unlikely")
        .when(F.col("detected_at_utc").isNull(), "null_time")
        .when(utc_date("detected_at_utc").isin([F.lit(d).cast("date") for d in settings.EXCLUDED_UTC_DATES]),
              "excluded_date")
        .otherwise("kept")
    )
