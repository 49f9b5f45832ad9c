"""Silent stations: alarms for the times in which a station sent neither readings nor detections.

Signals are stored by date. For each station and date, a summary keeps the first and last signal and
the silences between; silences across midnight follow from neighbouring summaries. A late signal
therefore costs one date, and shortens, splits or removes an alarm. Whether a station is silent
now depends on the clock alone, so its alarm needs no further row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.functions.time import as_naive_utc, epoch_seconds_to_utc, iso_to_utc, micros, ntz_literal
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.streaming.gold import stored_once

SIGNALS = "station_id long, at timestamp_ntz"
STATION_DAYS = "day date, station_id long, first_at timestamp_ntz, last_at timestamp_ntz, " \
               "silences array<struct<since: timestamp_ntz, until: timestamp_ntz>>"


class SignalLog:
    """The stored signals of all stations under `root`, and what is known of each station's days."""

    def __init__(self, spark: SparkSession, root: str, silence_minutes: float = settings.SILENCE_MINUTES):
        self.signals = PartitionedTable(spark, f"{root}/signals", SIGNALS, F.to_date("at"))
        self.days = PartitionedTable(spark, f"{root}/days", STATION_DAYS, F.col("day"))
        self.silence_minutes = silence_minutes

    def _is_silence(self, since: Column, until: Column) -> Column:
        return micros(until) - micros(since) > F.lit(int(self.silence_minutes * 60_000_000))

    def add(self, signals: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of signals; one that was taken in before changes nothing."""
        if batch_id <= self.days.batch:
            return
        touched = [r[0] for r in signals.select(self.signals.partition_expr).distinct().collect()]
        if self.signals.batch < batch_id:
            self.signals.replace(self.signals.read(touched).unionByName(signals).distinct(), touched, batch_id)
        before = F.lag("at").over(Window.partitionBy("station_id", "day").orderBy("at"))
        rows = self.signals.read(touched).withColumn("day", F.to_date("at")).withColumn("before", before)
        silence = F.when(self._is_silence(F.col("before"), F.col("at")), F.struct(F.col("before").alias("since"), F.col("at").alias("until")))
        days = rows.groupBy("day", "station_id").agg(
            F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.collect_list(silence).alias("silences"))
        self.days.replace(days, touched, batch_id)

    def alarms(self, as_of: dt.datetime) -> DataFrame:
        """Every silence so far: station_id, silent_since, raised_at and resolved_at, which is null while it lasts."""
        within = self.days.read().select("station_id", F.explode("silences").alias("s")).select("station_id", "s.*")
        following = F.lead("first_at").over(Window.partitionBy("station_id").orderBy("day"))  # a row for each day
        across = self.days.read().select("station_id", F.col("last_at").alias("since"), following.alias("until"))
        across = across.filter(self._is_silence(F.col("since"), F.coalesce("until", ntz_literal(as_naive_utc(as_of)))))
        wait = F.expr(f"INTERVAL {int(self.silence_minutes * 60)} SECONDS")
        return within.unionByName(across).select(
            "station_id", F.col("since").alias("silent_since"), (F.col("since") + wait).alias("raised_at"),
            F.col("until").alias("resolved_at"))


def signals(detections: DataFrame, readings: DataFrame) -> DataFrame:
    """The times at which stations were heard, of two streams or tables. A row without a time is no signal."""
    heard = detections.select("station_id", epoch_seconds_to_utc("detected_at").alias("at"))
    return heard.unionByName(readings.select("station_id", iso_to_utc("recorded_at").alias("at"))).filter("at is not null")


def start_silence_watch(arriving: DataFrame, log: SignalLog, checkpoint: str, available_now: bool = True):
    """Start the stream that keeps `log` up to date with a stream of `signals`."""
    handler = stored_once(log.add, log.signals.root)
    writer = arriving.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
