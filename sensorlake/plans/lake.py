"""One refresh of the station data: inputs, bronze state and every derived layer.

A `StationLake` reads the raw tables of one data folder and exposes each layer as a lazy
DataFrame. Every downstream table reads the bronze state the detection snapshot merge
would publish, so the snapshot guard runs first and a refused snapshot fails the job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sensorlake import settings
from sensorlake.operators.sync import guarded_state
from sensorlake.plans import layers
from sensorlake.plans.sensor import sensor_fact_build, sensor_fact_incremental_into, sensor_state_table
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.session import configure, new_run_dir
from sensorlake.sources.tables import read_input
from sensorlake.sources.writers import write_and_read


class StationLake:
    """Layers of one refresh over the raw tables in `data_dir`.

    `bronze` may replace the merged bronze state (for example the bronze table as the
    previous sync left it, to rebuild the previous sensor-fact state).
    """

    def __init__(self, spark: SparkSession, data_dir: str, *, bronze: DataFrame | None = None,
                 run_dir: str | None = None):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self._bronze_override = bronze
        self._run_dir = run_dir

    # Inputs -------------------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @property
    def run_dir(self) -> str:
        if self._run_dir is None:
            self._run_dir = new_run_dir(self.spark, "refresh")
        return self._run_dir

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a layer as Parquet under this run's folder and return it read back."""
        return write_and_read(df, f"{self.run_dir}/{name}", partition_by=partition_by)

    # Bronze -------------------------------------------------------------------------
    @cached_property
    def bronze_detections(self) -> DataFrame:
        if self._bronze_override is not None:
            return self._bronze_override
        return guarded_state(self.raw("detections"), self.raw("bronze_detections"), layers.DETECTION_KEY)

    @cached_property
    def labels(self) -> DataFrame:
        return self.raw("species_labels")

    @cached_property
    def taxonomy(self) -> DataFrame:
        return layers.ingest_taxonomy(self.raw("taxonomy_feed"))

    @cached_property
    def seed(self) -> DataFrame:
        return self.raw("species_common_names")

    @cached_property
    def bronze_telemetry(self) -> DataFrame:
        return layers.telemetry_bronze(self.raw("raw_telemetry"))

    # Staged and silver -------------------------------------------------------------------
    @cached_property
    def staged_detections(self) -> DataFrame:
        return layers.stage_detections(self.bronze_detections, self.labels, self.taxonomy, self.seed)

    @cached_property
    def clean_detections(self) -> DataFrame:
        return layers.clean_detections(self.staged_detections)

    @cached_property
    def staged_telemetry(self) -> DataFrame:
        return layers.stage_telemetry(self.bronze_telemetry)

    @cached_property
    def clean_telemetry(self) -> DataFrame:
        return layers.clean_telemetry(self.staged_telemetry)

    # Gold ---------------------------------------------------------------------------
    @cached_property
    def fact_utc(self) -> DataFrame:
        return layers.detection_fact_with_utc(self.clean_detections)

    @cached_property
    def detection_fact(self) -> DataFrame:
        return self.fact_utc.select(*layers.FACT_COLUMNS)

    @cached_property
    def sensor_fact(self) -> DataFrame:
        return sensor_fact_build(self.fact_utc, self.clean_telemetry)

    def previous_sensor_state(self, name: str = "sensor_fact_state") -> PartitionedTable:
        """The sensor fact as the previous refresh left it: built from the bronze table as
        the previous sync left it and stored as a date-partitioned table. The readings are stored
        first: this refresh pairs with them too."""
        self.clean_telemetry = self.publish(self.clean_telemetry, f"{name}_readings")
        prev = StationLake(self.spark, self.data_dir, bronze=self.raw("bronze_detections"), run_dir=self.run_dir)
        prev.clean_telemetry = self.clean_telemetry
        state = sensor_state_table(self.spark, f"{self.run_dir}/{name}")
        state.overwrite(prev.sensor_fact)
        return state

    def sensor_fact_incremental(self, state: PartitionedTable | None = None) -> DataFrame:
        """Run the incremental step on `state` (default: a fresh copy of the previous
        refresh's state) and return the new state."""
        state = self.previous_sensor_state() if state is None else state
        return sensor_fact_incremental_into(state, self.fact_utc, self.clean_telemetry)

    def alerts(self, as_of=settings.DEFAULT_AS_OF) -> DataFrame:
        from sensorlake.plans.alerts import new_species_alerts

        return new_species_alerts(self.detection_fact, as_of=as_of)
