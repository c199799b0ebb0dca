"""Layout of a data folder holding the event log, its late delivery and the city table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geomarts.operators.normalize import normalize_events, normalize_zones
from geomarts.sources.cities import read_cities
from geomarts.sources.events import read_events


@dataclass(frozen=True)
class GeoDataset:
    """Paths of the inputs; by default ``geo_events``, ``geo_events_late`` and ``geo_cities`` Parquet in one folder."""

    events_path: str
    cities_path: str
    late_events_path: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> "GeoDataset":
        folder = folder.rstrip("/")
        return cls(
            events_path=f"{folder}/geo_events.parquet",
            cities_path=f"{folder}/geo_cities.parquet",
            late_events_path=f"{folder}/geo_events_late.parquet",
        )

    def raw_events(self, spark: SparkSession) -> DataFrame:
        return read_events(spark, self.events_path, min_partitions=spark.sparkContext.defaultParallelism)

    def raw_late_events(self, spark: SparkSession) -> DataFrame:
        if not self.late_events_path:
            raise ValueError("this dataset has no late delivery")
        return read_events(spark, self.late_events_path, min_partitions=spark.sparkContext.defaultParallelism)

    def raw_cities(self, spark: SparkSession) -> DataFrame:
        return read_cities(spark, self.cities_path)

    def events(self, spark: SparkSession) -> DataFrame:
        return normalize_events(self.raw_events(spark))

    def zones(self, spark: SparkSession) -> DataFrame:
        return normalize_zones(self.raw_cities(spark))
