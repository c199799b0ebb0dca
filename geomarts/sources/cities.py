"""City table reader.

The city table is delivered either as a semicolon-separated file with a header
or as Parquet. Coordinates stay text here; ``operators.normalize.normalize_zones``
repairs decimal commas and rejects unusable rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.schemas import RAW_CITIES
from geomarts.sources.events import check_schema


def read_cities(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the city table as text columns ``id, city, lat, lng, timezone``."""
    fmt = fmt or ("csv" if path.lower().endswith((".csv", ".txt")) else "parquet")
    if fmt == "csv":
        return (
            spark.read.schema(RAW_CITIES)
            .option("sep", ";")
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    check_schema(spark.read.parquet(path).schema, RAW_CITIES, f"city table {path}")
    return spark.read.schema(RAW_CITIES).parquet(path)
