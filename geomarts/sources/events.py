"""Event log readers.

The log is nested Parquet. It is always read against the declared schema so a
dropped or retyped column fails the run at the boundary instead of silently
turning into nulls deep inside a mart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geomarts.schemas import RAW_EVENTS


class SchemaMismatch(ValueError):
    """Raised when an input's columns differ from the declared schema."""


def _flatten(schema: StructType, prefix: str = "") -> dict:
    fields = {}
    for field in schema.fields:
        name = f"{prefix}{field.name}"
        if isinstance(field.dataType, StructType):
            fields[name] = "struct"
            fields.update(_flatten(field.dataType, name + "."))
        else:
            fields[name] = field.dataType.simpleString()
    return fields


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    """Fail when a declared column is missing or has another type; extra columns are allowed."""
    have = _flatten(found)
    problems = []
    for name, dtype in _flatten(declared).items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name]}, expected {dtype}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_events(
    spark: SparkSession, path: str, schema: StructType = RAW_EVENTS, min_partitions: int | None = None
) -> DataFrame:
    """Read the raw event log, checking the file schema against the declared one.

    Only the Parquet footers are read for the check; the scan itself uses the
    declared schema, so column pruning and filter pushdown still reach the files.
    When the files yield fewer scan partitions than ``min_partitions`` (a small
    log in a few large row groups), rows are spread round-robin so every core
    works; a large log already has enough splits and is left as scanned.
    """
    check_schema(spark.read.parquet(path).schema, schema, f"event log {path}")
    df = spark.read.schema(schema).parquet(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def _stream_glob(path: str) -> tuple[str, str | None]:
    """A streaming file source needs a directory; a single file becomes a one-file glob."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        parent, name = os.path.split(path.rstrip("/"))
        return f"{parent}/{name[:-1]}[{name[-1]}]", parent
    return path, None


def read_event_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = RAW_EVENTS,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read the event log as a stream of Parquet files landing under ``path``.

    A micro-batch takes as many files as either limit (not both) allows, at least one.
    """
    pattern, base = _stream_glob(path)
    reader = spark.readStream.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(pattern)
