"""Writing marts, the event store and the sinks of streams, so that a stop at any moment loses nothing.

A mart that one job builds is a plain Parquet folder. Marts that readers use while they are
rebuilt are kept as numbered versions, of which only the newest holds rows, and streams write
every micro-batch to its own folder. Any Parquet reader finds the current rows of all but the
last. Nothing is renamed over existing data, so local disks, HDFS and object stores behave alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from geomarts.session import work_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path``; with partition columns only the partitions that get rows are replaced.

    Rows of a partition are brought together first, in as many tasks as its size asks for, which
    keeps files few and large.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def _names(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Sorted names in a folder that start with ``prefix``; none if there is no such folder."""
    fs, hpath = _fs(spark, path)
    found = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(name for name in found if name.startswith(prefix))


def _versions(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Version folders below ``path`` in order, each with whether it was written to its end."""
    return [(name, path_exists(spark, f"{path}/{name}/_SUCCESS")) for name in _names(spark, path, "version=")]


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the mart at ``path`` and return the folder of that version.

    The version before stays readable until this one is complete, and is then overwritten with
    no rows, as is whatever a stopped run left. So a plain read of ``path`` gives exactly the
    newest version, with its number as one more column.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    known = [name for name, _ in _versions(spark, path)]
    folder = f"{path}/version={int(known[-1].split('=')[1]) + 1 if known else 1:012d}"
    df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)
    # Without rows a partitioned write leaves no data files, which tells emptied versions from others.
    nothing = spark.createDataFrame([], df.schema).withColumn("_none", F.lit(0))
    for name in known:
        if any(not file.startswith(("_SUCCESS", "._SUCCESS")) for file in _names(spark, f"{path}/{name}")):
            nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("_none").parquet(f"{path}/{name}")
    return folder


def has_version(spark: SparkSession, path: str) -> bool:
    return any(complete for _, complete in _versions(spark, path.rstrip("/")))


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the mart at ``path``."""
    path = path.rstrip("/")
    complete = [name for name, done in _versions(spark, path) if done]
    if not complete:
        raise FileNotFoundError(f"{path} holds no complete version")
    return spark.read.parquet(f"{path}/{complete[-1]}")


def published(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the folder ``path`` with ``df`` and read it back.

    If the folder exists, the rows are computed into the shared work folder first, so ``df`` may read
    ``path`` itself, and the old rows go only when the new ones are complete.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        staged = work_path(spark, "staged")
        df.write.parquet(staged)
        spark.read.schema(df.schema).parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def next_batch(spark: SparkSession, sink: str) -> int:
    """The number after the last batch in ``sink``."""
    return max((int(name.split("=")[1]) + 1 for name in _names(spark, sink, "batch=")), default=0)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write a micro-batch to its own folder of ``sink``; a replayed batch replaces only itself."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{sink}/batch={batch_id}")


def read_batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """All rows of ``sink`` with the number of their ``batch``; no rows before the first batch."""
    with_batch = StructType([*schema.fields, StructField("batch", LongType())])
    if not path_exists(spark, sink):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(sink)


def read_latest(spark: SparkSession, sink: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The values each key had in the last batch that holds it."""
    values = F.max_by(F.struct(*[c for c in schema.names if c not in keys]), "batch").alias("_latest")
    rows = read_batches(spark, sink, schema).groupBy(*keys).agg(values)
    return rows.select(*[c if c in keys else f"_latest.{c}" for c in schema.names])
