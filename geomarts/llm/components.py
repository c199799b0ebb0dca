"""Connected components of large edge lists, and tables staged in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.session import work_path


def stored(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but compressed and with column pruning. A lost
    executor costs at most the stages since.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of its component for every node: ``node, label``.

    ``edges`` has the columns ``src`` and ``dst``; loops and repeats do no harm. Nodes take the
    smallest label around them and then the label of that label, until no label changes.
    """
    one = edges.select("src", "dst")
    both = stored(one.unionByName(one.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "edges")
    labels = stored(both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label")).withColumn("label", F.least("node", "label")))
    total = lambda: labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
    before, now = None, total()
    while now != before:
        around = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "label")
        lowest = around.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = stored(lowest.join(further, "label").select("node", F.least("label", "next").alias("label")))
        before, now = now, total()
    return labels
