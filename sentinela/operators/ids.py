"""Consecutive row ids without a single-task window.

``row_number()`` over an unpartitioned window sorts the whole table in one
task.  Here each row gets its position inside its input partition
(``monotonically_increasing_id`` is consecutive within a partition), the
partitions' row counts are prefix-summed on a table with one row per
partition, and the offsets are joined back.  Ids run 1..N with no gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_ids(df: DataFrame, name: str = "id") -> DataFrame:
    """Add ``name``: ids 1..N, one per row, in partition order."""
    tagged = df.withColumns(
        {"__part": F.spark_partition_id(), "__mono": F.monotonically_increasing_id()}
    ).withColumn("__pos", F.col("__mono") - F.shiftleft(F.col("__part").cast("long"), 33))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    out = tagged.join(offsets, "__part", "left")
    return out.withColumn(name, (F.col("__offset") + F.col("__pos") + 1).cast("bigint")).drop(
        "__part", "__mono", "__pos", "__offset"
    )
