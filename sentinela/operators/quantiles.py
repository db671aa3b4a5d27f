"""Exact quantiles without gathering a column or a group in one task.

Equal values are counted first.  The counts are range-partitioned by group and
value, so that each partition holds a piece of the sorted order; the pieces' totals
say which ranks a piece covers, and the values at the wanted ranks are picked.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.sources.tables import scratch_path

LOWER_MIDDLE = "lower_middle"
UPPER_MIDDLE = "upper_middle"
#: Ranks whose values have the median as their mean.
MEDIAN = {LOWER_MIDDLE: lambda n: F.floor((n + 1) / 2), UPPER_MIDDLE: lambda n: F.floor(n / 2) + 1}


def values_at_ranks(df: DataFrame, by: list[str], value: str, ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Per group, ``n`` (its non-null values) and the values at the given ranks, 1 being the least.

    ``ranks`` maps an output column to a function of n.  Null is a group like any
    other; groups without a value have no row.
    """
    spark = df.sparkSession
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("__value")).agg(F.count(F.lit(1)).alias("__count"))
    # written, so that a value's piece of the order is settled before it is used twice
    folder = scratch_path(spark, "ranks")
    counts.repartitionByRange(*by, "__value").withColumn("__piece", F.spark_partition_id()).write.parquet(folder)
    counts = spark.read.parquet(folder)
    group = Window.partitionBy(*by)
    pieces = counts.groupBy(*by, "__piece").agg(F.sum("__count").alias("__size"))
    earlier = F.sum("__size").over(group.orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(
        *(F.col(c).alias(f"__{c}") for c in by), F.col("__piece").alias("__of"),
        F.coalesce(earlier, F.lit(0)).alias("__before"), F.sum("__size").over(group).alias("n"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by]
    rows = counts.join(pieces, reduce(Column.__and__, same, F.col("__piece") == F.col("__of")))
    upto = F.col("__before") + F.sum("__count").over(Window.partitionBy(*by, "__piece").orderBy("__value"))
    rows = rows.withColumn("__upto", upto)
    picked = [
        F.max(F.when((rank(F.col("n")) > F.col("__upto") - F.col("__count")) & (rank(F.col("n")) <= F.col("__upto")), F.col("__value"))).alias(name)
        for name, rank in ranks.items()
    ]
    return rows.groupBy(*by).agg(F.max("n").alias("n"), *picked)
