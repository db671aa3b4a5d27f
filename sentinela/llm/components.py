"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and the node itself.

    With ``both_ways`` only larger neighbours move; without, each node's smaller
    ones do, and the node too.  Neither step changes what is connected.
    """
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = edges.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node with a link, component being its least node.

    ``edges`` has two columns of node ids, a and b, in any order.  Every round
    is written to ``folder``, so it survives lost executors; chains of n nodes
    take about log2(n) rounds.
    """
    spark = edges.sparkSession
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    seen, number = None, 0
    while True:
        edges.write.parquet(f"{folder}/round-{number}")
        edges = spark.read.parquet(f"{folder}/round-{number}")
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head())
        if state == seen or not state[0]:
            break
        seen, number = state, number + 1
        edges = _point_to_least(_point_to_least(edges, True), False)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
