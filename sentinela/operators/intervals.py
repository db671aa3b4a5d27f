"""Match points in time with the intervals that hold them.

A join on a time range alone compares every point of a key with every interval of
it.  Here each interval is listed under the hours it touches and each point under
its own hour, so the join is one on equal keys and hours.  A point has one hour,
so every match is found once, and a busy key is spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.calendar import hour_number


def within_intervals(points: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str) -> DataFrame:
    """Pairs of a point and an interval with equal ``key`` and ``start`` <= ``at`` <= ``end``.

    Both tables have ``key``; their other columns must not share names.  Rows with
    a null key or time match nothing, nor do intervals that end before they start.
    """
    hours = F.sequence(hour_number(F.col(start)), hour_number(F.col(end)))
    listed = intervals.where(F.col(start) <= F.col(end)).withColumn("__hour", F.explode(hours))
    placed = points.withColumn("__hour", hour_number(F.col(at)))
    return placed.join(listed, [key, "__hour"]).where(F.col(at).between(F.col(start), F.col(end))).drop("__hour")
