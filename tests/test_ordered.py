"""Ordered repairs equal a plain sequential scan, however the order is cut."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sentinela.operators.ordered import _in_pieces, forward_fill, ordered_repair


@pytest.fixture(params=[1, 7, 60])
def pieces(spark, request):
    """Cuts the order into this many pieces, however small they are."""
    settings = {"spark.sql.shuffle.partitions": request.param, "spark.sql.adaptive.coalescePartitions.enabled": False}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def _sequential_repair(rows):
    """Row-by-row model: last valid site id and median of the last 3 valid temps."""
    last_site, history, out = None, [], []
    for key, site, temp in sorted(rows, key=lambda r: r[0]):
        site_ok = site is not None and 1 <= site <= 34
        temp_ok = temp is not None and 35 <= temp <= 42
        new_site = site if site_ok else last_site
        new_temp = temp if temp_ok else (sorted(history[-3:])[1] if len(history) >= 3 else None)
        if site_ok:
            last_site = site
        if temp_ok:
            history.append(temp)
        out.append((key, new_site, new_temp))
    return out


def test_ordered_repair_matches_sequential_model(spark, pieces):
    rnd = random.Random(pieces)
    rows = []
    for key in range(300):
        site = rnd.choice([None, 0, 35, 99, -1] + list(range(1, 35)))
        temp = rnd.choice([None, 0.0, 3.7, 367.0, 50.0] + [35 + i / 2 for i in range(15)])
        rows.append((key, site, temp))
    df = spark.createDataFrame(rows, "k long, site int, temp double").repartition(5)
    result = ordered_repair(
        df,
        order=[F.col("k")],
        last_valid={"site": F.when(F.col("site").between(1, 34), F.col("site"))},
        median_of_last3={"temp": F.when(F.col("temp").between(35, 42), F.col("temp"))},
    )
    assert sorted((r.k, r.site, r.temp) for r in result.collect()) == _sequential_repair(rows)
    assert result.columns == df.columns


def test_visit_repair_edge_cases(spark):
    # Site ids 99, 3, null, 0, 34 and temperatures 36, null, 38, 37, 50, 40, null.
    rows = [(1, 99, 36.0), (2, 3, None), (3, None, 38.0), (4, 0, 37.0), (5, 34, 50.0),
            (6, None, 40.0), (7, None, None)]
    df = spark.createDataFrame(rows, "k long, site int, temp double")
    result = ordered_repair(
        df, [F.col("k")],
        {"site": F.when(F.col("site").between(1, 34), F.col("site"))},
        {"temp": F.when(F.col("temp").between(35, 42), F.col("temp"))},
    )
    got = [(r.site, r.temp) for r in result.orderBy("k").collect()]
    assert [g[0] for g in got] == [None, 3, 3, 3, 34, 34, 34]
    assert [g[1] for g in got] == [36.0, None, 38.0, 37.0, 37.0, 40.0, 38.0]


def test_forward_fill_matches_sequential_model(spark, pieces):
    """Most rows are of one group and one hour; a missing group fills from its own rows."""
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 2, 2, 2]), k, rnd.choice([None, None, 1.0, 2.0, 99.0])) for k in range(200)]
    df = spark.createDataFrame(rows, "g int, k long, v double").repartition(4)
    result = forward_fill(df, "v", ["g"], [F.col("k")], out="f")
    assert result.columns == ["g", "k", "v", "f"]
    last = {}
    for g, k, v in rows:
        last[g] = last.get(g) if v is None else v
        rows[k] = (g, k, v, last[g])
    assert sorted(map(tuple, result.collect()), key=lambda r: r[1]) == rows


def test_busy_hour_is_split(spark, pieces):
    """Rows of one and the same second fill several pieces, if there are several."""
    df = spark.range(5000).select(F.lit(7).alias("t"), "id")
    assert _in_pieces(df, [], [F.col("t"), F.col("id")]).select("__piece").distinct().count() == pieces


def test_forward_fill_with_sort_directions(spark, pieces):
    rows = [(1, 1, None), (1, 1, 5.0), (1, 2, None), (2, 1, None)]
    df = spark.createDataFrame(rows, "g int, k long, v double")
    got = forward_fill(df, "v", ["g"], [F.col("k").asc(), F.col("v").asc_nulls_first()], out="f")
    result = sorted(((r.g, r.k, r.f) for r in got.collect()), key=lambda x: (x[0], x[1], x[2] or -1))
    assert result == [(1, 1, None), (1, 1, 5.0), (1, 2, 5.0), (2, 1, None)]
