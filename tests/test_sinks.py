"""Round trips of the sinks in fresh folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sentinela.plans import public_health
from sentinela.sources.sinks import latest, latest_together, publish, publish_file, publish_together
from sentinela.sources.tables import read_table


def test_published_text_equals_the_rows(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-sink-"), "febre_amarela")
    cases = public_health.yellow_fever_cases(read_table(spark, small, "fever_cases"))
    dialect = {"header": True, "sep": ";", "encoding": "ISO-8859-1", "nullValue": "NULL"}
    for _ in range(2):
        back = publish(cases, out, "csv", **dialect)
    assert sorted(map(str, back.collect())) == sorted(map(str, cases.collect()))
    assert latest(spark, out, "csv", **dialect).count() == cases.count()


def test_new_version_keeps_only_new_rows(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-sink-"), "t")
    sites = read_table(spark, small, "sites")
    publish(sites, out)
    assert publish(sites.limit(3), out).count() == 3
    assert latest(spark, out).count() == 3


def test_named_file_is_replaced_whole(spark):
    """Nulls, empty text, quotes, separators, line breaks and outer spaces come back as they were (all made up)."""
    path = os.path.join(tempfile.mkdtemp(prefix="run-sink-"), "tabela.csv")
    rows = [(1, None, ""), (2, ' a "b"; c ', "x\r\ny"), (None, "\\N x", "ção")]
    publish_file(spark.createDataFrame(rows * 50, "n int, a string, b string").repartition(4), path)
    again = spark.createDataFrame(rows, "n int, a string, b string")
    assert sorted(map(str, publish_file(again, path).collect())) == sorted(map(str, again.collect()))
    assert os.path.isfile(path) and os.listdir(os.path.dirname(path)).count("tabela.csv") == 1
    assert not [name for name in os.listdir(os.path.dirname(path)) if name.startswith("tabela.csv.")]


def test_tables_published_together_change_together(spark):
    folder = tempfile.mkdtemp(prefix="run-sink-")
    first = {name: spark.range(3) for name in "abc"}
    assert {n: t.count() for n, t in publish_together(first, folder).items()} == {"a": 3, "b": 3, "c": 3}
    broken = {"a": spark.range(5), "b": spark.range(5), "c": spark.range(5).select(F.raise_error(F.lit("not built")).alias("id"))}
    with pytest.raises(Exception, match="not built"):
        publish_together(broken, folder)
    assert {n: t.count() for n, t in latest_together(spark, folder).items()} == {"a": 3, "b": 3, "c": 3}
    publish_together({name: spark.range(4) for name in "abc"}, folder)
    assert {t.count() for t in latest_together(spark, folder).values()} == {4}
