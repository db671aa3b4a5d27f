"""Outer joins keep every row without a key, and spread them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sentinela.operators.joins import spread_key
from sentinela.plans.visits import sensor_visit_alignment


def test_rows_without_a_key_get_different_spread_keys(spark):
    rows = spark.range(100).withColumn("key", F.when(F.col("id") < 10, F.lit(7)).cast("long"))
    spread = rows.select("key", spread_key(F.col("key"), "id").alias("s"))
    assert spread.where("key IS NOT NULL").distinct().count() == 1
    assert spread.where("key IS NULL").distinct().count() == 90


def test_visits_without_a_time_stay_unmatched(spark):
    t = dt.datetime(2026, 4, 1, 10)
    wide = spark.createDataFrame(
        [(t, 1, 5.0), (t, 2, 6.0), (dt.datetime(2026, 4, 1, 11), 1, 7.0), (None, 1, 8.0)],
        "data_hora timestamp_ntz, fk_upa int, qtd_pessoas double",
    ).withColumns({"temperatura_ambiente": F.lit(None).cast("double"), "umidade": F.lit(None).cast("double")})
    visits = spark.createDataFrame(
        [("2026-04-01T10:00:00", 3, 1), (None, 3, 2), (None, None, 3), (None, None, 3), ("2026-04-02T10:00:00", 4, 4)],
        "data_hora string, fk_upa int, id_atendimento long",
    ).withColumns({"fk_paciente": F.lit(None).cast("long"), "temperatura_paciente": F.lit(36.5), "oximetria_paciente": F.lit(97.0)})
    rows = sensor_visit_alignment(wide, visits).select("fk_upa", "qtd_pessoas", "id_atendimento").collect()
    expected = [(1, 5.0, 1), (2, 6.0, 1), (1, 7.0, None), (3, None, 2), (None, None, 3), (None, None, 3), (4, None, 4)]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))
