"""Hand-worked edge cases of parsing, classification and labelling rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sentinela.functions import calendar, classify, parse
from sentinela.plans import public_health, readings, reviews, vitals


def _col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_repaired_number(spark):
    got = _col(spark, ["23,5°C", "-5", "1.234,5", "abc", "61%"], "string", parse.repaired_number)
    assert got == [23.5, 5.0, None, None, 61.0]


def test_plain_decimal_and_wall_time(spark):
    got = _col(spark, ["36.5", "+3.", ".5", "1e3", " 5", "23,5", "NaN", None], "string",
               lambda c: parse.plain_decimal(c, "double"))
    assert got == [36.5, 3.0, 0.5, None, None, None, None, None]
    times = _col(spark, ["2026-03-03T07:02:34", "2026-03-03 07:02:34.000", "2026-03-03T07:02:34-03:00",
                         "03/03/2026 07:02", "2026-02-30T10:00:00", None], "string", parse.wall_time)
    assert times[:3] == [dt.datetime(2026, 3, 3, 7, 2, 34)] * 3
    assert times[3:] == [None, None, None]


def test_trusted_reading_rules(spark):
    rows = [("t", "37", 2, 1, 1), ("t", "37,1", 2, 1, 1), ("t", "20", 2, None, 1), ("t", "50", 2, None, 1),
            ("t", "999", 9, None, 1), ("t", "12.7", 1, None, 1)]
    df = spark.createDataFrame(rows, "data_hora string, valor string, fk_sensor int, fk_unid_medida int, fk_upa int")
    kept = [(r.fk_sensor, r.valor) for r in readings.trusted_readings(df).collect()]
    assert kept == [(2, 37.0), (2, 20.0), (9, 999.0), (1, 12.0)]


def test_severity_classes_in_order(spark):
    pairs = [(40.0, 86.0), (39.6, 95.0), (35.0, 89.0), (38.6, 91.0), (38.5, 91.0), (38.1, 91.5), (35.0, 90.0),
             (35.4, 95.0), (38.0, 92.0)]
    df = spark.createDataFrame(pairs, "t double, o double")
    labels = [r[0] for r in df.select(classify.severity_label(F.col("t"), F.col("o"))).collect()]
    from sentinela import rules
    assert labels == [label for label, _ in rules.SEVERITY_CLASSES]
    # A missing SpO2 falls through to the temperature rules.
    one = spark.createDataFrame([(40.0, None)], "t double, o double")
    assert one.select(classify.severity_label(F.col("t"), F.col("o"))).first()[0] == "Emergência - Febre Hipertermia"


def test_bands(spark):
    ages = _col(spark, [12, 13, 60, -1, None], "int", classify.age_band)
    assert ages == ["0–12", "13–17", "60+", "60+", "60+"]
    assert _col(spark, [None], "int", lambda c: classify.age_band(c, null_as_other=False)) == [None]
    hours = _col(spark, [0, 5, 6, 21, 23, None], "int", classify.hour_band)
    assert hours == ["0h-6h", "0h-6h", "6h-9h", "21h-24h", "21h-24h", "21h-24h"]


def test_birth_dates_and_ages(spark):
    births = _col(spark, ["03/04/2000", "12/31/2000", "x", "31/02/1990", "2000-01-02"], "string",
                  calendar.birth_date)
    assert births == [dt.date(2000, 4, 3), dt.date(2000, 12, 31), None, None, dt.date(2000, 1, 2)]
    df = spark.createDataFrame([(dt.date(2000, 5, 10), dt.datetime(2026, 5, 9, 10))], "b date, t timestamp_ntz")
    assert df.select(calendar.age_at(F.col("b"), F.col("t"))).first()[0] == 25


def test_symptom_tokens(spark):
    # Made-up notification texts for the test.
    df = spark.createDataFrame(
        [("febre e tosse, outros", None), ("dor/outros", None), ("covid 19", None), ("Febre", "tosse")],
        "s string, o string",
    )
    tokens = [r[0] for r in df.select(
        public_health.symptom_tokens(public_health.symptom_text(F.col("s"), F.col("o")))).collect()]
    assert tokens == [["FEBRE", "TOSSE"], ["DOR", "OUTROS"], [], ["FEBRE", "TOSSE"]]


def test_word_colour_last_and_first_sentiment(spark):
    # One made-up word seen first in a positive and then in a negative review.
    raw = spark.createDataFrame(
        [("2026-01-01T00:00:00", "a", "2026-02-01", 5, "bom"), ("2026-01-02T00:00:00", "b", "2026-02-01", 1, "bom")],
        "publishedAtDate string, reviewId string, scrapedAt string, stars int, text string",
    )
    tokens = reviews.review_tokens(raw)
    assert reviews.word_weights(tokens).first()["cor"] == "#dc3545"
    assert reviews.top_sentiment_words(tokens).first()["sentimento"] == "positivo"


def test_triage_rounding_is_exact(spark):
    # 36.5 and 36.6 average to 36.55 exactly, which rounds half up to 36.6.
    rows = [("2026-03-01T08:00:00", "36.5", 4, 1, 7), ("2026-03-01T09:00:00", "36.6", 4, 1, 7)]
    df = spark.createDataFrame(rows, "data_hora string, valor string, fk_sensor int, fk_upa int, fk_paciente long")
    day = vitals.patient_day_vitals(df).first()
    assert day.temperatura_media == 36.6 and day.fk_upa == 1 and day.leituras == 2


def test_wide_table_keeps_few_rows_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(readings, "ROWS_A_TASK", 100)
    rows = spark.range(4000, numPartitions=1).select(
        F.date_format(F.timestamp_seconds("id"), "yyyy-MM-dd'T'HH:mm:ss").alias("data_hora"), F.lit("23,5").alias("valor"),
        F.lit(2).alias("fk_sensor"), F.lit(1).alias("fk_unid_medida"), F.lit(3).alias("fk_upa"),
    )
    wide = readings.wide_sensor_table(rows)
    assert wide.where("temperatura_ambiente = 23.5 AND umidade IS NULL").count() == 4000
    assert wide.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).head()[0] < 200
