"""Raw-zone files, and results that odd input once broke; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentinela.plans import climate, public_health, raw_zone
from sentinela.sources.encrypted import NothingDecrypted

FILES = "caminho string, conteudo binary"


def test_sensor_files_of_both_dialects(spark):
    new = 'fk_upa,VALOR,data_hora,fk_sensor\n3,"23,5",2026-02-01T10:00:00,2\n\n4,null,,x\n5,"cut'
    old = "FK_UPA;FK_SENSOR;VALOR;DATA_HORA\r\n7;4;36,5°C;NULL\r\n7;4;null;b;too many\r\n"
    files = [("sensores/a.csv", bytearray(new.encode())), ("sensores_antigos/b.csv", bytearray(old.encode("latin-1")))]
    loaded, malformed, counts = raw_zone.load_sensor_files(spark.createDataFrame(files, FILES))
    assert sorted(map(tuple, loaded.collect()), key=str) == [
        ("sensores/a.csv", "2026-02-01T10:00:00", "23,5", 2, None, 3, None),
        ("sensores/a.csv", None, None, None, None, 4, None),
        ("sensores_antigos/b.csv", None, "36,5°C", 4, None, 7, None),
    ]
    assert {r["linha"] for r in malformed.collect()} == {'5,"cut', "7;4;null;b;too many"}
    assert sorted(map(tuple, counts.collect())) == [("sensores/a.csv", 2, 1), ("sensores_antigos/b.csv", 1, 1)]


def test_sensor_file_of_many_lines(spark):
    line = "2026-02-01T10:00:00,23.5,2,1,3,\n"
    text = "data_hora,valor,fk_sensor,fk_unid_medida,fk_upa,fk_paciente\n" + line * 40_000
    files = spark.createDataFrame([("sensores/a.csv", bytearray(text.encode()))], FILES)
    loaded, malformed, counts = raw_zone.load_sensor_files(files)
    assert loaded.where("valor = '23.5' AND fk_upa = 3").count() == 40_000
    assert malformed.isEmpty()
    assert [tuple(r) for r in counts.collect()] == [("sensores/a.csv", 40_000, 0)]


def test_climate_files_that_are_no_list_are_skipped(spark):
    texts = ['[{"data":"2025-01-02","chuva_mm":3},\n{"x":1}]', '{"error":true}', '[{"data":"2025-01-01"}', "[] trailing"]
    files = spark.createDataFrame([(f"clima/{i}", bytearray(t.encode())) for i, t in enumerate(texts)], FILES)
    days, skipped = raw_zone.climate_days(files)
    found = {(r["data"], r["chuva_mm"]) for r in days.collect()}
    assert found == {(dt.date(2025, 1, 2), 3.0), (None, None)}
    assert {r[0] for r in skipped.collect()} == {"clima/1", "clima/2", "clima/3"}


def test_sheet_times(spark):
    cells = {
        "2026-03-01 06:20:05": dt.datetime(2026, 3, 1, 6, 20, 5),
        "2026-03-01T06:20": dt.datetime(2026, 3, 1, 6, 20),
        "02/03/2026": dt.datetime(2026, 3, 2),
        "25569": dt.datetime(1970, 1, 1),
        "46082.4368055556": dt.datetime(2026, 3, 1, 10, 29),
        "31/02/2026": None,
        "2026-03-01 25:00": None,
        "": None,
        "-": None,
    }
    rows = spark.createDataFrame([(c,) for c in cells], "c string")
    assert {r["c"]: r["t"] for r in rows.select("c", raw_zone.sheet_time(F.col("c")).alias("t")).collect()} == cells


def test_encrypted_visits(spark):
    key, text = b"k" * 32, "ID_ATENDIMENTO,data,fk_upa\n5,2026-02-01,7\n6,,\n"
    files = spark.createDataFrame([("atendimentos/a", bytearray(text.encode())), ("atendimentos/b", bytearray(b"damaged"))], FILES)
    sealed = F.when(F.col("caminho") == "atendimentos/a", F.aes_encrypt("conteudo", F.lit(bytearray(key)), F.lit("GCM")))
    files = files.withColumn("conteudo", F.coalesce(sealed, "conteudo"))
    rows = raw_zone.encrypted_visits(files, key).select("id_atendimento", "data", "fk_upa", "saida").collect()
    assert sorted(map(tuple, rows)) == [(5, "2026-02-01", 7, None), (6, None, None, None)]
    with pytest.raises(NothingDecrypted):
        raw_zone.encrypted_visits(files, b"x" * 32)


def test_huge_head_count_drops(spark):
    rows = [("2026-03-01T10:00:00", v, 1, None, 3) for v in ("10", "13", "9" * 20, "-1")]
    readings = spark.createDataFrame(rows, "data_hora string, valor string, fk_sensor int, fk_unid_medida int, fk_upa int")
    assert [tuple(r) for r in climate.occupancy_daily(readings).collect()] == [(3, dt.date(2026, 3, 1), 11)]


def test_district_does_not_depend_on_row_order(spark, small):
    raw = spark.read.parquet(f"{small}/flu_notifications.parquet")
    counts = [
        sorted(map(str, public_health.flu_cases_by_district_day(public_health.flu_cases(x)).collect()))
        for x in (raw, raw.orderBy(F.desc("dataNotificacao"), "idade"))
    ]
    assert counts[0] == counts[1]
