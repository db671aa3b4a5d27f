"""Text functions on hand-worked values, nulls and edges included; all are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from sentinela.functions import text


def _each(spark, function, values):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, c string")
    return [r[0] for r in rows.orderBy("i").select(function(F.col("c"))).collect()]


def test_unicode_fold(spark):
    values = ["São João", "plain a\nb", "ﬁm ½ ß", "日本 é", "", None]
    assert _each(spark, text.unicode_fold, values) == ["SAO JOAO", "PLAIN A\nB", "FIM 1⁄2 SS", "日本 E", "", None]


def test_fold_accents_keeps_other_characters(spark):
    assert _each(spark, text.fold_accents, ["ÁÇõü", "ñ ß 日", "", None]) == ["ACou", "ñ ß 日", "", None]


def test_clean_category_text(spark):
    values = ["  Urgência c/ observação  até 24h. ", "\tñ", None]
    assert _each(spark, text.clean_category_text, values) == ["URGENCIA C OBSERVACAO  ATE 24H", "", None]


def test_headers():
    assert [text.ascii_upper_header(n) for n in ("Descrição do CBO", " a-b ")] == ["DESCRICAO_DO_CBO", "AB"]
    assert [text.snake_header(n) for n in ("dataPublicacao", "GOOGLE_Nome_Upa", "HTTPCode")] == ["data_publicacao", "google_nome_upa", "http_code"]
