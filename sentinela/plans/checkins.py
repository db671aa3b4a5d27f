"""Biometric check-ins and the site and patient dimensions.

A check-in is a sensor-5 reading whose value is the patient's biometric token.
Tokens are matched on their lower-cased, trimmed text; the patient side is
decoded from bytes with invalid sequences replaced, so a damaged blob never
fails a job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import rules
from sentinela.functions import calendar, classify, parse, text
from sentinela.sources.sinks import published
from sentinela.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 5, 1)


def patient_tokens(patients: DataFrame) -> DataFrame:
    """id_paciente, nome, birth text, home site and the normalised token."""
    return patients.select(
        "id_paciente", "nome", "data_nascimento", F.col("fk_upa").alias("p_fk_upa"),
        F.lower(text.strip_white(text.utf8_text(F.col("biometria")))).alias("p_token"),
    ).where(F.col("p_token").isNotNull())


def scans(readings: DataFrame) -> DataFrame:
    """Check-in readings with a value, and their normalised token."""
    return readings.where((F.col("fk_sensor") == rules.CHECK_IN) & F.col("valor").isNotNull()).withColumn(
        "token", F.lower(text.strip_white(F.col("valor")))
    )


def checkin_mart(readings: DataFrame, patients: DataFrame, sites: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per scan and matching patient (none gives one row of nulls)."""
    s = scans(readings)
    p = patient_tokens(patients)
    joined = s.join(p, s["token"] == p["p_token"], "left")
    t = parse.wall_time("data_hora")
    birth = calendar.birth_date(F.col("data_nascimento"))
    age = calendar.age_in_years_approx(birth, F.lit(as_of).cast("date"))
    site = sites.select(F.col("id_upa").alias("_sid"), F.col("nome").alias("nome_upa"))
    out = joined.withColumn("t", t).withColumn("idade", age)
    out = out.join(site, out["fk_upa"] == site["_sid"], "left")
    return out.select(
        "token", "nome", "idade",
        classify.age_band(F.col("idade")).alias("faixa_etaria"),
        F.to_date("t").alias("dia"),
        F.date_format("t", "HH:mm:ss").alias("hora"),
        classify.hour_band(F.hour("t")).alias("faixa_hora"),
        F.col("fk_upa").cast("int"), "nome_upa",
    )


def checkin_bands(mart: DataFrame) -> DataFrame:
    """Check-in chart rows: site name folded for matching, text date, bands
    with plain hyphens."""
    def plain(c: str) -> F.Column:
        return F.translate(F.trim(F.col(c)), "–", "-")

    return mart.select(
        F.lower(text.strip_white(F.col("nome_upa"))).alias("nome_upa"),
        F.coalesce(F.date_format("dia", "dd/MM/yyyy"), F.lit("")).alias("data"),
        plain("faixa_etaria").alias("faixa_etaria"),
        plain("faixa_hora").alias("faixa_hora"),
    )


def checkin_distribution(readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Check-ins per site and day by hour band and exact age band, zero-filled.

    One aggregation with a count per band pair, then an explode of the fixed
    35-pair grid, so no join to a calendar of bands is needed.
    """
    s = scans(readings).select("token", "data_hora")
    p = patient_tokens(patients)
    rows = s.join(p, s["token"] == p["p_token"], "inner").select(
        F.col("p_fk_upa").alias("fk_upa"),
        parse.wall_time("data_hora").alias("t"),
        calendar.birth_date(F.col("data_nascimento")).alias("birth"),
    ).where(F.col("t").isNotNull())
    age = calendar.age_at(F.col("birth"), F.col("t"))
    rows = rows.select(
        "fk_upa", F.to_date("t").alias("data"),
        classify.hour_band(F.hour("t"), style="en").alias("hb"),
        classify.age_band(age).alias("ab"),
    )
    pairs = [(h, a) for h in classify.hour_band_labels("en") for a in classify.age_band_labels()]
    counts = [
        F.struct(
            F.lit(h).alias("faixa_hora"), F.lit(a).alias("faixa_etaria"),
            F.count_if((F.col("hb") == h) & (F.col("ab") == a)).alias("checkins"),
        )
        for h, a in pairs
    ]
    per_day = rows.groupBy("fk_upa", "data").agg(F.array(*counts).alias("cells"))
    return per_day.select(F.col("fk_upa").cast("int"), "data", F.inline("cells"))


def checkin_identity_misses(readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Per site: scans, scans that match a registered patient, and the rest.

    Patients are first reduced to their distinct tokens, so a token shared by
    two patients still counts a scan once.
    """
    s = scans(readings)
    tokens = patient_tokens(patients).select("p_token").distinct()
    joined = s.join(tokens, s["token"] == tokens["p_token"], "left")
    return joined.groupBy(F.col("fk_upa").cast("int").alias("fk_upa")).agg(
        F.count(F.lit(1)).alias("escaneamentos"),
        F.count_if(F.col("p_token").isNotNull()).alias("encontrados"),
    ).withColumn("nao_encontrados", F.col("escaneamentos") - F.col("encontrados"))


def site_directory(sites: DataFrame) -> DataFrame:
    """Sites for the dashboard menu: id and trimmed name, no blanks or zero ids."""
    name = text.strip_white(F.col("nome"))
    return sites.where(
        F.col("id_upa").isNotNull() & (F.col("id_upa") != 0) & name.isNotNull() & (name != "")
    ).select(F.col("id_upa").cast("int"), name.alias("nome"))


def site_name_lookup(readings: DataFrame, visits: DataFrame, sites: DataFrame) -> DataFrame:
    """Name for every site id used in readings or visits; 'UPA <id>' when unknown."""
    ids = (
        readings.select(F.col("fk_upa").cast("int").alias("fk_upa"))
        .union(visits.select(F.col("fk_upa").cast("int").alias("fk_upa")))
        .where(F.col("fk_upa").isNotNull())
        .distinct()
    )
    names = sites.select(
        F.col("id_upa").cast("int").alias("_sid"), text.strip_white(F.col("nome")).alias("_n")
    ).groupBy("_sid").agg(F.min("_n").alias("_n"))
    out = ids.join(names, ids["fk_upa"] == names["_sid"], "left")
    fallback = F.concat(F.lit("UPA "), F.col("fk_upa").cast("string"))
    return out.select(
        "fk_upa", F.when(F.col("_n").isNull() | (F.col("_n") == ""), fallback).otherwise(F.col("_n")).alias("nome_upa")
    )


def patient_extract(patients: DataFrame) -> DataFrame:
    """Five patient columns with the biometric blob as UTF-8 text."""
    return patients.select(
        F.col("id_paciente").cast("bigint"), "nome", "cpf", "data_nascimento",
        text.utf8_text(F.col("biometria")).alias("biometria"),
    )


# ---------------------------------------------------------------------------
# Jobs


def _mart(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    return checkin_mart(
        read_table(spark, root, "readings"), read_table(spark, root, "patients"),
        read_table(spark, root, "sites"), as_of,
    )


def checkin_mart_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    published(checkin_identity_misses_job(spark, root), "checkin_identity_misses")
    return published(_mart(spark, root, as_of), "checkin_mart")


def checkin_bands_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return checkin_bands(_mart(spark, root, as_of))


def checkin_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return checkin_distribution(read_table(spark, root, "readings"), read_table(spark, root, "patients"))


def checkin_identity_misses_job(spark: SparkSession, root: str) -> DataFrame:
    return checkin_identity_misses(read_table(spark, root, "readings"), read_table(spark, root, "patients"))


def site_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return site_directory(read_table(spark, root, "sites"))


def site_name_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return site_name_lookup(
        read_table(spark, root, "readings"), read_table(spark, root, "visits"), read_table(spark, root, "sites")
    )


def patient_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_extract(read_table(spark, root, "patients"))
