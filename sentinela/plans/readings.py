"""The long sensor readings table: trusted cleaning, its audit, the wide pivot
and snapshots of the raw files.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import rules
from sentinela.functions import parse
from sentinela.sources.sinks import published
from sentinela.sources.tables import read_table, shared_dir

TRUSTED_COLUMNS = ["data_hora", "valor", "fk_sensor", "fk_unid_medida", "fk_upa"]
ROWS_A_TASK = 500_000


def _rule_violation(value: F.Column, rule_set: dict) -> F.Column:
    """True when a (sensor, unit) rule applies and the value is outside it."""
    sensor, unit = F.col("fk_sensor"), F.col("fk_unid_medida")
    out = F.lit(False)
    for (s, u), rng in rule_set.items():
        if u == "any":
            applies = sensor == s
        elif u is None:
            applies = (sensor == s) & unit.isNull()
        else:
            applies = (sensor == s) & (unit == u)
        out = out | (applies & ~value.between(rng.low, rng.high))
    return out


def _trusted_value() -> F.Column:
    v = parse.repaired_number("valor")
    return F.when(F.col("fk_sensor") == rules.HEAD_COUNT, F.floor(v).cast("double")).otherwise(v)


def _trusted_keep(rule_set: dict) -> F.Column:
    v = F.col("valor")
    return v.isNotNull() & ~F.coalesce(_rule_violation(v, rule_set), F.lit(False))


def trusted_readings(readings: DataFrame, rule_set: dict | None = None) -> DataFrame:
    """Five conformed columns, repaired numbers, per-sensor range rules.

    Each comma becomes a dot and everything but digits and dots is deleted
    before reading the number; head counts are truncated.  Rows with no value
    or outside their (sensor, unit) rule drop; sensors without a rule stay.
    """
    rule_set = rule_set or rules.TRUSTED_READING_RULES
    repaired = readings.select(
        "data_hora",
        _trusted_value().alias("valor"),
        F.col("fk_sensor").cast("int"),
        F.col("fk_unid_medida").cast("int"),
        F.col("fk_upa").cast("int"),
    )
    return parse.computed_once(repaired).where(_trusted_keep(rule_set))


def reading_quality_audit(readings: DataFrame, rule_set: dict | None = None) -> DataFrame:
    """Rows per sensor before and after cleaning, in one pass over the table."""
    rule_set = rule_set or rules.TRUSTED_READING_RULES
    flagged = readings.select("fk_sensor", "fk_unid_medida", _trusted_value().alias("valor")).select(
        "fk_sensor", _trusted_keep(rule_set).alias("kept")
    )
    return (
        flagged.groupBy(F.col("fk_sensor").cast("int").alias("fk_sensor"))
        .agg(F.count(F.lit(1)).alias("linhas_entrada"), F.count_if("kept").alias("linhas_saida"))
        .withColumn("linhas_removidas", F.col("linhas_entrada") - F.col("linhas_saida"))
    )


def wide_sensor_table(readings: DataFrame) -> DataFrame:
    """One row per (time, site) of the trusted readings with head count, room temperature and humidity.

    The pivot values are listed up front, so no extra job is needed to find
    them; each measure is the smallest value of its kind in the group.

    Nearly every reading has a group of its own, so grouping before rows are
    dealt out would only fill memory.  They are dealt to as many tasks as keep
    the groups of each bounded.
    """
    tasks = readings.count() // ROWS_A_TASK + 1
    sensor, unit, v = F.col("fk_sensor"), F.col("fk_unid_medida"), F.col("valor")
    measures = {
        "qtd_pessoas": F.when(sensor == rules.HEAD_COUNT, v),
        "temperatura_ambiente": F.when((sensor == rules.ROOM) & (unit == rules.CELSIUS), v),
        "umidade": F.when((sensor == rules.ROOM) & (unit == rules.PERCENT), v),
    }
    rows = trusted_readings(readings).select(
        parse.wall_time("data_hora").alias("data_hora"), "fk_upa", *(m.alias(name) for name, m in measures.items())
    )
    dealt = rows.repartition(tasks, "data_hora", "fk_upa")
    return dealt.groupBy("data_hora", "fk_upa").agg(*(F.min(name).alias(name) for name in measures))


def reading_snapshot(readings: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The raw readings unchanged, plus the parsed time and the run's timestamp."""
    return readings.select(
        "data_hora", "valor", "fk_sensor", "fk_unid_medida", "fk_upa",
        F.col("fk_paciente").cast("bigint"), "arquivo_origem",
        parse.wall_time("data_hora").alias("data_hora_ts"),
        F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"),
    )


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Append a snapshot under ``path``, filed by ``run_ts``; older runs stay."""
    snapshot.withColumn("run", F.col("run_ts")).write.mode("append").partitionBy("run").parquet(path)


# ---------------------------------------------------------------------------
# Jobs


def trusted_readings_job(spark: SparkSession, root: str) -> DataFrame:
    readings = read_table(spark, root, "readings")
    published(reading_quality_audit(readings), "trusted_readings_counts")
    return published(trusted_readings(readings), "trusted_readings")


def reading_quality_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return reading_quality_audit(read_table(spark, root, "readings"))


def wide_sensor_table_job(spark: SparkSession, root: str) -> DataFrame:
    return wide_sensor_table(read_table(spark, root, "readings"))


def reading_snapshot_job(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    path = os.path.join(shared_dir(spark), "sentinela", "reading_snapshots")
    write_snapshot(reading_snapshot(read_table(spark, root, "readings"), run_ts), path)
    return spark.read.parquet(path).where(F.col("run_ts") == F.lit(run_ts).cast("timestamp_ntz")).drop("run")
