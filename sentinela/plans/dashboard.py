"""What the dashboard shows as a whole: its six tables published together, and
all figures of a site and day side by side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.plans import checkins, climate, vitals
from sentinela.plans.weather import weather_daily
from sentinela.sources.sinks import client_zone, latest, publish_together, published
from sentinela.sources.tables import read_table

# The date column of each table; the monthly one has a year and a month.
TABLE_DATES = {
    "triage_mart": "dia",
    "checkin_mart": "dia",
    "humidity_mart": "data",
    "occupancy_daily": "data",
    "occupancy_hourly": "data",
    "monthly_mart": "make_date(ano, mes, 1)",
}


def dashboard_tables(spark: SparkSession, root: str, as_of: dt.date = checkins.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The six tables of the dashboard, all from the same input."""
    readings, patients, sites = (read_table(spark, root, t) for t in ("readings", "patients", "sites"))
    weather = weather_daily(read_table(spark, root, "weather_payloads"))
    return {
        "triage_mart": vitals.triage_mart(readings, patients, sites),
        "checkin_mart": checkins.checkin_mart(readings, patients, sites, as_of),
        "humidity_mart": climate.humidity_mart(readings, sites, weather),
        "occupancy_daily": climate.occupancy_daily(readings),
        "occupancy_hourly": climate.occupancy_hourly(readings),
        "monthly_mart": climate.monthly_mart(readings, weather),
    }


def publication_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and first and last date of each published table, empty ones included."""
    report = None
    for name, table in tables.items():
        date = F.expr(TABLE_DATES[name])
        row = table.agg(F.count(F.lit(1)).alias("linhas"), F.min(date).alias("data_inicial"), F.max(date).alias("data_final"))
        row = row.select(F.lit(name).alias("tabela"), *row.columns)
        report = row if report is None else report.unionByName(row)
    return report


def site_day_scorecard(tables: dict[str, DataFrame], indoor_outdoor: DataFrame, sites: DataFrame) -> DataFrame:
    """Row per site and day that any of the dashboard's figures knows.

    Counts are 0 where there is nothing to count; other figures are null.
    """
    patient = F.col("fk_paciente").isNotNull()
    figures = {
        "pacientes": "bigint", "emergencias": "bigint", "criticos": "bigint", "checkins": "bigint",
        "media_pessoas": "int", "interna": "double", "externa": "double", "violacoes": "bigint",
    }
    parts = [
        tables["triage_mart"].groupBy("fk_upa", F.col("dia").alias("data")).agg(
            F.count_if(patient).alias("pacientes"),
            F.count_if(patient & F.col("classificacao").startswith("Emergência")).alias("emergencias"),
            F.count_if(patient & vitals.is_critical()).alias("criticos"),
        ),
        tables["checkin_mart"].groupBy("fk_upa", F.col("dia").alias("data")).agg(F.count(F.lit(1)).alias("checkins")),
        tables["occupancy_daily"].select("fk_upa", "data", "media_pessoas"),
        indoor_outdoor.select("fk_upa", "data", "interna", "externa"),
        climate.humidity_breaches(tables["humidity_mart"]).select("fk_upa", "data", "violacoes"),
    ]
    rows = None
    for part in parts:
        known = set(part.columns)
        part = part.select(
            F.col("fk_upa").cast("int").alias("fk_upa"), "data",
            *((F.col(c) if c in known else F.lit(None)).cast(kind).alias(c) for c, kind in figures.items()),
        )
        rows = part if rows is None else rows.unionByName(part)
    # each figure comes from one part only, so its maximum is its value
    days = rows.where("data IS NOT NULL").groupBy("fk_upa", "data").agg(*(F.max(c).alias(c) for c in figures))
    counts = list(figures)[:4]
    names = sites.select(F.col("id_upa").alias("_sid"), F.trim("nome").alias("nome_upa"))
    return days.join(names, days["fk_upa"] == names["_sid"], "left").select(
        "fk_upa", "data", "nome_upa", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts), *list(figures)[4:]
    )


def of_site_and_day(card: DataFrame, site: str | None = None, day: dt.date | None = None) -> DataFrame:
    """The rows of a site, by name without regard to case and outer spaces, and of a day; None is all."""
    if site is not None:
        card = card.where(F.lower(F.trim("nome_upa")) == F.lower(F.trim(F.lit(site))))
    return card if day is None else card.where(F.col("data") == F.lit(day))


def published_scorecard(spark: SparkSession, site: str | None = None, day: dt.date | None = None) -> DataFrame:
    """Read the scorecard that was published last; a day's files are opened alone."""
    return of_site_and_day(latest(spark, client_zone(spark, "site_day_scorecard")), site, day)


# ---------------------------------------------------------------------------
# Jobs


def dashboard_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return publication_report(publish_together(dashboard_tables(spark, root), client_zone(spark, "dashboard")))


def site_day_scorecard_job(spark: SparkSession, root: str, site: str | None = None, day: dt.date | None = None) -> DataFrame:
    readings, weather = read_table(spark, root, "readings"), weather_daily(read_table(spark, root, "weather_payloads"))
    indoor_outdoor = climate.indoor_outdoor_temperature(readings, weather)
    card = site_day_scorecard(dashboard_tables(spark, root), indoor_outdoor, read_table(spark, root, "sites"))
    card = card.repartition("data")  # one file a day
    return of_site_and_day(published(card, "site_day_scorecard", by=["data"]), site, day)
