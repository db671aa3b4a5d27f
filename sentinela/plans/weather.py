"""Outdoor weather: daily temperatures from downloaded payloads, and hourly
weather aligned with air quality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.operators.quantiles import LOWER_MIDDLE, MEDIAN, UPPER_MIDDLE, values_at_ranks
from sentinela.sources.sinks import published, published_file
from sentinela.sources.tables import read_table

DAILY_PAYLOAD_SCHEMA = (
    "daily struct<time: array<string>, temperature_2m_min: array<double>,"
    " temperature_2m_max: array<double>>"
)
POLLUTANTS = ["pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "ozone", "sulphur_dioxide"]


def usable_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads whose body is JSON with three daily arrays of equal length.

    Adds ``daily``; unreadable, cut-off or error bodies are flagged
    ``usable = false`` so that a caller can count them.
    """
    parsed = payloads.withColumn(
        "daily", F.from_json("body", DAILY_PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})["daily"]
    )
    d = F.col("daily")
    ok = (
        d["time"].isNotNull()
        & d["temperature_2m_min"].isNotNull()
        & d["temperature_2m_max"].isNotNull()
        & (F.size(d["time"]) == F.size(d["temperature_2m_min"]))
        & (F.size(d["time"]) == F.size(d["temperature_2m_max"]))
        & F.col("body").isNotNull()
        & F.expr("try_parse_json(body) IS NOT NULL")
    )
    return parsed.withColumn("usable", F.coalesce(ok, F.lit(False)))


def weather_daily(payloads: DataFrame) -> DataFrame:
    """One row per date from the latest usable payload that contains it.

    Mean = (min + max) / 2 rounded half to even to one place, on exact
    decimals; null when either is null.
    """
    days = (
        usable_payloads(payloads)
        .where("usable")
        .select(
            "fetched_at",
            "fetch_id",
            F.inline(
                F.arrays_zip(
                    F.col("daily.time").alias("d"),
                    F.col("daily.temperature_2m_min").alias("lo"),
                    F.col("daily.temperature_2m_max").alias("hi"),
                )
            ),
        )
        .withColumn("data", F.try_to_date(F.col("d"), "yyyy-MM-dd"))
        .where(F.col("data").isNotNull())
    )
    latest = days.groupBy("data").agg(
        F.max_by(F.struct("lo", "hi"), F.struct("fetched_at", "fetch_id")).alias("v")
    )
    lo, hi = F.col("v.lo"), F.col("v.hi")
    mean = F.bround(
        (lo.cast("decimal(20,6)") + hi.cast("decimal(20,6)")) / F.lit(2), 1
    ).cast("double")
    return latest.select(
        "data",
        lo.alias("temperatura_minima"),
        hi.alias("temperatura_maxima"),
        F.when(lo.isNotNull() & hi.isNotNull(), mean).alias("temperatura_media"),
    )


def weather_air(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Hourly weather fully joined with air quality on the date text.

    Pollutant nulls take that pollutant's exact median over the joined rows;
    weather nulls stay.  Every measure becomes decimal(10,2), half up; the
    ISO time comes last and names are upper-cased.
    """
    w_measures = [c for c in weather.columns if c != "date"]
    a_measures = [c for c in air.columns if c != "date"]
    w = weather.select(F.col("date").alias("w_date"), *[F.col(c).alias(f"w_{c}") for c in w_measures])
    a = air.select(F.col("date").alias("a_date"), *[F.col(c).alias(f"a_{c}") for c in a_measures])
    joined = w.join(a, w["w_date"] == a["a_date"], "full").select(
        F.coalesce("w_date", "a_date").alias("date"),
        *[F.col(f"w_{c}").try_cast("decimal(38,10)").alias(c) for c in w_measures],
        *[F.col(f"a_{c}").try_cast("decimal(38,10)").alias(c) for c in a_measures],
    )
    filled_cols = [c for c in a_measures if c in POLLUTANTS]
    # One-row table of exact medians; its size is fixed, so the cross join
    # adds one broadcast row to every joined row.
    values = F.array(*[F.struct(F.lit(c).alias("medida"), F.col(c).alias("valor")) for c in filled_cols])
    middle = values_at_ranks(joined.select(F.inline(values)), ["medida"], "valor", MEDIAN)
    median = (F.col(LOWER_MIDDLE) + F.col(UPPER_MIDDLE)) / 2
    medians = middle.agg(*[F.max(F.when(F.col("medida") == c, median)).alias(f"m_{c}") for c in filled_cols])
    out = joined.crossJoin(F.broadcast(medians))
    measures = w_measures + a_measures
    cols = []
    for c in measures:
        v = F.coalesce(F.col(c), F.col(f"m_{c}")) if c in filled_cols else F.col(c)
        cols.append(F.round(v.cast("decimal(38,10)"), 2).try_cast("decimal(10,2)").alias(c.upper()))
    head = F.substring("date", 1, 19)
    iso = F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.date_format(head.try_cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss"),
    )
    return out.select(*cols, iso.alias("DATA_ISO"))


# ---------------------------------------------------------------------------
# Jobs


def weather_daily_job(spark: SparkSession, root: str) -> DataFrame:
    payloads = read_table(spark, root, "weather_payloads")
    published(usable_payloads(payloads).where("NOT usable").select("fetch_id", "fetched_at"), "weather_payloads_skipped")
    return published(weather_daily(payloads).orderBy("data"), "weather_daily").orderBy("data")


def weather_air_job(spark: SparkSession, root: str) -> DataFrame:
    joined = weather_air(read_table(spark, root, "weather_hourly"), read_table(spark, root, "air_quality"))
    return published_file(joined, "clima_qualidade_do_ar.csv")
