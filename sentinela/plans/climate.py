"""Head counts, room temperature and humidity: the occupancy and indoor-climate
marts, their dashboard series and KPIs, and the monthly mart.

Every mart is one aggregation over the readings (map-side partial, then a
shuffle on the grouping key).  Hour grids are built from per-group
conditional aggregates or a per-site hour sequence, never by joining raw
readings to a calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela import rules
from sentinela.functions import calendar, classify, parse
from sentinela.operators.ordered import forward_fill
from sentinela.plans.weather import weather_daily
from sentinela.sources.sinks import published
from sentinela.sources.tables import read_table

def _sensor() -> F.Column:
    return F.col("fk_sensor")


def _unit() -> F.Column:
    return F.col("fk_unid_medida")


def _is_room_temperature() -> F.Column:
    return (_sensor() == rules.ROOM) & (_unit() == rules.CELSIUS)


def _is_humidity() -> F.Column:
    return (_sensor() == rules.ROOM) & (_unit() == rules.PERCENT)


def _timed(readings: DataFrame, value: F.Column, where: F.Column) -> DataFrame:
    """Rows matching ``where`` with t (wall time) and v; rows without t drop."""
    return (
        readings.where(where)
        .select("fk_upa", "fk_sensor", "fk_unid_medida", parse.wall_time("data_hora").alias("t"), value.alias("v"))
        .where(F.col("t").isNotNull())
    )


def _head_counts(readings: DataFrame, low: int = 0, high: int = 200) -> DataFrame:
    v = parse.truncate_toward_zero(parse.plain_decimal("valor")).try_cast("long")
    rows = _timed(readings, v, _sensor() == rules.HEAD_COUNT)
    return rows.where(F.col("v").between(low, high))


def _truncated_mean() -> F.Column:
    # Counts are non-negative whole numbers: integer division truncates exactly.
    return F.expr("sum(v) div count(v)").cast("int")


def occupancy_daily(readings: DataFrame) -> DataFrame:
    """Mean head count per site and day, truncated to a whole number."""
    return (
        _head_counts(readings)
        .groupBy("fk_upa", F.to_date("t").alias("data"))
        .agg(_truncated_mean().alias("media_pessoas"))
    )


def occupancy_hourly(readings: DataFrame) -> DataFrame:
    """Mean head count per site, day and hour, truncated to a whole number."""
    return (
        _head_counts(readings)
        .groupBy("fk_upa", F.to_date("t").alias("data"), F.hour("t").alias("hora"))
        .agg(_truncated_mean().alias("media_pessoas"))
    )


def occupancy_day_series(daily: DataFrame) -> DataFrame:
    """Daily means as a ``dd/MM`` series, leaving out zero or missing means."""
    m = F.col("media_pessoas")
    return daily.where(m.isNotNull() & (m != 0)).select(
        "fk_upa", "data", F.date_format("data", "dd/MM").alias("dia_mes"), "media_pessoas"
    )


def occupancy_hour_series(hourly: DataFrame) -> DataFrame:
    """Hourly means labelled by ``dd/MM`` (years stay separate rows)."""
    return hourly.select(
        "fk_upa", "data", F.date_format("data", "dd/MM").alias("dia_mes"), "hora", "media_pessoas"
    )


def hourly_occupancy_profile(readings: DataFrame) -> DataFrame:
    """Mean head count per day and hour across all sites, no range filter."""
    rows = _timed(readings, parse.plain_decimal("valor"), _sensor() == rules.HEAD_COUNT).where(
        F.col("v").isNotNull()
    )
    return rows.groupBy(F.to_date("t").alias("data"), F.hour("t").alias("hora")).agg(
        F.count(F.lit(1)).alias("leituras"), F.avg("v").cast("double").alias("media_pessoas")
    )


def occupancy_temperature_overlay(readings: DataFrame) -> DataFrame:
    """Hourly occupancy and room temperature side by side, 0 for a missing side."""
    occ = _sensor() == rules.HEAD_COUNT
    rows = _timed(readings, parse.plain_decimal("valor"), occ | _is_room_temperature()).where(
        F.col("v").isNotNull()
    )
    return rows.groupBy(F.to_date("t").alias("data"), F.hour("t").alias("hora")).agg(
        F.coalesce(F.avg(F.when(occ, F.col("v"))).cast("double"), F.lit(0.0)).alias("ocupacao_media"),
        F.coalesce(
            F.avg(F.when(_is_room_temperature(), F.col("v"))).cast("double"), F.lit(0.0)
        ).alias("temperatura_media"),
    )


def occupancy_temperature_profile(readings: DataFrame) -> DataFrame:
    """Exactly 24 hourly rows per site and day of mean occupancy and temperature.

    Values are read spreadsheet-style (first comma to a dot, leading number);
    text without a number counts as 0.  Readings are averaged by hour first, so
    only the (at most 24) means of a day are gathered to fill its empty hours.
    """
    occ = _sensor() == rules.HEAD_COUNT
    value = F.coalesce(parse.sheet_number("valor"), F.lit(0.0))
    rows = _timed(readings, value, occ | _is_room_temperature())
    hourly = rows.groupBy("fk_upa", F.to_date("t").alias("data"), F.hour("t").alias("hora")).agg(
        F.avg(F.when(occ, F.col("v"))).alias("ocupacao"),
        F.avg(F.when(_is_room_temperature(), F.col("v"))).alias("temperatura"),
    )
    entry = F.struct("hora", F.struct("ocupacao", "temperatura"))
    per_day = hourly.groupBy("fk_upa", "data").agg(F.map_from_entries(F.collect_list(entry)).alias("horas"))
    grid = per_day.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hora"))
    means = F.try_element_at("horas", F.col("hora"))
    return grid.select(
        "fk_upa", "data", "hora",
        F.coalesce(means["ocupacao"], F.lit(0.0)).alias("ocupacao_media"),
        F.coalesce(means["temperatura"], F.lit(0.0)).alias("temperatura_media"),
    )


def room_hourly_means(readings: DataFrame) -> DataFrame:
    """Mean room temperature (12-37) and humidity (0-100) per site and hour."""
    rows = _timed(readings, parse.plain_decimal("valor"), _is_room_temperature() | _is_humidity())
    v = F.col("v")
    keep = (_is_room_temperature() & v.between(12, 37)) | (_is_humidity() & v.between(0, 100))
    unit_label = F.when(_unit() == rules.CELSIUS, rules.UNIT_LABELS[rules.CELSIUS]).otherwise(
        rules.UNIT_LABELS[rules.PERCENT]
    )
    return (
        rows.where(keep)
        .groupBy("fk_upa", calendar.hour_start(F.col("t")).alias("hora"), unit_label.alias("unidade"))
        .agg(F.count(F.lit(1)).alias("leituras"), parse.round_half_up(F.avg("v"), 2).alias("media"))
    )


def humidity_hourly_grid(readings: DataFrame) -> DataFrame:
    """Hourly mean humidity per site on a gap-free hour grid, empty hours null."""
    rows = _timed(readings, parse.plain_decimal("valor"), _is_humidity()).where(F.col("v").between(0, 100))
    hourly = rows.groupBy("fk_upa", calendar.hour_start(F.col("t")).alias("hora")).agg(
        F.count(F.lit(1)).alias("leituras"), F.avg("v").cast("double").alias("umidade_media")
    )
    spans = hourly.groupBy("fk_upa").agg(F.min("hora").alias("lo"), F.max("hora").alias("hi"))
    grid = spans.select(
        "fk_upa", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hora")
    )
    return grid.join(hourly, ["fk_upa", "hora"], "left").select(
        "fk_upa", "hora", F.coalesce("leituras", F.lit(0)).cast("bigint").alias("leituras"), "umidade_media"
    )


def humidity_mart(readings: DataFrame, sites: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Hourly mean humidity per site with unit, limit label, site name and the
    day's outdoor minimum, maximum and mean temperature."""
    valor = F.col("valor")
    rows = _timed(
        readings.where(valor.isNotNull() & (F.trim(valor) != "")),
        parse.plain_decimal("valor"),
        _is_humidity(),
    ).where(F.col("v").between(0, 100))
    hourly = rows.groupBy(
        "fk_upa", F.to_date("t").alias("data"), F.date_format("t", "HH:00:00").alias("hora")
    ).agg(parse.round_half_up(F.avg("v"), 2).alias("media_umid_hora"))
    s = sites.select(F.col("id_upa").alias("_sid"), F.col("nome").alias("nome_upa"))
    w = daily_weather.select(
        F.col("data").alias("_wd"),
        F.col("temperatura_minima").alias("temp_min"),
        F.col("temperatura_maxima").alias("temp_max"),
        F.col("temperatura_media").alias("temp_media"),
    )
    out = hourly.join(s, hourly["fk_upa"] == s["_sid"], "left").join(w, hourly["data"] == w["_wd"], "left")
    return out.select(
        F.col("fk_upa").cast("int"), "data", "hora", "nome_upa", "media_umid_hora",
        F.lit(rules.UNIT_LABELS[rules.PERCENT]).alias("unidade"),
        classify.humidity_label(F.col("media_umid_hora")).alias("legenda"),
        "temp_min", "temp_max", "temp_media",
    )


def humidity_day_series(mart: DataFrame) -> DataFrame:
    """The humidity series with outdoor values, 0 where unknown."""
    return mart.select(
        "fk_upa", "data", "hora", "media_umid_hora",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("temp_min", "temp_media", "temp_max")],
    )


def humidity_breaches(mart: DataFrame, low: float = 40, high: float = 70) -> DataFrame:
    """Hours per site and day, and how many means are <= low or >= high."""
    m = F.col("media_umid_hora")
    return mart.groupBy("fk_upa", "data").agg(
        F.count(F.lit(1)).alias("horas"), F.count_if((m <= low) | (m >= high)).alias("violacoes")
    )


def indoor_outdoor_temperature(readings: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Mean indoor room temperature and the outdoor mean per site and day."""
    value = parse.sheet_number("valor").try_cast("decimal(38,10)")
    rows = _timed(readings, value, _is_room_temperature())
    per_day = rows.groupBy("fk_upa", F.to_date("t").alias("data")).agg(
        parse.round_half_up(F.avg("v"), 1).alias("interna")
    )
    w = daily_weather.select(F.col("data").alias("_wd"), F.col("temperatura_media").alias("_m"))
    return per_day.join(w, per_day["data"] == w["_wd"], "left").select(
        "fk_upa", "data", "interna", parse.round_half_up(F.col("_m").cast("decimal(20,6)"), 1).alias("externa")
    )


def monthly_mart(readings: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Per month with body temperatures: patient mean, outdoor mean, head count."""
    rows = _timed(readings, parse.plain_decimal("valor"), _sensor().isin(rules.BODY_TEMPERATURE, rules.HEAD_COUNT))
    rows = rows.where(F.col("v").isNotNull())
    body = _sensor() == rules.BODY_TEMPERATURE
    per_month = rows.groupBy(F.year("t").alias("ano"), F.month("t").alias("mes")).agg(
        F.count_if(body & F.col("v").between(34, 42)).alias("_n_body"),
        parse.round_half_up(F.avg(F.when(body & F.col("v").between(34, 42), F.col("v"))), 1).alias(
            "temperatura_paciente"
        ),
        F.coalesce(
            parse.round_half_up(F.avg(F.when(_sensor() == rules.HEAD_COUNT, F.col("v"))), 2), F.lit(0.0)
        ).alias("pessoas"),
    )
    outdoor = (
        daily_weather.where(F.col("temperatura_media").isNotNull())
        .groupBy(F.year("data").alias("_a"), F.month("data").alias("_m"))
        .agg(parse.round_half_up(F.avg(F.col("temperatura_media").cast("decimal(20,6)")), 1).alias("_amb"))
    )
    out = per_month.where(F.col("_n_body") > 0).join(
        outdoor, (F.col("ano") == F.col("_a")) & (F.col("mes") == F.col("_m")), "left"
    )
    return out.select(
        "ano", "mes", "temperatura_paciente",
        F.coalesce("_amb", F.lit(0.0)).alias("temperatura_ambiente"), "pessoas",
    )


def monthly_temperature_series(monthly: DataFrame) -> DataFrame:
    """Months where both temperatures are numbers, labelled ``MM/yyyy``."""
    return monthly.where(
        F.col("temperatura_paciente").isNotNull() & F.col("temperatura_ambiente").isNotNull()
    ).select(
        "ano", "mes",
        F.format_string("%02d/%04d", F.col("mes"), F.col("ano")).alias("mes_ano"),
        "temperatura_paciente", "temperatura_ambiente",
    )


def occupancy_variation(monthly: DataFrame) -> DataFrame:
    """Percentage difference of each month's head count from the mean of months.

    The window has no partition, as the monthly table has one row per month.
    """
    p = F.col("pessoas").cast("decimal(20,2)")
    out = monthly.withColumn("_geral", F.avg(p).over(Window.partitionBy()))
    ratio = F.try_divide((p - F.col("_geral")) * 100, F.col("_geral"))
    return out.select(
        "ano", "mes", "pessoas",
        F.when(F.col("_geral") != 0, parse.round_half_up(ratio, 2)).alias("variacao"),
    )


def _filled_series(rows: DataFrame, by: list[str]) -> DataFrame:
    """Forward-fill ``v`` per group in t order (ties: nulls first, then by value)."""
    return forward_fill(
        rows,
        "v",
        by=by,
        order=[F.col("t").asc(), F.col("v").asc_nulls_first()],
        out="filled",
    )


def _replace_outliers(filled: DataFrame, by: list[str], bad: F.Column, accuracy: int) -> DataFrame:
    """Replace ``bad`` filled values by the approximate median of each series.

    ``by`` names the kind of series at most, so there are as few medians as kinds.
    """
    med = filled.groupBy(*by).agg(F.percentile_approx("filled", 0.5, accuracy).alias("_m"))
    out = filled.join(F.broadcast(med), by, "left") if by else filled.crossJoin(F.broadcast(med))
    return out.withColumn("filled", F.when(F.col("filled").isNotNull() & bad, F.col("_m")).otherwise(F.col("filled")))


ROOM_SERIES = {"temperatura": (rules.CELSIUS, 10, 40), "umidade": (rules.PERCENT, 0, 100)}


def room_series_cleaning(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Carry the last value forward per series and site, then replace values
    outside the valid range by the series' approximate median."""
    medida = F.when(_unit() == rules.CELSIUS, "temperatura").when(_unit() == rules.PERCENT, "umidade")
    rows = _timed(
        readings, parse.plain_decimal("valor", "double"), (_sensor() == rules.ROOM) & _unit().isin(1, 2)
    ).withColumn("medida", medida)
    filled = _filled_series(rows, ["medida", "fk_upa"])
    bad = None
    for name, (_, lo, hi) in ROOM_SERIES.items():
        cond = (F.col("medida") == name) & ~F.col("filled").between(lo, hi)
        bad = cond if bad is None else bad | cond
    cleaned = _replace_outliers(filled, ["medida"], bad, accuracy)
    return cleaned.select("medida", F.col("fk_upa").cast("int"), F.col("t").alias("data_hora"),
                          F.col("filled").alias("valor"))


def daily_footfall(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily mean head count across sites after forward fill per site and
    replacement of negative counts by the approximate median."""
    rows = _timed(readings, parse.plain_decimal("valor", "double"), _sensor() == rules.HEAD_COUNT)
    filled = _filled_series(rows, ["fk_upa"])
    cleaned = _replace_outliers(filled, [], F.col("filled") < 0, accuracy)
    return cleaned.groupBy(F.to_date("t").alias("data")).agg(
        F.avg("filled").alias("media_pessoas")
    ).select("data", F.dayofweek("data").alias("dia_semana"), "media_pessoas")


def last_seven_days_footfall(footfall: DataFrame, n: int = 7) -> DataFrame:
    """The n latest rows of the daily footfall, rounded half to even."""
    latest = footfall.orderBy(F.col("data").desc()).limit(n)
    return latest.select(
        "data",
        calendar.weekday_abbreviation(F.col("data")).alias("dia_semana"),
        F.bround("media_pessoas", 0).cast("bigint").alias("media"),
    )


# ---------------------------------------------------------------------------
# Jobs


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def _weather(spark: SparkSession, root: str) -> DataFrame:
    return weather_daily(read_table(spark, root, "weather_payloads"))


def occupancy_daily_job(spark, root):
    return published(occupancy_daily(_readings(spark, root)), "occupancy_daily")


def occupancy_hourly_job(spark, root):
    return published(occupancy_hourly(_readings(spark, root)), "occupancy_hourly")


def occupancy_day_series_job(spark, root):
    return occupancy_day_series(occupancy_daily(_readings(spark, root)))


def occupancy_hour_series_job(spark, root):
    return occupancy_hour_series(occupancy_hourly(_readings(spark, root)))


def hourly_occupancy_profile_job(spark, root):
    return hourly_occupancy_profile(_readings(spark, root))


def occupancy_temperature_overlay_job(spark, root):
    return occupancy_temperature_overlay(_readings(spark, root))


def occupancy_temperature_profile_job(spark, root):
    return occupancy_temperature_profile(_readings(spark, root))


def room_hourly_means_job(spark, root):
    return room_hourly_means(_readings(spark, root))


def humidity_hourly_grid_job(spark, root):
    return humidity_hourly_grid(_readings(spark, root))


def _humidity_mart(spark, root):
    return humidity_mart(_readings(spark, root), read_table(spark, root, "sites"), _weather(spark, root))


def humidity_mart_job(spark, root):
    return published(_humidity_mart(spark, root), "humidity_mart")


def humidity_day_series_job(spark, root):
    return humidity_day_series(_humidity_mart(spark, root))


def humidity_breaches_job(spark, root):
    return humidity_breaches(_humidity_mart(spark, root))


def indoor_outdoor_temperature_job(spark, root):
    return indoor_outdoor_temperature(_readings(spark, root), _weather(spark, root))


def monthly_mart_job(spark, root):
    return published(monthly_mart(_readings(spark, root), _weather(spark, root)), "monthly_mart")


def monthly_temperature_series_job(spark, root):
    return monthly_temperature_series(monthly_mart(_readings(spark, root), _weather(spark, root)))


def occupancy_variation_job(spark, root):
    return occupancy_variation(monthly_mart(_readings(spark, root), _weather(spark, root)))


def room_series_cleaning_job(spark, root):
    return published(room_series_cleaning(_readings(spark, root)), "room_series")


def daily_footfall_job(spark, root):
    return published(daily_footfall(_readings(spark, root)), "daily_footfall")


def last_seven_days_footfall_job(spark, root):
    return last_seven_days_footfall(daily_footfall(_readings(spark, root)))
