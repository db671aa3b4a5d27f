"""How the sites run: silent devices, crowding by hour, and patients who come back soon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela import rules
from sentinela.functions import calendar, parse
from sentinela.operators.ordered import forward_fill
from sentinela.plans.climate import occupancy_hourly
from sentinela.plans.visits import repaired_visits, visit_periods
from sentinela.sources.tables import read_table


def _seconds(t: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return calendar.hour_number(t) * 3600 + F.minute(t) * 60 + F.second(t)


def sensor_silences(readings: DataFrame, minutes: int = 60) -> DataFrame:
    """Periods longer than ``minutes`` between neighbouring readings of a site's cameras or room sensors.

    Two times that far apart never lie in the same stretch of ``minutes``.  So each
    stretch is reduced to its first and last time before any sorting, and the
    rows to sort follow the length of the record, not the number of readings.
    """
    timed = readings.where(F.col("fk_sensor").isin(rules.HEAD_COUNT, rules.ROOM)).select(
        F.col("fk_upa").cast("int").alias("fk_upa"), F.col("fk_sensor").cast("int").alias("fk_sensor"),
        parse.wall_time("data_hora").alias("t"),
    ).where(F.col("t").isNotNull())
    device = ["fk_upa", "fk_sensor"]
    stretches = timed.groupBy(*device, F.floor(_seconds(F.col("t")) / (minutes * 60)).alias("trecho")).agg(
        F.min("t").alias("fim"), F.max("t").alias("ultima")
    )
    pairs = stretches.withColumn("inicio", F.lag("ultima").over(Window.partitionBy(*device).orderBy("trecho")))
    silence = _seconds(F.col("fim")) - _seconds(F.col("inicio"))
    return pairs.where(silence > minutes * 60).select(*device, "inicio", "fim", (silence / 60).alias("duracao_min"))


def stays(visits: DataFrame) -> DataFrame:
    """Each visit with an arrival and an exit once, at its repaired site."""
    return visit_periods(repaired_visits(visits)).where(F.col("inicio").isNotNull() & F.col("fim").isNotNull()).select(
        F.col("id_atendimento").cast("bigint").alias("id_atendimento"), F.col("fk_pessoa").cast("bigint").alias("fk_pessoa"),
        F.col("fk_upa").cast("int").alias("fk_upa"), "inicio", "fim",
    )


def site_crowding(visits: DataFrame, readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Patients present per site and hour, beside the cameras' head count and the site's capacity.

    A stay is cut at full hours, so arrivals and exits are only ordered within an
    hour of a site.
    """
    present = stays(visits).where(F.col("fk_upa").isNotNull() & (F.col("inicio") < F.col("fim")))
    start, end = _seconds(F.col("inicio")), _seconds(F.col("fim"))
    hours = present.select(
        "fk_upa", start.alias("de"), end.alias("ate"),
        F.explode(F.sequence(F.floor(start / 3600), F.floor((end - 1) / 3600))).alias("h"),
    )
    cut = hours.withColumns({"de": F.greatest("de", F.col("h") * 3600), "ate": F.least("ate", (F.col("h") + 1) * 3600)})
    # arrivals and exits of the same second change the count together
    changes = cut.select("fk_upa", "h", F.inline(F.array(
        F.struct(F.col("de").alias("s"), F.lit(1).alias("mais"), (F.col("ate") - F.col("de")).alias("tempo")),
        F.struct(F.col("ate").alias("s"), F.lit(-1).alias("mais"), F.lit(0).cast("bigint").alias("tempo")),
    ))).groupBy("fk_upa", "h", "s").agg(F.sum("mais").alias("mais"), F.sum("tempo").alias("tempo"))
    upto = Window.partitionBy("fk_upa", "h").orderBy("s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crowd = changes.withColumn("presentes", F.sum("mais").over(upto)).groupBy("fk_upa", "h").agg(
        F.max("presentes").alias("presentes_max"), (F.sum("tempo") / 3600).alias("paciente_horas")
    )
    crowd = crowd.select(
        "fk_upa", F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("h") / 24).cast("int")).alias("data"),
        F.pmod("h", F.lit(24)).cast("int").alias("hora"), "presentes_max", "paciente_horas",
    )
    capacity = sites.select(F.col("id_upa").cast("int").alias("fk_upa"), F.col("capacidade_atendimento").cast("int").alias("capacidade"))
    heads = occupancy_hourly(readings).select(F.col("fk_upa").cast("int").alias("fk_upa"), "data", "hora", F.col("media_pessoas").alias("media_camera"))
    return crowd.join(heads, ["fk_upa", "data", "hora"], "left").join(capacity, "fk_upa", "left").select(
        "fk_upa", "data", "hora", "presentes_max", "paciente_horas", "media_camera", "capacidade",
        (F.col("presentes_max") * 100 / F.nullif(F.col("capacidade"), F.lit(0))).alias("lotacao"),
    )


def next_arrivals(periods: DataFrame) -> DataFrame:
    """Add ``volta``: the patient's next other visit that begins at or after each visit's end, or null.

    Arrivals and exits of a patient are put in one order, latest first, and each exit
    takes the last arrival before it.  No two visits are paired, so a patient
    id that many visits share costs no more than others.
    """
    arrival = F.struct("inicio", "id_atendimento", "fk_upa")
    none = F.lit(None).cast(periods.select(arrival.alias("a")).schema["a"].dataType)
    row = F.struct("id_atendimento", "fk_upa", "inicio", "fim")

    def event(at: str, after_arrivals: int, kind: int, seen: Column) -> Column:
        return F.struct(
            F.col(at).alias("at"), F.lit(after_arrivals).alias("depois"), F.lit(kind).alias("tipo"),
            row.alias("visita"), seen.alias("chegada"),
        )

    # A visit without duration could find itself, so it also looks at what follows its own arrival.
    events = F.array(event("inicio", 0, 0, none), event("inicio", 0, 1, arrival), event("fim", 1, 2, none))
    order = [F.col("at").desc(), F.col("depois").asc(), F.col("visita.id_atendimento").desc(), F.col("tipo").asc()]
    seen = forward_fill(periods.select("fk_pessoa", F.inline(events)), "chegada", ["fk_pessoa"], order)
    found = F.col("chegada")
    other = found["id_atendimento"] != F.col("visita.id_atendimento")
    counts = (F.col("tipo") != 1) & other & (found["inicio"] >= F.col("visita.fim"))
    return seen.groupBy("fk_pessoa", "visita").agg(F.min(F.when(counts, found)).alias("volta")).select("fk_pessoa", "visita.*", "volta")


def patient_returns(visits: DataFrame, hours: int = 72) -> DataFrame:
    """Discharges per site and week, and how many patients were back within ``hours``, at any site.

    Visits that ended less than ``hours`` before the latest arrival are undecided and not counted.
    """
    periods = stays(visits).where(F.col("fk_pessoa").isNotNull())
    followed = next_arrivals(periods)
    until = F.col("fim") + F.make_dt_interval(hours=F.lit(hours))
    # one row, so the cross join adds a column
    latest = followed.agg(F.max("inicio").alias("ultimo_inicio"))
    decided = followed.crossJoin(F.broadcast(latest)).where(until <= F.col("ultimo_inicio"))
    back = F.coalesce(F.col("volta.inicio") <= until, F.lit(False))
    day = F.to_date("fim")
    return decided.groupBy("fk_upa", F.date_sub(day, F.weekday(day)).alias("semana")).agg(
        F.count(F.lit(1)).alias("altas"), F.count_if(back).alias("retornos"),
        F.count_if(back & ~F.col("volta.fk_upa").eqNullSafe(F.col("fk_upa"))).alias("retornos_outra_upa"),
    ).withColumn("taxa", F.col("retornos") * 100 / F.col("altas"))


# ---------------------------------------------------------------------------
# Jobs


def sensor_silences_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_silences(read_table(spark, root, "readings"))


def site_crowding_job(spark: SparkSession, root: str) -> DataFrame:
    return site_crowding(*(read_table(spark, root, name) for name in ("visits", "readings", "sites")))


def patient_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_returns(read_table(spark, root, "visits"))
