"""Patient vital signs: per patient-day means, triage classes and the views
the triage dashboard draws from them.

The flagship is :func:`triage_mart`: for each patient and day, the mean SpO2 and
body temperature, the severity class and its colour, the first reading time,
the site and the names.  Means are taken on exact decimals so that half-up
rounding never depends on the order in which partial sums were combined.

Scale: the only shuffle is the ``(fk_paciente, dia)`` aggregation, which Spark
splits into a map-side partial and a final aggregate, so a hot site or a large
null-patient group never lands whole in one task.  The patient and site
dimensions are joined by equality; Catalyst and adaptive execution broadcast
them only when their measured size is under the broadcast threshold and use a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import rules
from sentinela.functions import classify, parse
from sentinela.sources.sinks import published
from sentinela.sources.tables import read_table


SUMMED = {"oximetria": rules.SPO2, "temperatura": rules.BODY_TEMPERATURE}


def vital_readings(readings: DataFrame, ranges: dict | None = None) -> DataFrame:
    """SpO2 and body-temperature readings with a valid time and an in-range value.

    Output: fk_paciente, fk_upa, fk_sensor, t (timestamp_ntz), v (exact decimal).
    Repeated rows are kept: each counts in every mean.
    """
    ranges = ranges or rules.MART_VITAL_RANGES
    v = parse.plain_decimal("valor")
    in_range = None
    for sensor, rng in ranges.items():
        cond = (F.col("fk_sensor") == sensor) & v.between(rng.low, rng.high)
        in_range = cond if in_range is None else in_range | cond
    return (
        readings.where(F.col("fk_sensor").isin(list(ranges)))
        .select(
            "fk_paciente",
            "fk_upa",
            "fk_sensor",
            parse.wall_time("data_hora").alias("t"),
            v.alias("v"),
            in_range.alias("_keep"),
        )
        .where(F.col("t").isNotNull() & F.col("_keep"))
        .drop("_keep")
    )


def _mean_of(sensor: int) -> F.Column:
    return parse.round_half_up(F.avg(F.when(F.col("fk_sensor") == sensor, F.col("v"))), 1)


def patient_day_vitals(readings: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Per patient and day: first reading, smallest site, count and the two means."""
    return (
        vital_readings(readings, ranges)
        .groupBy("fk_paciente", F.to_date("t").alias("dia"))
        .agg(
            F.min("t").alias("primeira_leitura"),
            F.min("fk_upa").alias("fk_upa"),
            F.count(F.lit(1)).alias("leituras"),
            _mean_of(rules.SPO2).alias("oximetria_media"),
            _mean_of(rules.BODY_TEMPERATURE).alias("temperatura_media"),
        )
    )


def vital_sums(readings: DataFrame, sign: int = 1) -> DataFrame:
    """Readings as counts and sums per patient, day, time and site.

    Sums can be added up, and taken away again with ``sign`` -1, so that a
    correction updates a patient-day without its other readings.
    """
    rows = vital_readings(readings).withColumn("dia", F.to_date("t"))
    parts = []
    for name, sensor in SUMMED.items():
        own = F.col("fk_sensor") == sensor
        parts.append(F.sum(F.when(own, F.lit(sign)).otherwise(0)).cast("long").alias(f"n_{name}"))
        parts.append(F.sum(F.when(own, F.col("v") * sign).otherwise(0)).cast(parse.VALUE_DECIMAL).alias(f"soma_{name}"))
    keys = [F.col("fk_paciente").cast("bigint").alias("fk_paciente"), "dia", "t", F.col("fk_upa").cast("int").alias("fk_upa")]
    return rows.groupBy(*keys).agg(*parts)


def added_sums(sums: DataFrame) -> DataFrame:
    """Add up sums of the same patient, day, time and site; what has no reading left goes."""
    totals = [F.sum(f"{part}_{name}").alias(f"{part}_{name}") for name in SUMMED for part in ("n", "soma")]
    added = sums.groupBy("fk_paciente", "dia", "t", "fk_upa").agg(*totals)
    return added.where(" OR ".join(f"n_{name} <> 0" for name in SUMMED)).select(
        *sums.columns[:4], *(F.col(c).cast(t) for c, t in sums.dtypes[4:])
    )


def patient_days_of_sums(sums: DataFrame) -> DataFrame:
    """What :func:`patient_day_vitals` gives for the readings behind the sums."""
    def mean(name: str) -> F.Column:
        n = F.sum(f"n_{name}")
        return parse.round_half_up(F.when(n > 0, F.sum(f"soma_{name}") / F.nullif(n, F.lit(0))), 1)

    return sums.groupBy("fk_paciente", "dia").agg(
        F.min("t").alias("primeira_leitura"), F.min("fk_upa").alias("fk_upa"),
        F.sum(sum(F.col(f"n_{name}") for name in SUMMED)).alias("leituras"),
        mean("oximetria").alias("oximetria_media"), mean("temperatura").alias("temperatura_media"),
    )


def classify_patient_days(days: DataFrame) -> DataFrame:
    """Add the triage class and colour from the two rounded means."""
    t, o = F.col("temperatura_media"), F.col("oximetria_media")
    return days.withColumns(
        {"classificacao": classify.severity_label(t, o), "cor": classify.severity_color(t, o)}
    )


def attach_names(days: DataFrame, patients: DataFrame, sites: DataFrame) -> DataFrame:
    """Left-join patient and site names; unmatched ids keep a null name."""
    p = patients.select(F.col("id_paciente").alias("_pid"), F.col("nome"))
    s = sites.select(F.col("id_upa").alias("_sid"), F.col("nome").alias("nome_upa"))
    return (
        days.join(p, days["fk_paciente"] == p["_pid"], "left")
        .join(s, days["fk_upa"] == s["_sid"], "left")
        .drop("_pid", "_sid")
    )


def triage_mart(readings: DataFrame, patients: DataFrame, sites: DataFrame) -> DataFrame:
    """Row per patient-day with means, triage class, colour, arrival and names."""
    return triage_rows(patient_day_vitals(readings), patients, sites)


def triage_rows(days: DataFrame, patients: DataFrame, sites: DataFrame) -> DataFrame:
    """Triage rows of patient-days with their means, first reading and site."""
    return attach_names(classify_patient_days(days), patients, sites).select(
        F.col("fk_paciente").cast("bigint"),
        "nome",
        "dia",
        "oximetria_media",
        "temperatura_media",
        "classificacao",
        "cor",
        F.date_format("primeira_leitura", "HH:mm:ss").alias("hora_chegada"),
        F.col("fk_upa").cast("int"),
        "nome_upa",
    )


def in_clock_range(clock: F.Column, start: str, end: str) -> F.Column:
    """Inclusive ``HH:mm:ss`` range with no wrap over midnight."""
    return (clock >= F.lit(start)) & (clock <= F.lit(end))


def severity_count(mart: DataFrame, start: str = "00:00:00", end: str = "00:00:00") -> DataFrame:
    """Patient-days per site, day and class whose arrival lies in [start, end].

    ``start == end == '00:00:00'`` means the whole day.  Rows without an
    arrival time never count.
    """
    rows = mart.where(F.col("hora_chegada").isNotNull())
    if not (start == "00:00:00" and end == "00:00:00"):
        rows = rows.where(in_clock_range(F.col("hora_chegada"), start, end))
    return rows.groupBy("nome_upa", "dia", "classificacao").agg(F.count(F.lit(1)).alias("pacientes"))


def vitals_scatter(mart: DataFrame, start: str = "00:00:00", end: str = "23:59:59") -> DataFrame:
    """Scatter points per patient-day; a row without an arrival time passes."""
    clock = F.col("hora_chegada")
    return mart.where(clock.isNull() | in_clock_range(clock, start, end)).select(
        "nome_upa",
        "dia",
        "fk_paciente",
        "nome",
        F.coalesce("temperatura_media", F.lit(0.0)).alias("temperatura"),
        F.coalesce("oximetria_media", F.lit(0.0)).alias("oximetria"),
        "classificacao",
        "cor",
        F.concat(F.date_format("dia", "dd/MM/yyyy"), F.lit(" "), F.coalesce(clock, F.lit(""))).alias(
            "chegada"
        ),
    )


def legacy_vitals_profile(mart: DataFrame) -> DataFrame:
    """Older six-class profile of each patient-day with both means."""
    t, o = F.col("temperatura_media"), F.col("oximetria_media")
    label, colour = classify.legacy_profile(t, o)
    return mart.where(t.isNotNull() & o.isNotNull()).select(
        "fk_paciente", "dia", "fk_upa", "temperatura_media", "oximetria_media",
        label.alias("perfil"), colour.alias("cor"),
    )


def is_critical(fever: float = 37.8, low_spo2: float = 92) -> F.Column:
    """Both vitals known, and fever above ``fever`` or SpO2 below ``low_spo2``."""
    t, o = F.col("temperatura_media"), F.col("oximetria_media")
    return t.isNotNull() & o.isNotNull() & ((t > fever) | (o < low_spo2))


def critical_patients(mart: DataFrame, fever: float = 37.8, low_spo2: float = 92) -> DataFrame:
    """Patient-days with both vitals and fever above ``fever`` or SpO2 below ``low_spo2``."""
    return mart.where(is_critical(fever, low_spo2)).select(
        "fk_upa", "dia", "fk_paciente", "nome", "temperatura_media", "oximetria_media"
    )


def triage_serving_rows(mart: DataFrame) -> DataFrame:
    """The triage mart shaped as the dashboard's serving table (text dates)."""
    return mart.select(
        F.col("nome").alias("nome_paciente"),
        F.col("oximetria_media").alias("Oximetria_Media"),
        F.col("temperatura_media").alias("Temperatura_Media"),
        F.col("classificacao").alias("Legenda_Gravidade"),
        F.col("cor").alias("Cor_Indicativa"),
        F.coalesce(F.date_format("dia", "dd/MM/yyyy"), F.lit("")).alias("data_chegada"),
        F.coalesce("hora_chegada", F.lit("")).alias("horario_chegada"),
        "fk_upa",
        F.col("nome_upa").alias("nome_da_upa"),
    )


MEASURE_NAMES = {rules.SPO2: "oximetria", rules.BODY_TEMPERATURE: "temperatura"}


def patient_vitals_means(readings: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Per patient and vital sign: first reading time and the all-time mean."""
    medida = F.when(F.col("fk_sensor") == rules.SPO2, MEASURE_NAMES[rules.SPO2]).otherwise(
        MEASURE_NAMES[rules.BODY_TEMPERATURE]
    )
    return (
        vital_readings(readings, ranges)
        .where(F.col("fk_paciente").isNotNull())
        .groupBy(F.col("fk_paciente").cast("bigint").alias("fk_paciente"), medida.alias("medida"))
        .agg(F.min("t").alias("primeira_leitura"), parse.round_half_up(F.avg("v"), 1).alias("media"))
    )


def patient_temperature_by_month(means: DataFrame) -> DataFrame:
    """Unweighted mean of per-patient temperature means by month of first reading."""
    labels = F.array(*[F.lit(x) for x in rules.MONTH_ABBREVIATIONS])
    return (
        means.where(F.col("medida") == MEASURE_NAMES[rules.BODY_TEMPERATURE])
        .groupBy(F.month("primeira_leitura").alias("mes"))
        .agg(F.count(F.lit(1)).alias("pacientes"), F.avg("media").alias("media"))
        .select("mes", F.element_at(labels, F.col("mes")).alias("rotulo"), "pacientes", "media")
    )


def suspect_vitals(readings: DataFrame, ranges: dict | None = None) -> DataFrame:
    """SpO2 and temperature readings that are missing or out of range, with a reason.

    A value equal to the lower bound is listed although cleaning keeps it.
    """
    ranges = ranges or rules.MART_VITAL_RANGES
    v = parse.plain_decimal("valor")
    out = None
    for sensor, rng in ranges.items():
        cond = (F.col("fk_sensor") == sensor) & ((v <= rng.low) | (v > rng.high))
        out = cond if out is None else out | cond
    motivo = F.when(v.isNull(), "nulo").when(out, "fora_da_faixa")
    return (
        readings.where(F.col("fk_sensor").isin(list(ranges)))
        .select("fk_sensor", "data_hora", "valor", F.col("fk_paciente").cast("bigint"), "fk_upa",
                motivo.alias("motivo"))
        .where(F.col("motivo").isNotNull())
    )


# ---------------------------------------------------------------------------
# Jobs: (spark, root) -> DataFrame over the tables under ``root``.


def _mart(spark: SparkSession, root: str) -> DataFrame:
    return triage_mart(
        read_table(spark, root, "readings"),
        read_table(spark, root, "patients"),
        read_table(spark, root, "sites"),
    )


def triage_mart_job(spark: SparkSession, root: str) -> DataFrame:
    return published(_mart(spark, root), "triage_mart")


def patient_day_vitals_job(spark: SparkSession, root: str) -> DataFrame:
    days = patient_day_vitals(read_table(spark, root, "readings"))
    return days.select(
        F.col("fk_paciente").cast("bigint"), "dia", "primeira_leitura", F.col("fk_upa").cast("int"),
        "leituras", "oximetria_media", "temperatura_media",
    )


def severity_count_job(spark: SparkSession, root: str, start: str = "00:00:00",
                       end: str = "00:00:00") -> DataFrame:
    return severity_count(_mart(spark, root), start, end)


def vitals_scatter_job(spark: SparkSession, root: str, start: str = "00:00:00",
                       end: str = "23:59:59") -> DataFrame:
    return vitals_scatter(_mart(spark, root), start, end)


def legacy_vitals_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return legacy_vitals_profile(_mart(spark, root))


def critical_patients_job(spark: SparkSession, root: str) -> DataFrame:
    return critical_patients(_mart(spark, root))


def triage_serving_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return published(triage_serving_rows(_mart(spark, root)), "triage_serving_rows")


def patient_vitals_means_job(spark: SparkSession, root: str) -> DataFrame:
    return published(patient_vitals_means(read_table(spark, root, "readings")), "patient_vitals_means")


def patient_temperature_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_temperature_by_month(patient_vitals_means(read_table(spark, root, "readings")))


def suspect_vitals_job(spark: SparkSession, root: str) -> DataFrame:
    return suspect_vitals(read_table(spark, root, "readings"))
