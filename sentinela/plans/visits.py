"""Visit records: trusted timestamps, repaired site ids, imputed vital signs,
the audit of that repair, and the wide client table that joins visits with
the sensor readings.

The repair depends on the whole table in arrival order (a visit with a bad
site id takes the latest valid id of any earlier visit), so it runs through
:func:`sentinela.operators.ordered.ordered_repair`, which splits the order
into pieces and never sorts the whole table in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela import rules
from sentinela.functions import calendar, classify
from sentinela.operators.intervals import within_intervals
from sentinela.operators.joins import spread_key
from sentinela.operators.ordered import ordered_repair
from sentinela.operators.quantiles import LOWER_MIDDLE, MEDIAN, UPPER_MIDDLE, values_at_ranks
from sentinela.plans.readings import wide_sensor_table
from sentinela.plans.vitals import vital_readings
from sentinela.sources.sinks import published
from sentinela.sources.tables import read_table

CLOCK_COLUMNS = ["chegou", "triagem_horario", "sala_de_espera", "consultorio_horario", "saida"]
REPAIRED_FIELDS = {
    "fk_upa": rules.VISIT_SITE_RANGE,
    "temperatura_paciente": rules.VISIT_TEMPERATURE_RANGE,
    "oximetria_paciente": rules.VISIT_SPO2_RANGE,
}


def lower_headers(df: DataFrame) -> DataFrame:
    """Normalise header case so that columns can be read by name."""
    return df.toDF(*[c.lower() for c in df.columns])


def clock_on_date(date_text: F.Column, clock: F.Column) -> F.Column:
    """Put ``HH:mm:ss`` (or ``HH:mm``, seconds 0) on a ``yyyy-MM-dd`` date.

    Never rolls past midnight; anything else gives null.
    """
    full = F.when(clock.rlike(r"^[0-9]{2}:[0-9]{2}$"), F.concat(clock, F.lit(":00"))).when(
        clock.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), clock
    )
    ok_date = date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(ok_date, F.concat(date_text, F.lit(" "), full).try_cast("timestamp_ntz"))


def _anchored(visits: DataFrame) -> DataFrame:
    v = lower_headers(visits)
    times = {f"ts_{c}": clock_on_date(F.col("data"), F.col(c)) for c in CLOCK_COLUMNS}
    v = v.withColumns(times)
    return v.withColumn("ts_data_hora", F.coalesce("ts_chegou", "ts_triagem_horario"))


def repaired_visits(visits: DataFrame) -> DataFrame:
    """Visits with anchored timestamps and repaired fields, originals kept as ``orig_*``."""
    v = _anchored(visits)
    for name in REPAIRED_FIELDS:
        v = v.withColumn(f"orig_{name}", F.col(name))
    t = F.col("ts_data_hora")

    def valid(name: str) -> F.Column:
        rng = REPAIRED_FIELDS[name]
        return F.when(F.col(name).between(rng.low, rng.high), F.col(name))

    return ordered_repair(
        v,
        order=[t.asc_nulls_first(), F.col("id_atendimento").asc()],
        last_valid={"fk_upa": valid("fk_upa")},
        median_of_last3={
            "temperatura_paciente": valid("temperatura_paciente"),
            "oximetria_paciente": valid("oximetria_paciente"),
        },
    )


def trusted_visits(visits: DataFrame) -> DataFrame:
    """Twelve trusted columns; no row is dropped."""
    r = repaired_visits(visits)
    return r.select(
        calendar.iso_text(F.col("ts_data_hora")).alias("data_hora"),
        F.col("id_atendimento").cast("bigint"),
        F.col("fk_pessoa").cast("bigint").alias("fk_paciente"),
        calendar.iso_text(F.col("ts_triagem_horario")).alias("triagem_horario"),
        "triagem_sala",
        calendar.iso_text(F.col("ts_sala_de_espera")).alias("sala_de_espera"),
        calendar.iso_text(F.col("ts_consultorio_horario")).alias("consultorio_horario"),
        "consultorio_sala",
        calendar.iso_text(F.col("ts_saida")).alias("saida"),
        F.col("temperatura_paciente").cast("double"),
        F.col("oximetria_paciente").cast("double"),
        F.col("fk_upa").cast("int"),
    )


def visit_imputation_audit(visits: DataFrame) -> DataFrame:
    """Per repaired field: originals in range, imputed values and remaining nulls."""
    r = repaired_visits(visits)
    aggs = []
    for name, rng in REPAIRED_FIELDS.items():
        orig_ok = F.col(f"orig_{name}").between(rng.low, rng.high)
        aggs += [
            F.count_if(F.coalesce(orig_ok, F.lit(False))).alias(f"{name}|validos"),
            F.count_if(~F.coalesce(orig_ok, F.lit(False)) & F.col(name).isNotNull()).alias(f"{name}|imputados"),
            F.count_if(F.col(name).isNull()).alias(f"{name}|nulos"),
        ]
    wide = r.agg(*aggs)
    stacked = F.stack(
        F.lit(len(REPAIRED_FIELDS)),
        *[x for name in REPAIRED_FIELDS for x in (
            F.lit(name), F.col(f"`{name}|validos`"), F.col(f"`{name}|imputados`"), F.col(f"`{name}|nulos`"))],
    )
    return wide.select(stacked).toDF("campo", "validos", "imputados", "nulos")


def column_null_profile(visits: DataFrame) -> DataFrame:
    """Null count of every column, and the row count, from one scan."""
    cols = visits.columns
    wide = visits.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.stack(
        F.lit(len(cols)), *[x for i, c in enumerate(cols) for x in (F.lit(c), F.col(f"n{i}"))]
    )
    return wide.select(stacked, "__rows").toDF("coluna", "nulos", "linhas")


def sensor_visit_alignment(wide: DataFrame, visits: DataFrame) -> DataFrame:
    """Full outer join of wide sensor rows and trusted visits on the timestamp.

    A visit is credited to every site reporting in its second; unmatched rows
    of either side stay with the other side null.  Visits without a time match
    nothing and are spread over the join's tasks.
    """
    left = wide.where(F.col("data_hora").isNotNull()).select(
        F.col("data_hora").alias("l_ts"), F.col("fk_upa").alias("l_upa"),
        "qtd_pessoas", "temperatura_ambiente", "umidade",
    )
    right = visits.select(
        F.col("data_hora").try_cast("timestamp_ntz").alias("r_ts"), F.col("fk_upa").alias("r_upa"),
        "id_atendimento", "fk_paciente", "temperatura_paciente", "oximetria_paciente",
    )
    left = left.withColumn("l_spread", spread_key(F.col("l_ts")))
    right = right.withColumn("r_spread", spread_key(F.col("r_ts"), "id_atendimento", "fk_paciente", "r_upa"))
    joined = left.join(right, (left["l_ts"] == right["r_ts"]) & (left["l_spread"] == right["r_spread"]), "full")
    return joined.select(
        F.coalesce("l_ts", "r_ts").alias("data_hora"),
        F.coalesce("l_upa", "r_upa").cast("int").alias("fk_upa"),
        "qtd_pessoas", "temperatura_ambiente", "umidade",
        "id_atendimento", "fk_paciente", "temperatura_paciente", "oximetria_paciente",
    )


def unified_records(
    aligned: DataFrame, sites: DataFrame, patients: DataFrame, as_of: dt.date
) -> DataFrame:
    """Client wide table: aligned readings and visits with site and patient
    attributes, severity class (null when a vital is missing), age as of
    ``as_of``, age band (null for an unknown age) and hour band."""
    s = sites.select(
        F.col("id_upa").alias("__sid"), F.col("nome").alias("nome_upa"),
        "capacidade_atendimento", "latitude", "longitude",
    )
    p = patients.select(
        F.col("id_paciente").alias("__pid"), F.col("nome").alias("nome_paciente"),
        "cpf", "data_nascimento", "carteira_sus",
    )
    p = p.withColumn("__pspread", spread_key(F.col("__pid").cast("bigint")))
    # most sensor rows have no patient
    rows = aligned.withColumn("__spread", spread_key(F.col("fk_paciente").cast("bigint"), "data_hora", "fk_upa"))
    out = rows.join(s, rows["fk_upa"] == s["__sid"], "left").join(
        p, (rows["fk_paciente"] == p["__pid"]) & (rows["__spread"] == p["__pspread"]), "left"
    )
    t, o = F.col("temperatura_paciente"), F.col("oximetria_paciente")
    both = t.isNotNull() & o.isNotNull()
    birth = calendar.birth_date(F.col("data_nascimento"))
    age = calendar.age_in_years_approx(birth, F.lit(as_of))
    return out.select(
        "data_hora", "fk_upa", "nome_upa", "capacidade_atendimento", "latitude", "longitude",
        "qtd_pessoas", "temperatura_ambiente", "umidade",
        "id_atendimento", "fk_paciente", "nome_paciente", "cpf", "carteira_sus",
        birth.alias("data_nascimento"), "temperatura_paciente", "oximetria_paciente",
        F.when(both, classify.severity_label(t, o)).alias("classificacao"),
        F.when(both, classify.severity_color(t, o)).alias("cor"),
        age.alias("idade"),
        classify.age_band(age, null_as_other=False).alias("faixa_etaria"),
        classify.hour_band(F.hour("data_hora")).alias("faixa_hora"),
    )


def visit_periods(visits: DataFrame) -> DataFrame:
    """Each visit once, with ``inicio`` and ``fim``: arrival and exit, which may lie on the next day."""
    v = lower_headers(visits).dropDuplicates(["id_atendimento"])
    start, end = (clock_on_date(F.col("data"), F.col(c)) for c in ("chegou", "saida"))
    return v.withColumn("inicio", start).withColumn(
        "fim", F.when(end < F.col("inicio"), end + F.expr("INTERVAL 1 DAY")).otherwise(end)
    )


def visit_vitals(visits: DataFrame, readings: DataFrame) -> DataFrame:
    """Vital signs that sensors measured on a patient during each visit, beside those that staff recorded.

    A reading counts in every visit of its patient that was going on, at any
    site.  Visits without readings, or without an arrival or exit time, stay.
    """
    periods = visit_periods(visits).where(F.col("fk_pessoa").isNotNull()).select(
        F.col("id_atendimento").cast("bigint").alias("id_atendimento"), F.col("fk_pessoa").cast("bigint").alias("fk_paciente"),
        "inicio", "fim",
        F.col("temperatura_paciente").cast("double").alias("temperatura_registrada"),
        F.col("oximetria_paciente").cast("double").alias("oximetria_registrada"),
    )
    points = vital_readings(readings).select(F.col("fk_paciente").cast("bigint").alias("fk_paciente"), "fk_sensor", "t", "v")
    found = within_intervals(points, periods.select("id_atendimento", "fk_paciente", "inicio", "fim"), "fk_paciente", "t", "inicio", "fim")

    def mean(sensor: int) -> F.Column:
        own = F.when(F.col("fk_sensor") == sensor, F.col("v"))
        return F.sum(own).cast("double") / F.nullif(F.count(own), F.lit(0))

    measured = found.groupBy("id_atendimento").agg(
        F.count(F.lit(1)).alias("leituras"),
        mean(rules.BODY_TEMPERATURE).alias("temperatura_medida"), mean(rules.SPO2).alias("oximetria_medida"),
    )
    return periods.join(measured, "id_atendimento", "left").select(
        "id_atendimento", "fk_paciente", "inicio", "fim", F.coalesce("leituras", F.lit(0)).cast("bigint").alias("leituras"),
        "temperatura_medida", "oximetria_medida", "temperatura_registrada", "oximetria_registrada",
    )


# Stages of a visit and the clock times between which a patient waits.
WAITS = {
    "triagem": ("chegou", "triagem_horario"),
    "consulta": ("triagem_horario", "consultorio_horario"),
    "total": ("chegou", "saida"),
}


def visit_wait_times(visits: DataFrame) -> DataFrame:
    """Median and 90th percentile of the waits of each site, visit date and stage, in minutes.

    Sites are the repaired ones; visits still without one are a group.  A wait
    that ends at an earlier clock time than it began passed midnight.
    """
    v = repaired_visits(visits).dropDuplicates(["id_atendimento"])

    def clock(name: str) -> F.Column:
        t = clock_on_date(F.lit("2000-01-01"), F.col(name))
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

    waits = F.array(*(
        F.struct(F.lit(stage).alias("etapa"), F.pmod(clock(end) - clock(start), F.lit(86400)).alias("espera"))
        for stage, (start, end) in WAITS.items()
    ))
    date = F.when(F.col("data").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("data").try_cast("date"))
    rows = v.select(F.col("fk_upa").cast("int").alias("fk_upa"), date.alias("data"), F.inline(waits)).where("data IS NOT NULL")
    found = values_at_ranks(rows, ["fk_upa", "data", "etapa"], "espera", MEDIAN | {"p90": lambda n: F.ceil(n * 9 / 10)})
    return found.select(
        "fk_upa", "data", "etapa", F.col("n").alias("esperas"),
        ((F.col(LOWER_MIDDLE) + F.col(UPPER_MIDDLE)) / 120).alias("mediana_min"), (F.col("p90") / 60).alias("p90_min"),
    )


# ---------------------------------------------------------------------------
# Jobs

DEFAULT_AS_OF = dt.date(2026, 5, 1)


def trusted_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return published(trusted_visits(read_table(spark, root, "visits")), "trusted_visits")


def visit_imputation_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return visit_imputation_audit(read_table(spark, root, "visits"))


def column_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return column_null_profile(read_table(spark, root, "visits"))


def _aligned(spark: SparkSession, root: str) -> DataFrame:
    wide = wide_sensor_table(read_table(spark, root, "readings"))
    return sensor_visit_alignment(wide, trusted_visits(read_table(spark, root, "visits")))


def sensor_visit_alignment_job(spark: SparkSession, root: str) -> DataFrame:
    return _aligned(spark, root)


def unified_records_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return unified_records(
        _aligned(spark, root), read_table(spark, root, "sites"), read_table(spark, root, "patients"), as_of
    )


def visit_vitals_job(spark: SparkSession, root: str) -> DataFrame:
    return visit_vitals(read_table(spark, root, "visits"), read_table(spark, root, "readings"))


def visit_wait_times_job(spark: SparkSession, root: str) -> DataFrame:
    return visit_wait_times(read_table(spark, root, "visits"))
