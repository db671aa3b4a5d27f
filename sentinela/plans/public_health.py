"""Public-health sources: flu notifications, yellow fever cases and public
visit records, and the timeline that puts them next to weather and air quality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela import rules
from sentinela.functions import parse, text
from sentinela.operators.ids import consecutive_ids
from sentinela.plans.weather import weather_air
from sentinela.sources.delimited import read_text_columns
from sentinela.sources.sinks import published, published_file
from sentinela.sources.tables import read_table

# Default districts for the synthetic district draw of flu cases: a sample of
# São Paulo city districts.  Callers pass their own list for real use.
DEFAULT_DISTRICTS = [
    "Bela Vista", "Brás", "Butantã", "Cambuci", "Campo Limpo", "Capão Redondo", "Freguesia do Ó",
    "Ipiranga", "Itaquera", "Jabaquara", "Lapa", "Liberdade", "Mooca", "Penha", "Perdizes",
    "Pinheiros", "Santana", "Santo Amaro", "Sé", "Tatuapé", "Vila Mariana", "Vila Prudente",
]


def _flu_date(c: F.Column) -> F.Column:
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$"), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
    return F.coalesce(F.try_to_date(c, "dd/MM/yyyy"), F.try_to_date(c, "dd-MM-yyyy"), iso)


def symptom_text(sintomas: F.Column, outros: F.Column) -> F.Column:
    """Merge the listed and free-text symptoms, capitalise words and apply
    the separator rewrites that precede splitting."""
    extra = F.when(outros.isNotNull() & (outros != ""), outros)
    merged = F.initcap(F.concat_ws(", ", sintomas, extra))
    for pattern, repl in [(" E ", ", "), ("/", ", "), (r"\+", ", "), (",,", ","), (r"\.$", "")]:
        merged = F.regexp_replace(merged, pattern, repl)
    return merged


def symptom_tokens(merged: F.Column) -> F.Column:
    """Split merged text into upper-case tokens, dropping digits, 'Outros' and empties."""
    parts = F.transform(F.split(merged, ", "), lambda s: F.regexp_replace(F.trim(s), "´", ""))
    kept = F.filter(
        parts, lambda s: ~s.rlike("[0-9]") & (s != "Outros") & (s != "")
    )
    return F.transform(kept, lambda s: F.upper(s))


def flu_cases(raw: DataFrame, districts: list[str] | None = None) -> DataFrame:
    """São Paulo cases with an age and a valid date: one row per case with an
    id 1..N, its district draw and its symptom tokens."""
    districts = districts or DEFAULT_DISTRICTS
    folded = raw.select(
        "idade",
        *[text.fold_accents(F.col(c)).alias(c) for c in ("municipio", "sexo", "sintomas", "outrosSintomas")],
        _flu_date(F.col("dataNotificacao")).alias("data_notificacao"),
        # from the notification's own fields, so that the order of the rows changes no district
        F.xxhash64("idade", "sexo", "sintomas", "outrosSintomas", "dataNotificacao").alias("_draw"),
    )
    kept = folded.where(
        F.col("idade").isNotNull()
        & (F.col("idade") != "")
        & (F.upper("municipio") == "SAO PAULO")
        & F.col("data_notificacao").isNotNull()
    )
    cases = consecutive_ids(kept, "id")
    names = F.array(*[F.lit(d) for d in districts])
    draw = F.element_at(names, (F.pmod("_draw", F.lit(len(districts))) + 1).cast("int"))
    return cases.select(
        "id",
        parse.whole_number("idade").alias("idade"),
        "sexo",
        draw.alias("bairro"),
        "data_notificacao",
        symptom_tokens(symptom_text(F.col("sintomas"), F.col("outrosSintomas"))).alias("sintomas"),
    )


def flu_symptoms(cases: DataFrame) -> DataFrame:
    """One row per case and symptom token, duplicates kept."""
    return cases.select(
        "id", "idade", "sexo", F.explode("sintomas").alias("sintoma"), "bairro", "data_notificacao"
    )


def top_flu_symptoms(symptoms: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent symptoms, ties by name."""
    counts = symptoms.groupBy("sintoma").agg(F.count(F.lit(1)).alias("casos"))
    top = counts.orderBy(F.col("casos").desc(), F.col("sintoma").asc()).limit(k)
    w = Window.orderBy(F.col("casos").desc(), F.col("sintoma").asc())
    return top.select(F.row_number().over(w).cast("int").alias("posicao"), "sintoma", "casos")


def flu_cases_daily(cases: DataFrame) -> DataFrame:
    """Cases and symptom mentions per notification date."""
    return cases.groupBy("data_notificacao").agg(
        F.count(F.lit(1)).alias("casos"), F.sum(F.size("sintomas")).cast("bigint").alias("mencoes")
    )


def flu_cases_by_district_day(cases: DataFrame) -> DataFrame:
    """Cases per assigned district and notification date."""
    return cases.groupBy("bairro", "data_notificacao").agg(F.count(F.lit(1)).alias("casos"))


FEVER_REQUIRED = ["ID", "UF_LPI", "MUN_LPI", "SEXO", "IDADE", "DT_IS", "ANO_IS", "OBITO"]


def _fever_checked(raw: DataFrame) -> DataFrame:
    typed = raw.select(
        parse.whole_number(F.col("ID").cast("string"), "bigint").alias("ID"),
        "UF_LPI", "MUN_LPI", "SEXO",
        parse.whole_number("IDADE").alias("IDADE"), "DT_IS",
        parse.whole_number("ANO_IS").alias("ANO_IS"), "OBITO", "DT_OBITO",
    )
    complete = typed.na.drop(subset=FEVER_REQUIRED).where(F.col("UF_LPI") == "SP")
    upper = complete.withColumns({c: F.upper(c) for c in ("UF_LPI", "MUN_LPI", "SEXO", "OBITO")})
    no_date = F.col("DT_OBITO").isNull() | (F.col("DT_OBITO") == "")
    return upper.withColumn("__reject", (F.col("OBITO") == "SIM") & no_date)


def yellow_fever_cases(raw: DataFrame) -> DataFrame:
    """Complete São Paulo cases with a death flag consistent with a death date."""
    ok = _fever_checked(raw).where(~F.col("__reject")).drop("__reject")
    return ok.withColumns({c: text.fold_accents(F.col(c)) for c in ("MUN_LPI", "OBITO")})


def fever_death_date_rejects(raw: DataFrame) -> DataFrame:
    """Ids of cases recorded as deaths without a death date."""
    return _fever_checked(raw).where("__reject").select("ID")


def public_visits_clean(raw: DataFrame) -> DataFrame:
    """UPA visit records with cleaned text, procedure category and ISO time."""
    kept = raw.where(F.col("tipo_de_unidade") == "UPA")
    cleaned = {c: text.clean_category_text(F.col(c)) for c in
               ("descricao_do_procedimento", "descricao_do_cbo", "nacionalidade")}
    kept = kept.withColumns(cleaned)
    mapping = F.create_map(*[F.lit(x) for kv in rules.PROCEDURE_CATEGORIES.items() for x in kv])
    when = F.col("data_do_atendimento")
    iso_text = F.regexp_replace(
        when, r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})$", "$3-$2-$1 $4"
    )
    iso = F.when(
        when.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.date_format(iso_text.try_cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss"),
    )
    cols = ["data_do_atendimento", "sexo", "tipo_de_unidade", "descricao_do_procedimento",
            "descricao_do_cbo", "nacionalidade"]
    return kept.select(
        *[F.col(c).alias(text.ascii_upper_header(c)) for c in cols],
        F.try_element_at(mapping, F.col("descricao_do_procedimento")).alias("TIPO_PROCEDIMENTO"),
        iso.alias("DATA_ISO"),
    )


def external_timeline(
    visits: DataFrame, weather: DataFrame, fever: DataFrame, flu: DataFrame
) -> DataFrame:
    """Public visits, weather with air quality, yellow fever and flu cases on
    one timeline.

    Each source keeps its own rows under source-prefixed snake-case columns
    and a shared ``data_hora`` key; date-only sources sit at midnight.  The
    sources are stacked by name rather than joined, so rows sharing a
    timestamp never multiply.
    """
    def prep(df: DataFrame, source: str, key: F.Column, drop: list[str]) -> DataFrame:
        body = df.withColumn("__key", key).drop(*drop)
        names = [c if c == "__key" else f"{source}_{text.snake_header(c)}" for c in body.columns]
        renamed = body.toDF(*names).withColumnRenamed("__key", "data_hora")
        return renamed.withColumn("fonte", F.lit(source))

    v = prep(visits, "atendimentos", F.col("DATA_ISO").try_cast("timestamp_ntz"), [])
    w = prep(weather, "clima", F.col("DATA_ISO").try_cast("timestamp_ntz"), [])
    f = prep(fever, "febre_amarela", F.to_timestamp_ntz(F.try_to_date("DT_IS", "dd/MM/yyyy")), ["ID"])
    g = prep(flu, "gripe", F.to_timestamp_ntz(F.col("data_notificacao")), [])
    stacked = v.unionByName(w, allowMissingColumns=True)
    stacked = stacked.unionByName(f, allowMissingColumns=True).unionByName(g, allowMissingColumns=True)
    first = ["data_hora", "fonte"]
    return stacked.select(*first, *[c for c in stacked.columns if c not in first])


# ---------------------------------------------------------------------------
# Jobs


# The sources as their publishers give them: semicolon-separated text.
FLU_TEXT = {
    "columns": ["idade", "sexo", "sintomas", "municipio", "outrosSintomas", "dataNotificacao", "estado"],
    "encoding": "UTF-8", "nulls": ("", "null"),
}
FEVER_TEXT = {"columns": [*FEVER_REQUIRED, "DT_OBITO"], "encoding": "ISO-8859-1"}
VISITS_TEXT = {
    "columns": ["data_do_atendimento", "sexo", "tipo_de_unidade", "descricao_do_procedimento", "descricao_do_cbo", "nacionalidade"],
    "encoding": "ISO-8859-1",
}


def _source(spark: SparkSession, root: str, name: str, text_path: str | None, layout: dict) -> DataFrame:
    """The text files at ``text_path`` if given, else the table ``name``."""
    return read_text_columns(spark, text_path, **layout) if text_path else read_table(spark, root, name)


def _cases(spark: SparkSession, root: str, text_path: str | None = None) -> DataFrame:
    return flu_cases(_source(spark, root, "flu_notifications", text_path, FLU_TEXT))


def flu_symptoms_job(spark: SparkSession, root: str, text_path: str | None = None) -> DataFrame:
    """Publish the symptoms as one file, from the table or from text files at ``text_path``."""
    return published_file(flu_symptoms(_cases(spark, root, text_path)), "sintomas_gripais.csv")


def top_flu_symptoms_job(spark: SparkSession, root: str) -> DataFrame:
    return top_flu_symptoms(flu_symptoms(_cases(spark, root)))


def flu_cases_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return flu_cases_daily(_cases(spark, root))


def flu_cases_by_district_day_job(spark: SparkSession, root: str) -> DataFrame:
    return flu_cases_by_district_day(_cases(spark, root))


def yellow_fever_cases_job(spark: SparkSession, root: str, text_path: str | None = None) -> DataFrame:
    """Publish the cases, and the rejected ones beside them, from the table or from text files at ``text_path``."""
    raw = _source(spark, root, "fever_cases", text_path, FEVER_TEXT)
    published(fever_death_date_rejects(raw), "fever_death_date_rejects")
    return published(yellow_fever_cases(raw), "yellow_fever_cases")


def fever_death_date_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return fever_death_date_rejects(read_table(spark, root, "fever_cases"))


def public_visits_clean_job(spark: SparkSession, root: str, text_path: str | None = None) -> DataFrame:
    """Publish the visits as one file, from the table or from text files at ``text_path``."""
    raw = _source(spark, root, "public_visits", text_path, VISITS_TEXT)
    return published_file(public_visits_clean(raw), "atendimentos_publicos.csv")


def external_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return external_timeline(
        public_visits_clean(read_table(spark, root, "public_visits")),
        weather_air(read_table(spark, root, "weather_hourly"), read_table(spark, root, "air_quality")),
        yellow_fever_cases(read_table(spark, root, "fever_cases")),
        flu_symptoms(_cases(spark, root)),
    )
