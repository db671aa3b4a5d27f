"""Files of the raw zone: sensor text files in two dialects, climate JSON files,
encrypted visit files, and the dashboard's spreadsheet.

Each job reads whole daily or monthly files, one per row (``caminho``,
``conteudo``), keeps what it cannot read in a quarantine table, and publishes
the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions import parse
from sentinela.sources.delimited import conformed, folder_lines, is_whole, whole_file_lines
from sentinela.sources.encrypted import decrypted_files
from sentinela.sources.sinks import published
from sentinela.sources.tables import read_table

# folder: separator, null token and encoding of its text files
DIALECTS = {
    "sensores/": (",", "null", "UTF-8"),
    "sensores_antigos/": (";", "NULL", "ISO-8859-1"),
}
SENSOR_COLUMNS = {
    "data_hora": "string",
    "valor": "string",
    "fk_sensor": "int",
    "fk_unid_medida": "int",
    "fk_upa": "int",
    "fk_paciente": "bigint",
}
VISIT_COLUMNS = {
    "id_atendimento": "bigint",
    "fk_pessoa": "bigint",
    **dict.fromkeys(["data", "chegou", "triagem_horario", "triagem_sala", "sala_de_espera"], "string"),
    **dict.fromkeys(["consultorio_horario", "consultorio_sala", "saida"], "string"),
    "temperatura_paciente": "double",
    "oximetria_paciente": "double",
    "fk_upa": "int",
}
CLIMATE_MEASURES = ["temperatura_minima", "temperatura_maxima", "chuva_mm"]
SERIAL_DAY_ZERO = 25569  # 1970-01-01 as a spreadsheet's serial day


def _loaded(lines: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    loaded = malformed = counts = None
    for folder, own in lines.items():
        parts = (
            conformed(own.where(is_whole()), SENSOR_COLUMNS, ("", DIALECTS[folder][1])),
            own.where(~is_whole()).select(F.col("caminho").alias("arquivo"), "linha"),
            own.groupBy(F.col("caminho").alias("arquivo")).agg(
                F.count_if(is_whole()).alias("carregadas"), F.count_if(~is_whole()).alias("malformadas")
            ),
        )
        if loaded is None:
            loaded, malformed, counts = parts
        else:
            loaded, malformed, counts = (x.unionByName(y) for x, y in zip((loaded, malformed, counts), parts, strict=True))
    return loaded, malformed, counts


def load_sensor_files(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Loaded rows, malformed lines with their file, and counts of both per file; a file is one row."""
    return _loaded({
        folder: whole_file_lines(files.where(F.col("caminho").startswith(folder)), sep, encoding)
        for folder, (sep, _, encoding) in DIALECTS.items()
    })


def load_sensor_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``load_sensor_files`` over the dialects' folders below ``path``; large files are read in parallel."""
    return _loaded({
        folder: folder_lines(spark, f"{path}/{folder}", sep, encoding) for folder, (sep, _, encoding) in DIALECTS.items()
    })


def encrypted_visits(files: DataFrame, key: bytes, folder: str = "atendimentos/") -> DataFrame:
    """Visits of the encrypted daily files under ``folder``; files that do not decrypt are skipped.

    Fails if none decrypts.  Lines with another number of fields than the
    header are left out.
    """
    plain = decrypted_files(files.where(F.col("caminho").startswith(folder)), key)
    lines = whole_file_lines(plain, ",", "UTF-8").where(is_whole())
    return conformed(lines, VISIT_COLUMNS).drop("arquivo")


def climate_days(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Days of all readable climate files, and the paths of the others.

    A readable file is one JSON array of objects.
    """
    parsed = files.where(F.col("caminho").startswith("clima/")).select(
        "caminho", parse.whole_json(F.make_valid_utf8(F.col("conteudo").cast("string"))).alias("v")
    )
    readable = F.coalesce(F.schema_of_variant("v").rlike("^ARRAY<(OBJECT|VOID)"), F.lit(False))
    days = parsed.where(readable).select(F.explode(F.col("v").cast("array<variant>")).alias("d"))
    kinds = {"data": "string"} | dict.fromkeys(CLIMATE_MEASURES, "double")
    fields = days.select(*(F.try_variant_get("d", f"$.{name}", kind).alias(name) for name, kind in kinds.items()))
    date = F.when(F.col("data").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("data", "yyyy-MM-dd"))
    return fields.withColumns({"tem_data": F.col("data").isNotNull(), "data": date}), parsed.where(~readable).select("caminho")


def sheet_time(cell: Column) -> Column:
    """A spreadsheet cell as wall-clock time: ISO or day-first text, or a serial day."""
    parts = r"^(\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?:[ T](\d{2}:\d{2})(:\d{2})?)?$"
    day = F.regexp_replace(F.regexp_extract(cell, parts, 1), r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$2-$1")
    clock = [F.regexp_extract(cell, parts, i) for i in (2, 3)]
    clock = [F.when(c == "", F.lit(d)).otherwise(c) for c, d in zip(clock, ("00:00", ":00"), strict=True)]
    written = F.when(cell.rlike(parts), F.concat(day, F.lit(" "), *clock).try_cast("timestamp_ntz"))
    serial = F.when(cell.rlike(r"^\d{1,7}(\.\d+)?$"), cell.try_cast("decimal(30,12)"))
    seconds = F.round((serial - SERIAL_DAY_ZERO) * 86400).cast("bigint")
    zero = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.coalesce(written, F.timestamp_add("SECOND", seconds, zero))


def typed_sheet(sheet: DataFrame, sites: DataFrame) -> DataFrame:
    """Sheet rows with typed cells and site ids; data_hora is null where unreadable."""
    key = F.lower(F.trim("nome"))
    ids = sites.groupBy(key.alias("chave")).agg(F.min("id_upa").alias("id_upa"))
    rows = sheet.withColumn("chave", F.lower(F.trim("nome_upa"))).join(ids, "chave", "left")
    measures = [parse.sheet_number(c).alias(c) for c in ("temperatura", "ocupacao", "temperatura_media")]
    return rows.select("linha", sheet_time(F.col("data_hora")).alias("data_hora"), "id_upa", *measures)


# ---------------------------------------------------------------------------
# Jobs


def sensor_file_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the raw sensor files as one table, their malformed lines and counts beside it."""
    loaded, malformed, counts = load_sensor_files(read_table(spark, root, "raw_files"))
    published(malformed, "sensor_files_malformed")
    published(counts, "sensor_files_report")
    return published(loaded, "sensor_files")


def climate_history_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the monthly climate files as one CSV table by date; fails if no file has dates."""
    days, skipped = climate_days(read_table(spark, root, "raw_files"))
    published(skipped, "climate_files_skipped")
    if days.where("tem_data").isEmpty():
        raise ValueError("no readable climate file has the field data")
    return published(days.drop("tem_data").orderBy("data"), "climate_history", "csv", header=True).orderBy("data")


def room_sheet_import_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the room spreadsheet with typed cells; rows without a readable time are kept apart."""
    sheet = read_table(spark, root, "room_sheet")
    published(sheet.where(sheet_time(F.col("data_hora")).isNull()), "room_sheet_rejected")
    typed = typed_sheet(sheet, read_table(spark, root, "sites"))
    return published(typed.where(F.col("data_hora").isNotNull()), "room_sheet")
