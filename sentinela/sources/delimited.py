"""Delimited text files whose columns are matched by name.

Small files may come whole, one in a row of a table.  Files in a folder are read in
blocks, so a large file takes many tasks; as only its first block holds the header,
the first lines are found in a scan of their own and joined to the others by file.
Both ways give the same lines: ``caminho``, ``nomes`` (the header's names in lower
case), ``linha`` and ``campos``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def delimited_fields(line: Column, sep: str) -> Column:
    """Fields of one line; a separator between double quotes belongs to the value."""
    fields = F.split(line, f'{sep}(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    quoted = F.transform(fields, lambda f: F.regexp_replace(F.regexp_replace(f, '^"(.*)"$', "$1"), '""', '"'))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, sep, -1))


def _header_names(line: Column, sep: str) -> Column:
    return F.transform(delimited_fields(line, sep), lambda n: F.lower(F.trim(n)))


def _decoded(content: Column, encoding: str) -> Column:
    return F.make_valid_utf8(content.cast("string")) if encoding == "UTF-8" else F.decode(content, encoding)


def whole_file_lines(files: DataFrame, sep: str, encoding: str) -> DataFrame:
    """Every line but the header and empty ones of files given as rows (``caminho``, ``conteudo``).

    The files are dealt out first, as one part of the table may hold them all.
    """
    files = files.select("caminho", "conteudo").repartition("caminho")
    lines = files.select("caminho", F.split(_decoded(F.col("conteudo"), encoding), r"\r?\n", -1).alias("linhas"))
    # the header is read before the lines are told apart, or each line would carry its whole file along
    lines = lines.select("caminho", _header_names(F.get("linhas", F.lit(0)), sep).alias("nomes"), "linhas")
    each = lines.select("caminho", "nomes", F.posexplode("linhas").alias("numero", "linha"))
    each = each.where((F.col("numero") > 0) & (F.col("linha") != ""))
    return each.withColumn("campos", delimited_fields(F.col("linha"), sep)).drop("numero")


def folder_lines(spark: SparkSession, path: str, sep: str, encoding: str) -> DataFrame:
    """Every line but the header and empty ones of the files at ``path``, a file or folder.

    Line breaks end a line even between double quotes.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("caminho"), F.col("_metadata.file_block_start").alias("inicio"),
        F.monotonically_increasing_id().alias("numero"), "value",
    )
    first = text.where("inicio = 0").groupBy("caminho").agg(F.min_by("value", "numero").alias("value"))
    header = F.regexp_replace(_decoded(F.col("value").cast("binary"), encoding), "\r$", "")
    names = first.select("caminho", _header_names(header, sep).alias("nomes"))
    # one column that takes the whole line: Spark's reader leaves out each file's own first line
    whole = {"sep": "\u0001", "quote": "", "lineSep": "\n", "header": True, "encoding": encoding}
    rest = spark.read.options(**whole).schema("linha string").csv(path)
    lines = rest.select(F.col("_metadata.file_path").alias("caminho"), F.regexp_replace("linha", "\r$", "").alias("linha"))
    lines = lines.where("linha != ''").join(names, "caminho")
    return lines.select("caminho", "nomes", "linha", delimited_fields(F.col("linha"), sep).alias("campos"))


def is_whole() -> Column:
    """The line has as many fields as its file's header."""
    return F.size("campos") == F.size("nomes")


def conformed(lines: DataFrame, columns: dict[str, str], nulls: tuple[str, ...] = ("",)) -> DataFrame:
    """Declared columns by name in any case; null where a file lacks one or the field is one of ``nulls``."""

    def column(name: str, kind: str) -> Column:
        field = F.get("campos", (F.array_position("nomes", F.lit(name.lower())) - 1).cast("int"))
        value = F.when(~field.isin(*nulls), field)
        return (value if kind == "string" else F.trim(value).try_cast(kind)).alias(name)

    return lines.select(F.col("caminho").alias("arquivo"), *(column(n, k) for n, k in columns.items()))


def read_text_columns(
    spark: SparkSession, path: str, columns: list[str], encoding: str = "UTF-8", sep: str = ";", nulls: tuple[str, ...] = ("",)
) -> DataFrame:
    """The named columns, all as text, of the delimited files at ``path``.

    Lines with another number of fields than their header are left out.
    """
    lines = folder_lines(spark, path, sep, encoding).where(is_whole())
    return conformed(lines, dict.fromkeys(columns, "string"), nulls).drop("arquivo")
