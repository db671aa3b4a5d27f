"""Writers for the trusted and client zones.

A published table is a folder of versions.  Every run writes a version of its
own and readers take the newest, so a new result replaces the old one in a
single step, a stopped run leaves the old one in place, and nothing that an
earlier run wrote is deleted.  Versions that no reader needs any more can be
deleted by hand, oldest first.

Tables that must agree are published together: their versions are written first
and then one list of them, which switches all tables at once.  A single file with a
fixed name is written beside its target and renamed over it.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from sentinela.sources.tables import shared_dir

VERSION = "versao"
RELEASE = "tabela string, caminho string"


def _write_version(df: DataFrame, folder: str, file_format: str, options: dict, by: list[str] | None = None) -> str:
    path = os.path.join(folder, f"{VERSION}={time.time_ns()}-{uuid.uuid4().hex[:8]}")
    df.write.format(file_format).options(**options).partitionBy(*(by or [])).save(path)
    return path


def publish(df: DataFrame, folder: str, file_format: str = "parquet", by: list[str] | None = None, **options: object) -> DataFrame:
    """Write ``df`` as the newest version of the table in ``folder`` and return what was written.

    ``file_format`` and ``options`` are those of Spark's writers, such as
    ``csv`` with ``sep``, ``header`` and ``encoding``.  Readers that filter on the
    columns ``by`` open only the files of those values.
    """
    path = _write_version(df, folder, file_format, options, by)
    return df.sparkSession.read.format(file_format).options(**options).schema(df.schema).load(path).select(*df.columns)


def publish_together(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write all tables and switch readers to them in one step; returns what readers now see.

    If a table cannot be built, none changes.
    """
    written = [(name, _write_version(table, os.path.join(folder, name), "parquet", {})) for name, table in tables.items()]
    spark = next(iter(tables.values())).sparkSession
    publish(spark.createDataFrame(written, RELEASE).coalesce(1), os.path.join(folder, "publicacoes"))
    return latest_together(spark, folder)


def latest_together(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of the newest common publication."""
    listed = latest(spark, os.path.join(folder, "publicacoes")).collect()
    return {row["tabela"]: spark.read.parquet(row["caminho"]) for row in listed}


def publish_file(df: DataFrame, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Replace the semicolon-separated file at ``path`` and return what was written.

    Readers see the old file or the new one, whole.  One task writes the rows as
    they come, so the file may be larger than memory.  Null is ``\\N``.
    """
    spark = df.sparkSession
    dialect = {
        "sep": ";", "header": True, "encoding": encoding, "nullValue": "\\N", "escape": '"',
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    }
    staged = f"{path}.{uuid.uuid4().hex}"
    df.repartition(1).write.options(**dialect).csv(staged)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf, folder = spark.sparkContext._jsc.hadoopConfiguration(), hadoop.Path(staged)
    store, files = folder.getFileSystem(conf), hadoop.FileContext.getFileContext(folder.toUri(), conf)
    part = next(f.getPath() for f in store.listStatus(folder) if f.getPath().getName().startswith("part-"))
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    files.rename(part, store.makeQualified(hadoop.Path(path)), overwrite)
    store.delete(folder, True)
    return spark.read.options(**dialect, multiLine=True).schema(df.schema).csv(path)


def latest(spark: SparkSession, folder: str, file_format: str = "parquet", **options: object) -> DataFrame:
    """The newest version of a published table."""
    versions = spark.read.format(file_format).options(**options).load(folder)
    newest = versions.agg({VERSION: "max"}).head()[0]
    return versions.where(versions[VERSION] == newest).drop(VERSION)


def client_zone(spark: SparkSession, name: str) -> str:
    """Where the table or file ``name`` is published, in the cluster's shared folder."""
    return os.path.join(shared_dir(spark), "sentinela", "tables", name)


def published(df: DataFrame, name: str, file_format: str = "parquet", **options: object) -> DataFrame:
    """``publish`` to the table ``name`` in the client zone."""
    return publish(df, client_zone(df.sparkSession, name), file_format, **options)


def published_file(df: DataFrame, name: str) -> DataFrame:
    """``publish_file`` to the file ``name`` in the client zone."""
    return publish_file(df, client_zone(df.sparkSession, name))
