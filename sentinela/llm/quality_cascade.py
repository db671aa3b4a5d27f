"""Quality rules as a short-circuit cascade.

Every text gets a few base measures.  The rules that follow are tried in the
order of rejections per second, both estimated on a sample, and a text leaves
the cascade at the first rule that rejects it, so costly rules see few texts.
The order never changes a verdict, only the work.

All measures are built-in column expressions over whole texts.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.words import WORD
from sentinela.sources.tables import read_table, scratch_path

SAMPLE_ROWS = 2000

# name: what a text is rejected for, given its base measures
RULES: dict[str, str] = {
    "symbols": "3 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3 AND 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
    "capitals": "2 * regexp_count(text, '[A-Z]') > word_chars",
    "exclamations": "3 * regexp_count(text, '!') > n_words",
    "few_letters": "2 * length(regexp_replace(text, '[^\\\\p{L}]+', '')) < word_chars",
}


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, n_lines and the base measures to every row of docs.

    word_chars: code points in words.  n_symbols: characters of ``#*$%&|<>``.
    n_dup_lines: lines with a word that equal an earlier line.
    n_repeat_words: words in three-word windows that the text holds twice or
    more, the first included.  A null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumns(
        {
            "_words": F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)),
            "_lines": F.filter(F.split(whole, "\n", -1), lambda x: x.rlike(WORD)),
            "word_chars": F.length(F.translate(whole, " \t\n\x0b\x0c\r", "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
        }
    )
    windows = F.transform(
        F.sequence(F.lit(1), F.size("_words") - 2),
        lambda i: F.xxhash64(
            F.element_at("_words", i), F.element_at("_words", i + 1), F.element_at("_words", i + 2)
        ),
    )
    docs = docs.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.when(F.size("_words") >= 3, windows).otherwise(F.array().cast("array<bigint>")),
        }
    ).drop("_words", "_lines")
    # only texts that hold a window twice pay for finding where: equal hashes are neighbours once sorted
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_placed", F.when(repeats, placed)).drop("_windows")

    def both_windows(x: Column, y: Column) -> Column:
        return F.when(x["h"] == y["h"], F.array(*(p["i"] + k for p in (x, y) for k in range(3))))

    twice = F.zip_with("_placed", F.slice("_placed", F.lit(2), F.size("_placed")), both_windows)
    covered = F.size(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))
    return docs.withColumn("n_repeat_words", F.when(F.col("_placed").isNull(), 0).otherwise(covered).cast("long")).drop("_placed")


def order_rules(docs: DataFrame, rules: dict[str, str] = RULES, rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by falling rejections per second on up to ``rows`` texts of ``docs``."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "rule-sample")
    # twice the rows wanted come from all over the table, so that few texts are gathered for the limit
    share = min(1.0, 2 * rows / max(1, docs.count()))
    docs.select("text").sample(share, seed=1).limit(rows).write.parquet(f"{folder}/texts")
    with_measures(spark.read.parquet(f"{folder}/texts")).write.parquet(f"{folder}/measured")
    sample = spark.read.parquet(f"{folder}/measured")
    worth = {}
    for name, rule in rules.items():
        start = time.perf_counter()
        rejected = sample.agg(F.avg(F.coalesce(F.expr(rule), F.lit(False)).cast("int"))).head()[0] or 0.0
        worth[name] = rejected / (time.perf_counter() - start)
    return sorted(worth, key=lambda name: (-worth[name], name))


def judge(docs: DataFrame, rules: dict[str, str] = RULES, order: list[str] | None = None) -> DataFrame:
    """Add the measures, base_failed, rejected_by and kept to every document.

    base_failed: under 50 words, or more than half of them in repeated windows.
    rejected_by: the first rule of ``order`` that rejects the text, else null;
    base failures try no rule.  Columns of docs with these names are replaced.
    """
    added = ["n_words", "n_lines", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = with_measures(docs.drop(*added, "base_failed", "rejected_by", "kept"))
    if order is None:
        order = order_rules(docs, rules)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    cascade = F.when(failed, F.lit(None).cast("string"))
    for name in order:
        cascade = cascade.when(F.expr(rules[name]), F.lit(name))
    judged = measured.withColumns({"base_failed": failed, "rejected_by": cascade})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Base measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return judge(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )
