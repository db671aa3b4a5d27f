"""Mix sources to target weights with exact word budgets.

Each source gets a share of all words by weight, at most ``cap`` times its own
size.  Whole repeats of a source use up most of its target; what remains is a
subset-sum problem over a histogram of document lengths: most of it is spread
evenly over all lengths, the rest is fitted by a bounded-knapsack dynamic
program.  Only then are documents picked: as many of each length as the plan
says, those with the smallest seeded hash.

Hot lengths are split by hash into cells, so no task holds more than a sliver
of a group, and one task sees a source's histogram, never its documents.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.llm.words import word_count
from sentinela.sources.tables import read_table, scratch_path

WEIGHTS = (1, 2, 3)
CAP = 3
FIT_WORDS = 1 << 15
CELLS = 4096
CELL = ["no_source", "source_name", "size", "cell"]


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int, fit_words: int = FIT_WORDS) -> np.ndarray:
    """How many items of each length to take so that the lengths sum to ``budget`` or as near as possible.

    All but the last ``fit_words`` of the budget is spread in proportion over
    the lengths; a bounded knapsack over the items left fits the rest.
    """
    taken = np.zeros(len(lengths), np.int64)
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return taken
    share, carry = max(0, budget - fit_words) / total, 0.0
    # the shortest items are left to the fit, which needs them for the last few words
    longest_first = np.argsort(-lengths, kind="stable")
    up_to = np.cumsum((lengths * counts)[longest_first][::-1])[::-1]
    for i, words in zip(longest_first, up_to, strict=True):
        if 2 * words > fit_words:
            carry += share * lengths[i] * counts[i]
            taken[i] = min(counts[i], int(carry // lengths[i]), math.ceil(share * counts[i]))
            carry -= taken[i] * lengths[i]
    rest = budget - int((taken * lengths).sum())
    left = counts - taken
    usable = np.flatnonzero((left > 0) & (lengths > 0))
    if not len(usable) or rest <= 0:
        return taken
    limit = rest + int(lengths[usable].min())
    reached = np.zeros(limit + 1, bool)
    reached[0] = True
    by = np.full(limit + 1, -1, np.int64)
    items = []
    for i in usable[np.argsort(-lengths[usable], kind="stable")]:
        free, piece = int(min(left[i], limit // lengths[i])), 1
        while free > 0 and not reached[rest]:
            piece = min(piece, free)
            weight = int(lengths[i]) * piece
            new = np.flatnonzero(reached[:-weight] & ~reached[weight:]) + weight
            by[new] = len(items)
            reached[new] = True
            items.append((i, piece, weight))
            free, piece = free - piece, piece * 2
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - rest))])
    while at:
        i, piece, weight = items[by[at]]
        taken[i] += piece
        at -= weight
    return taken


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = CAP) -> DataFrame:
    """Add ``target`` to a table with one row per source (no_source, source_name, source_size).

    Sources in order of code points, null last, take the weights in turn.  A
    target stops at ``cap`` times the source's size; the excess goes to the
    others by weight until none is above.  The windows run over one narrow row
    per source.
    """
    order = Window.orderBy("no_source", "source_name")
    place = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    full = F.col("source_size") * cap
    by_room = Window.orderBy(full / F.col("weight"), "no_source", "source_name")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(after)
    levels = weighed.withColumn("level", level).withColumn("room", full / F.col("weight"))
    # the first source, in order of room, that stays below its cap sets the level of all that do
    shared = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everything)["level"]
    return levels.select(
        "no_source",
        "source_name",
        "source_size",
        F.least(full.cast("double"), F.coalesce(shared * F.col("weight"), full.cast("double"))).alias("target"),
    )


def _plan(fit_words: int):
    def plan(cells: pd.DataFrame) -> pd.DataFrame:
        size, target = int(cells["source_size"].iloc[0]), float(cells["target"].iloc[0])
        repeats = int(target // size) if size else 0
        lengths, counts = cells["size"].to_numpy(np.int64), cells["n"].to_numpy(np.int64)
        extra = fit_counts(lengths, counts, round(target - repeats * size), fit_words)
        return cells.assign(repeats=repeats, extra=extra)

    return plan


def mix_sources(
    docs: DataFrame,
    seed: int = 0,
    weights: tuple[int, ...] = WEIGHTS,
    cap: int = CAP,
    fit_words: int = FIT_WORDS,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``repeats`` to every document.

    ``repeats`` is how often the mix takes the document, 0 to ``cap``.  The
    result is the same on every run: ties in the seeded hash fall to the lower
    doc_id, and rows that share one are drawn one by one.  A null text has size 0; null sources form one source; documents
    without words follow the whole repeats of their source.  Columns of docs
    with the names added here are replaced.
    """
    spark = docs.sparkSession
    keys = {
        "size": word_count(F.col("text")),
        "no_source": F.col("source").isNull(),
        "source_name": F.coalesce("source", F.lit("")),
        "draw": F.xxhash64(F.lit(seed), F.col("doc_id")),
    }
    docs = docs.drop("source_size", "target", "repeats")
    sized = docs.withColumns(keys).withColumn("cell", F.pmod("draw", F.lit(CELLS)))

    folder = scratch_path(spark, "mix")
    sized.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    source = ["no_source", "source_name"]
    lengths = cells.groupBy(*source, "size").agg(F.sum("n").alias("n"))
    sizes = lengths.groupBy(*source).agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    plan = (
        lengths.join(source_targets(sizes, weights, cap), source)
        .groupBy(*source)
        .applyInPandas(
            _plan(fit_words),
            "no_source boolean, source_name string, size long, n long, source_size long, target double,"
            " repeats int, extra long",
        )
        .drop("n")
    )
    earlier = Window.partitionBy(*source, "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    picks = cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(plan, [*source, "size"])
    picks.withColumn("extra", F.col("extra") - F.col("before")).drop("n", "before").write.parquet(f"{folder}/picks")

    rank = F.row_number().over(Window.partitionBy(*CELL).orderBy("draw", "doc_id"))
    return (
        sized.join(spark.read.parquet(f"{folder}/picks"), CELL)
        .withColumn("repeats", F.col("repeats") + (rank <= F.col("extra")).cast("int"))
        .drop("no_source", "source_name", "draw", "cell", "extra")
    )


def repeated_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with the columns of docs."""
    mixed = mix_sources(docs.select("doc_id", "source", "text", F.struct("*").alias("row")))
    return mixed.select(F.explode(F.expr("array_repeat(row, repeats)")).alias("row")).select("row.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )
