"""Quality classifier: a sparse ensemble of readable rules.

Every text is reduced to a few statistics.  Shallow trees are grown on labelled
texts, each path from a root becomes a rule (a conjunction of bounds on
statistics), and a lasso logistic regression keeps the few rules that matter.
What remains is one Spark column expression, so scoring needs no model object:

    1 / (1 + exp(-(intercept + weight * (share_symbols > 0.03 AND ...) + ...)))
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.words import blocks, word_hashes
from sentinela.sources.tables import read_table, scratch_path

SAMPLE = 100_000  # at most about this many labelled texts are learned from
TREES, DEPTH = 20, 3
PENALTY = 0.001
DRAWS = 1 << 20

# Kinds of characters whose share of a text's bytes is a statistic.
KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>{}[]\\^~=+_@/",
    "stops": b".,;:",
    "calls": b"!?",
    "spaces": b" \t\r",
    "lines": b"\n",
}
STATISTICS = ["words", "bytes_a_word", *(f"share_{k}" for k in KINDS), "share_other", "distinct_words", "stuttered_words", "repeated_phrases"]

_KIND = np.zeros(256, np.uint8)
for _number, _letters in enumerate(KINDS.values(), 1):
    _KIND[list(_letters)] = _number
_KIND[128:] = len(KINDS) + 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each row; 0 for rows without any."""
    sums = np.zeros(len(offsets) - 1)
    filled = offsets[1:] > offsets[:-1]
    if filled.any():
        sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.int64)
    return sums


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text, the last column, by its statistics."""
    for batch in batches:
        table = [np.zeros((0, len(STATISTICS)))]
        for _, data, offsets in blocks(batch.column(batch.num_columns - 1)):
            hashes, at = word_hashes(data, offsets)
            size, words = np.maximum(np.diff(offsets), 1), np.diff(at)
            kinds = _KIND[data]
            shares = [_row_sums(kinds == k, offsets) / size for k in range(1, len(KINDS) + 2)]
            black = np.diff(offsets) - _row_sums((kinds == _KIND[32]) | (kinds == _KIND[10]), offsets)
            with np.errstate(over="ignore"):
                phrases = (hashes[:-2] * _STEP + hashes[1:-1]) * _STEP + hashes[2:] if len(hashes) > 2 else hashes[:0]
            same = np.zeros(len(hashes), bool)
            same[1:] = hashes[1:] == hashes[:-1]
            repeated = np.zeros((2, len(words)))
            for row, (start, end) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
                if end > start:
                    same[start] = False
                    repeated[0, row] = len(np.unique(hashes[start:end])) / (end - start)
                if end - start > 2:
                    repeated[1, row] = 1 - len(np.unique(phrases[start : end - 2])) / (end - start - 2)
            some = np.maximum(words, 1)
            table.append(np.column_stack([words, black / some, *shares, repeated[0], _row_sums(same, at) / some, repeated[1]]))
        columns = [*batch.columns[:-1], *(pa.array(c) for c in np.concatenate(table).astype(np.float64).T)]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], *STATISTICS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every whole text; a null text counts as an empty one."""
    schema = docs.select("doc_id").schema
    for name in STATISTICS:
        schema = schema.add(name, "double")
    return docs.select("doc_id", "text").mapInArrow(_measure, schema)


@dataclass(frozen=True)
class Rule:
    """Bounds (statistic, above, up to) that must all hold; None is no bound."""

    bounds: tuple[tuple[str, float | None, float | None], ...]

    def column(self) -> Column:
        holds = F.lit(True)
        for name, above, upto in self.bounds:
            if above is not None:
                holds = holds & (F.col(name) > above)
            if upto is not None:
                holds = holds & (F.col(name) <= upto)
        return holds.cast("double")


@dataclass(frozen=True)
class Ensemble:
    """Weighted rules; ``column()`` gives the probability of label 1."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...] = ()

    def column(self) -> Column:
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.lit(weight) * rule.column()
        return 1 / (1 + F.exp(-total))


def paths(forest: str, names: list[str]) -> list[Rule]:
    """Every path from a root of a printed forest to another node as a rule, each once."""
    rules, path = {}, []
    for line in forest.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        indent, feature, side, bound = found.groups()
        path = [step for step in path if step[0] < len(indent)] + [(len(indent), names[int(feature)], side, float(bound))]
        bounds = {}
        for _, name, side, bound in path:
            above, upto = bounds.get(name, (None, None))
            if side == ">":
                above = bound if above is None else max(above, bound)
            else:
                upto = bound if upto is None else min(upto, bound)
            bounds[name] = above, upto
        rules[Rule(tuple((name, *bounds[name]) for name in sorted(bounds)))] = None
    return list(rules)


def fit_rules(labelled: DataFrame, sample: int = SAMPLE) -> Ensemble:
    """Learn from rows with the statistics and ``label`` (0 or 1).

    Of more than ``sample`` rows a share is drawn by hash.  If all labels are
    equal the score is that label, and 0.5 if there are none.
    """
    counts = {int(r["label"]): r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Ensemble({0: -np.inf, 1: np.inf}.get(*counts, 0.0) if counts else 0.0)
    share = min(1.0, sample / sum(counts.values()))
    drawn = labelled.where(F.pmod(F.xxhash64(*STATISTICS), F.lit(DRAWS)) < share * DRAWS)
    drawn = drawn.select(*STATISTICS, F.col("label").cast("double")).persist()
    try:
        vectors = drawn.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=7).fit(vectors)
        rules = paths(forest.toDebugString, STATISTICS)
        if not rules:
            return Ensemble(float(np.log(counts[1] / counts[0])))
        held = drawn.select("label", array_to_vector(F.array(*(r.column() for r in rules))).alias("features"))
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=50).fit(held)
    finally:
        drawn.unpersist()
    weights = lasso.coefficients.toArray().tolist()
    return Ensemble(float(lasso.intercept), tuple((w, r) for w, r in zip(weights, rules, strict=True) if w))


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """True for documents that training never sees, by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    ``labels`` has doc_id and quality.  Documents without a label, or labelled
    both 0 and 1, teach nothing; neither do held-out ones.  Every row of docs
    gets a score, also if its text is null or empty or its doc_id is null.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "text-statistics")
    text_statistics(docs).write.parquet(folder)
    measured = spark.read.parquet(folder)
    agreed = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
    taught = agreed.where((F.col("label") == F.col("other")) & ~held_out(F.col("doc_id"))).drop("other")
    model = fit_rules(measured.join(taught, "doc_id"), sample)
    scored = measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.column().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled two thirds."""
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
