"""Language identification with one bit-sliced Bloom filter.

Each slot of the filter holds a bitmask of languages.  The slots of an n-gram,
ANDed, give all languages that contain it in one look-up.  Per text, the bits
are counted per language, the share that false positives account for is taken
off, and the language with the largest share wins.

The filter is learned from a bounded sample of labelled texts per language, so
its size depends on the number of languages only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.llm.words import blocks, mix
from sentinela.sources.tables import read_table

GRAM = 4
SAMPLE_PER_LANGUAGE = 3000
GRAMS_PER_LANGUAGE = 4000
SLOT_BITS = 17
PROBES = 3
DRAWS = 1 << 40
BLOCK = 1 << 18

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass
class LanguageFilter:
    """Slots of language bitmasks, 64 languages to a column, and each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: list[np.ndarray]) -> LanguageFilter:
        """Filter over the n-grams of each language."""
        slots = np.zeros((1 << SLOT_BITS, -(-len(languages) // 64)), np.uint64)
        for i, own in enumerate(grams):
            for at in _probes(own):
                slots[at, i // 64] |= np.uint64(1 << i % 64)
        used = [(slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(languages))]
        return cls(languages, slots, np.array(used) ** PROBES)


def _probes(grams: np.ndarray) -> Iterator[np.ndarray]:
    spread = mix(grams.astype(np.uint64))
    for k in range(PROBES):
        yield (spread >> np.uint64(k * SLOT_BITS) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _prepared(texts: pa.Array) -> pa.Array:
    """Lower-cased texts between two spaces each, so that short ones have n-grams too."""
    texts = texts.cast(pa.large_string()).fill_null("")
    pad, none = pa.scalar("  ", pa.large_string()), pa.scalar("", pa.large_string())
    return pc.binary_join_element_wise(pad, pc.utf8_lower(texts), pad, none)


def _grams(data: np.ndarray) -> np.ndarray:
    """The n-gram that starts at each byte, as a number; other ASCII than letters counts as a space."""
    data = _LETTERS[data].astype(np.uint32)
    grams = data[: len(data) - GRAM + 1].copy()
    for k in range(1, GRAM):
        grams |= data[k : len(data) - GRAM + 1 + k] << np.uint32(8 * k)
    return grams


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts of each language in the task's texts."""
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            own = batch.filter(pc.equal(batch["lang"], lang))
            for _, data, _ in blocks(_prepared(own["text"])):
                grams, counts = np.unique(_grams(data), return_counts=True)
                columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def learn_filter(
    labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, grams: int = GRAMS_PER_LANGUAGE
) -> LanguageFilter:
    """Learn from up to ``per_language`` texts of each language, drawn by hash.

    Rows without text or lang are left out.  The ``grams`` most frequent
    n-grams of each language go into the filter.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    # about twice the texts wanted are drawn before any are ranked, so a common language fills no task
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))  # as small as the filter: a row per language
    draw = F.pmod(F.xxhash64("text"), F.lit(DRAWS))
    drawn = labelled.withColumn("draw", draw).join(F.broadcast(sizes), "lang")
    drawn = drawn.where(F.col("draw") / DRAWS * F.col("n") < 2 * per_language)
    order = Window.partitionBy("lang").orderBy("draw", "text")
    sample = drawn.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    counts = (
        sample.select("text", "lang")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    kept = counts.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= grams)
    found = kept.groupBy("lang").agg(F.collect_list("gram").alias("grams")).orderBy("lang").collect()
    return LanguageFilter.build([r["lang"] for r in found], [np.array(r["grams"], np.int64) for r in found])


def _languages(model: LanguageFilter, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    import regex

    letter = regex.compile(r"\p{L}")
    count = len(model.languages)
    share = [np.zeros((0, count))]
    for _, data, offsets in blocks(_prepared(texts), BLOCK):
        hits = np.zeros((len(offsets) - 1, count))
        for start in range(0, len(data) - GRAM + 1, BLOCK):  # a very long text is a block of many pieces
            piece = _grams(data[start : start + BLOCK + GRAM - 1])
            masks = np.full((len(piece), model.slots.shape[1]), ~np.uint64(0))
            for at in _probes(piece):
                masks &= model.slots[at]
            for k in range(1, GRAM):  # n-grams that reach into the next text
                across = offsets[1:-1] - k - start
                masks[across[(across >= 0) & (across < len(piece))]] = 0
            first = max(0, int(np.searchsorted(offsets, start, "right")) - 1)
            last = int(np.searchsorted(offsets, start + len(piece), "left"))
            begin = np.maximum(offsets[first:last] - start, 0)
            for i in range(count):
                has = (masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(np.int32)
                hits[first : first + len(begin), i] += np.add.reduceat(has, begin)[: len(hits) - first]
        part = hits / (np.diff(offsets) - GRAM + 1)[:, None]
        share.append(np.clip((part - model.false_rate) / (1 - model.false_rate), 0, 1))
    share = np.concatenate(share)
    known = np.array([letter.search(t.as_py() or "") is not None for t in texts], bool) & bool(count)
    if not count or not len(texts):
        return np.full(len(texts), "und", object), np.zeros(len(texts))
    names = np.where(known, np.array(model.languages, object)[share.argmax(1)], "und")
    return names, np.where(known, share.max(1) / np.maximum(share.sum(1), 1e-12), 0.0)


def _predict(model: LanguageFilter, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by its language and score."""
    for batch in batches:
        names, score = _languages(model, batch.column(batch.num_columns - 1))
        columns = [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(score, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "lang_pred", "score"])


def _identifiable(model: LanguageFilter, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose text has more n-grams of a language than false positives would give."""
    for batch in batches:
        names, score = _languages(model, batch["row"].field("text"))
        yield batch.filter(pa.array((names != "und") & (score > 0), pa.bool_()))


def predict_language(docs: DataFrame, model: LanguageFilter, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of docs with lang_pred and score for every whole text.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text if the filter has no language.  Equal shares fall to the language that
    comes first.  The score is the winner's part of all languages' shares.
    """
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*keep, "text").mapInArrow(partial(_predict, model), schema)


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """True for documents that training never sees, by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def identified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    model = learn_filter(docs.where(~held_out(F.col("doc_id"))))
    found = predict_language(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def identifiable_documents(docs: DataFrame) -> DataFrame:
    """Documents whose language can be told, with all their columns.

    Texts that are null, have no letter, or share no more n-grams with any
    learned language than chance gives go.  If no document says its language,
    nothing can be told and all stay.
    """
    model = learn_filter(docs)
    if not model.languages:
        return docs
    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(partial(_identifiable, model), rows.schema).select("row.*")
