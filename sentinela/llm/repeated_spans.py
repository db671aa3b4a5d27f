"""Remove byte strings that a corpus holds more than once.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere
else goes.  A suffix array over all bytes would be many times the corpus, so
only some suffixes are kept: each window of ``LENGTH`` bytes belongs to the
position of the least 8-byte hash among its first ``REACH`` starts.  Equal
windows belong to equal positions, and a position stands for about 60 windows.

Sampled splitters deal the suffixes out by their leading bytes; ties are split
by document, so a passage that a third of the corpus holds fills many buckets.
Each bucket sorts its suffixes key by key and compares neighbours.  What runs
over a bucket's end is compared again with the buckets next to it, as are
windows of suffixes that agree only in part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.words import blocks, mix
from sentinela.sources.tables import read_table, scratch_path

LENGTH = 400
REACH = 128
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class _Hashes:
    """Hashes of any stretch of a block of bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        if len(_powers[0]) <= len(data):
            for i, base in enumerate((_BASE, _INVERSE)):
                steps = np.full(max(BLOCK, len(data)) + 1, base, np.uint64)
                steps[0] = 1
                _powers[i] = np.cumprod(steps)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _powers[0][: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of data[start:end] for each pair."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers[1][starts]).view(np.int64)


def _leading(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number that sorts like them."""
    wide = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for bits in (8, 16, 32):
        wide = (wide[: -(bits // 8)] << np.uint64(bits)) | wide[bits // 8 :]
    return wide


def _suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document number, position, and first and last window of every suffix kept, with its leading bytes."""
    leading = _leading(data)
    least = (mix(leading) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data), dtype=np.uint64)
    reach = 1
    while reach < REACH:
        least[:-reach] = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    owner = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    windows = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    doc = np.repeat(np.arange(len(windows)), windows)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(offsets[:-1], windows)
    own = owner[place]
    new = np.ones(len(doc), bool)
    new[1:] = (own[1:] != own[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(doc)] - 1 if len(first) else first
    return doc[first], own[first], place[first], place[last], leading[own[first]]


def _sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix rows of the texts: hash of what all its windows share, hash of all they cover, where they are."""
    names = ["lead", "shared", "covered", "doc", "at", "first", "last"]
    for batch in batches:
        ids = batch["doc"].to_numpy(zero_copy_only=False)
        for row, data, offsets in blocks(batch["text"], BLOCK):
            doc, at, first, last, lead = _suffixes(data, offsets)
            hashes = _Hashes(data)
            begin = offsets[doc]
            columns = [
                (lead ^ np.uint64(1 << 63)).view(np.int64),
                hashes.of(at, at + LENGTH - REACH + 1),
                hashes.of(first, last + LENGTH),
                ids[row + doc],
                at - begin,
                first - begin,
                last - begin,
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def multikey_order(keys: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort rows key by key, looking at a key only where all before it are equal.

    Returns the order and, for each key, the number of the run of rows that are
    equal up to it.
    """
    order = np.argsort(keys[0], kind="quicksort")
    runs = [np.r_[0, np.cumsum(np.diff(keys[0][order]) != 0)] if len(order) else order]
    for key in keys[1:]:
        run = runs[-1]
        tied = np.flatnonzero(np.bincount(run)[run] > 1) if len(run) else run
        order[tied] = order[tied][np.lexsort((key[order[tied]], run[tied]))]
        value = key[order]
        new = np.ones(len(order), np.int64)
        new[1:] = (run[1:] != run[:-1]) | (value[1:] != value[:-1])
        runs.append(np.cumsum(new) - 1)
    return order, runs


def _compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one bucket and compare neighbours.

    Suffixes whose whole cover repeats are settled.  Of those that share only
    part with a neighbour, or may with one in the next bucket, the windows are
    still to be compared (``open``), as are those of one settled suffix of each
    kind beside them.
    """
    found = list(batches)
    if not sum(map(len, found)):
        return
    table = pa.Table.from_batches(found)
    column = {name: table[name].to_numpy() for name in table.column_names}
    order, runs = multikey_order([column["lead"], column["shared"], column["covered"]])
    shared, covered = runs[1], runs[2]
    settled = np.bincount(covered)[covered] > 1
    at_end = (shared == 0) | (shared == shared[-1])
    near = (np.bincount(shared)[shared] > 1) | at_end
    unsettled = np.bincount(shared, ~settled | at_end)[shared] > 0
    first_of_kind = np.r_[True, covered[1:] != covered[:-1]]
    is_open = near & unsettled & (~settled | first_of_kind)
    for mask, flag in ((settled, False), (is_open, True)):
        rows = order[mask]
        columns = [pa.array(column[name][rows]) for name in ("doc", "at", "first", "last")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(rows), flag))], ["doc", "at", "first", "last", "open"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of every window of the open suffixes of each text."""
    for batch in batches:
        ids = batch["doc"].to_numpy(zero_copy_only=False)
        for row, data, offsets in blocks(batch["text"], BLOCK):
            spans = batch["spans"].slice(row, len(offsets) - 1)
            doc = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
            first, last = (spans.flatten().field(name).to_numpy() for name in ("first", "last"))
            count = last - first + 1
            start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            doc = np.repeat(doc, count)
            window = _Hashes(data).of(start + offsets[doc], start + offsets[doc] + LENGTH)
            columns = [pa.array(window), pa.array(ids[row + doc]), pa.array(start)]
            yield pa.RecordBatch.from_arrays(columns, ["window", "doc", "first"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of each text."""
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if spans.is_valid:
                np.add.at(edges, spans.values.field("first").to_numpy(), 1)
                np.add.at(edges, spans.values.field("last").to_numpy() + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            removed.append(int(gone.sum()))
            runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            kept.append(data[~gone].tobytes())
        columns = [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, kept (the bytes that remain), n_removed and n_spans for every document.

    Texts are UTF-8 bytes, null ones empty; a string may repeat within one
    document or overlap itself.  Strings are judged on the input, not on what
    is left.  Bytes may be cut within a character, so ``kept`` is binary.  Rows
    that repeat a document are documents too: all that is long enough goes.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "repeated-spans")
    # rows that repeat a document share its number: each is compared, and each loses the same spans
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    keys = ["lead", "shared", "covered", "doc", "at"]
    suffixes = texts.select("doc", "text").mapInArrow(
        _sample_suffixes, "lead long, shared long, covered long, doc long, at long, first long, last long"
    )
    suffixes.repartitionByRange(*keys).mapInArrow(
        _compare_suffixes, "doc long, at long, first long, last long, open boolean"
    ).write.parquet(f"{folder}/suffixes")
    compared = spark.read.parquet(f"{folder}/suffixes")

    opened = compared.where("open").groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    windows = texts.join(opened, "doc").select("doc_id", "doc", "text", "spans")
    windows = windows.mapInArrow(_windows, "window long, doc long, first long")
    twice = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = windows.join(twice, "window", "left_semi").select("doc", "first", F.col("first").alias("last"))

    spans = compared.where("NOT open").select("doc", "first", "last").unionByName(repeated)
    by_doc = spans.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return texts.join(by_doc, "doc", "left").select("doc_id", "doc", "text", "spans").mapInArrow(
        _remove, "doc_id long, kept binary, n_removed long, n_spans long"
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document, as a digest."""
    found = remove_repeats(read_table(spark, root, "documents"))
    size = F.octet_length("kept").cast("long") + F.col("n_removed")
    return found.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
