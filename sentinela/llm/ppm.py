"""Language-model scores by prediction with partial matching.

A trie of byte contexts, up to four bytes long, is counted over all training
texts.  A byte is predicted from the longest context known; if that context has
never seen the byte, the model pays for an escape and asks the next shorter
one, in which all bytes of the longer one are excluded.  A text's score is the
log10 probability of its bytes and of its end.

No context is left out.  Byte strings with 1/2^22 of the training bytes or more,
at most 2^22 whatever the size of the corpus, are looked up in memory.  Each
other string of the texts is predicted once, beside all counted strings with the
same two bytes before the last, and joined to the texts.  A word model over all
training words gives a plain score to compare with: words with 1/2^20 of all
tokens or more are looked up in memory, the rest by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.words import blocks, mix, word_hashes
from sentinela.sources.tables import read_table, scratch_path

ORDER = 4
SHARE = 1 << 20
GRAM_SHARE = 1 << 22
PIECE = 1 << 19
END = 1  # hash of the token that ends a text
SLOTS = 21


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the four before it as one number, a zero byte ending each text, and each text's first.

    Before a text come zero bytes.
    """
    rows = np.arange(len(offsets) - 1)
    row = np.repeat(rows, np.diff(offsets))
    padded = np.zeros(len(data) + (ORDER + 1) * len(rows), np.uint64)
    padded[np.arange(len(data)) + (ORDER + 1) * row + ORDER] = data
    grams = padded.copy()
    for k in range(1, ORDER + 1):
        grams[k:] |= padded[:-k] << np.uint64(8 * k)
    real = np.ones(len(padded), bool)
    for k in range(ORDER):
        real[offsets[:-1] + (ORDER + 1) * rows + k] = False
    return grams[real].view(np.int64), offsets[:-1] + rows


def _sum_by_key(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of byte strings in the task's texts."""
    parts: dict[bool, list] = {True: [], False: []}
    for batch in batches:
        for _, data, offsets in blocks(batch["text"]):
            words, _ = word_hashes(data, offsets)
            parts[True].append(np.unique(np.r_[words.view(np.int64), np.full(len(offsets) - 1, END)], return_counts=True))
            parts[False].append(np.unique(_grams(data, offsets)[0], return_counts=True))
        for kind, own in parts.items():
            if len(own) > 8:
                parts[kind] = [_sum_by_key(own)]
    for kind, own in parts.items():
        if own:
            keys, counts = _sum_by_key(own)
            for at in range(0, len(keys), 1 << 17):
                piece = slice(at, at + (1 << 17))
                flags = pa.array(np.full(len(keys[piece]), kind))
                yield pa.RecordBatch.from_arrays([flags, pa.array(keys[piece]), pa.array(counts[piece])], ["is_word", "key", "n"])


class _Remembering:
    """Looks up what ``predict`` gives for byte strings."""

    seen: tuple[np.ndarray, np.ndarray] | None = None

    def lookup(self, grams: np.ndarray) -> np.ndarray:
        """``predict``, remembering results in a table of bounded size."""
        if self.seen is None:
            self.seen = np.full(1 << SLOTS, -1, np.int64), np.zeros(1 << SLOTS)
        keys, values = self.seen
        slot = (mix(grams.view(np.uint64)) >> np.uint64(64 - SLOTS)).astype(np.int64)
        result = values[slot]
        missing = np.flatnonzero(keys[slot] != grams)
        if len(missing):
            new, back = np.unique(grams[missing], return_inverse=True)
            found = self.predict(new)
            result[missing] = found[back]
            at = (mix(new.view(np.uint64)) >> np.uint64(64 - SLOTS)).astype(np.int64)
            # of strings that share a slot the last one stays, in both tables
            at, last = np.unique(at[::-1], return_index=True)
            keys[at], values[at] = new[::-1][last], found[::-1][last]
        return result


class Frequent(_Remembering):
    """Byte strings with their known log10 probabilities; the others have none (NaN)."""

    def __init__(self, keys: np.ndarray, logs: np.ndarray):
        self.keys, self.logs = keys, logs

    def predict(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(grams), np.nan)
        at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
        return np.where(self.keys[at] == grams, self.logs[at], np.nan)


class Trie(_Remembering):
    """Byte contexts with what they predict, as sorted arrays for each order."""

    def __init__(self, nodes: list[tuple[np.ndarray, np.ndarray]]):
        self.nodes, self.contexts = [], []
        for order, (keys, counts) in enumerate(nodes):
            at = np.argsort(keys)
            keys, counts = keys[at].astype(np.int64), counts[at].astype(np.float64)
            self.nodes.append((keys, counts))
            first = np.flatnonzero(np.r_[True, np.diff(keys >> 8) != 0]) if len(keys) else np.zeros(0, np.int64)
            total = np.add.reduceat(counts, first) if len(keys) else counts
            kinds = np.diff(np.r_[first, len(keys)]).astype(np.float64)
            left, left_kinds = np.zeros(len(first)), np.zeros(len(first))
            if order and len(keys):
                # what the next shorter context has left once the bytes seen here are excluded
                shorter = keys & ((1 << 8 * order) - 1)
                excluded = self.nodes[order - 1][1][np.searchsorted(self.nodes[order - 1][0], shorter)]
                below, place = self.contexts[order - 1], None
                place = np.searchsorted(below[0], shorter[first] >> 8)
                left = below[1][place] - np.add.reduceat(excluded, first)
                left_kinds = below[2][place] - kinds
            self.contexts.append((keys[first] >> 8, total, kinds, left, left_kinds))

    def predict(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each string after the others."""
        result = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        total = np.full(len(grams), -1.0)  # set once a longer context was escaped from
        kinds = np.zeros(len(grams))
        for order in range(len(self.nodes) - 1, -1, -1):
            keys, counts = self.nodes[order]
            contexts, full, all_kinds, left, left_kinds = self.contexts[order]
            if not len(keys) or not len(open_):
                continue
            gram = grams[open_] & ((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(contexts, gram >> 8), len(contexts) - 1)
            known = contexts[at] == gram >> 8
            fresh = known & (total[open_] < 0)
            total[open_[fresh]], kinds[open_[fresh]] = full[at[fresh]], all_kinds[at[fresh]]
            node = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
            hit = keys[node] == gram
            every = total[open_] + kinds[open_]
            result[open_[hit]] += np.log10(counts[node[hit]] / every[hit])
            escape = known & ~hit
            some = escape & (every > 0)
            result[open_[some]] += np.log10(kinds[open_[some]] / every[some])
            total[open_[escape]], kinds[open_[escape]] = left[at[escape]], left_kinds[at[escape]]
            open_ = open_[~hit]
        never = 256 - (len(self.nodes[0][0]) if self.nodes else 0)
        result[open_] -= np.log10(max(never, 1))
        return result

def _nodes(keys: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the last ``order + 1`` bytes of counted strings."""
    return _sum_by_key([(keys & ((1 << 8 * (order + 1)) - 1), counts)]) if len(keys) else (keys, counts)


def _predict_rare(short, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """log10 probabilities of the strings without a count, from the counted ones beside them.

    Rows come in order of the two bytes before the last one.  All that orders 2
    and up need has these bytes in common; the nodes of orders 0 and 1 are shared.
    """

    def answer(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        known, asked = counts > 0, np.unique(keys[counts == 0])
        trie = Trie([*short.value, *(_nodes(keys[known], counts[known], k) for k in range(2, ORDER + 1))])
        return pa.RecordBatch.from_arrays([pa.array(asked), pa.array(trie.predict(asked))], ["key", "log"])

    parts, size = [], 0
    for batch in batches:
        parts.append((batch["key"].to_numpy(), batch["n"].to_numpy()))
        size += batch.num_rows
        if size >= PIECE:
            keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
            pair = keys >> 8 & 0xFFFF
            # strings with the last pair may go on in the next batch
            whole = int(np.argmax(pair == pair[-1]))
            if whole:
                yield answer(keys[:whole], counts[:whole])
            parts, size = [(keys[whole:], counts[whole:])], 0
    if parts:
        yield answer(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def _score(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the parts of frequent byte strings and words in its scores, and the other strings and words."""
    strings, (frequent, counts) = shared.value
    logs = np.log10(counts + 1.0)
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for first, data, offsets in blocks(batch["text"]):
            grams, begin = _grams(data, offsets)
            parts = strings.lookup(grams)
            open_ = np.isnan(parts)
            score = np.add.reduceat(np.where(open_, 0.0, parts), begin)
            ends = np.r_[0, np.cumsum(np.add.reduceat(open_.astype(np.int64), begin))].astype(np.int32)
            rare_grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[open_]))
            words, at = word_hashes(data, offsets)
            n = len(offsets) - 1
            # one end for each text follows its words
            words = np.insert(words.view(np.int64), at[1:], END)
            doc = np.repeat(np.arange(n), np.diff(at) + 1)
            place = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
            known = frequent[place] == words if len(frequent) else np.zeros(len(words), bool)
            base = np.bincount(doc[known], logs[place[known]], n) if known.any() else np.zeros(n)
            rare = pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(np.bincount(doc[~known], minlength=n))].astype(np.int32)), pa.array(words[~known])
            )
            columns = [
                pa.array(np.arange(row, row + n)),
                batch["doc_id"].slice(first, n),
                pa.array(np.diff(at) + 1),
                pa.array(np.bincount(doc[known], minlength=n)),
                pa.array(base),
                pa.array(score),
                rare,
                rare_grams,
            ]
            row += n
            names = ["row", "doc_id", "n_tokens", "n_frequent", "frequent_logs", "score", "rare", "rare_grams"]
            yield pa.RecordBatch.from_arrays(columns, names)


def _pairs(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Columns key and n of a table of bounded size."""
    table = rows.select("key", "n").toArrow()
    return table["key"].to_numpy(), table["n"].to_numpy()


def _frequent_strings(grams: DataFrame, size: int) -> Frequent:
    """The frequent byte strings, each predicted by its whole context."""
    keys, counts = _pairs(grams.where(F.col("n") * GRAM_SHARE >= size).orderBy("key"))
    # a context is at least as frequent as the strings that begin with it
    contexts = grams.groupBy(F.shiftright("key", 8).alias("key")).agg((F.sum("n") + F.count("n")).alias("n"), F.sum("n").alias("total"))
    places, every = _pairs(contexts.where(F.col("total") * GRAM_SHARE >= size).orderBy("key"))
    return Frequent(keys, np.log10(counts / every[np.searchsorted(places, keys >> 8)]) if len(keys) else np.zeros(0))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of docs with models learned from every text of ``training``.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.  A
    null text is empty: only its end counts.  Without training texts every byte
    has probability 1/256 and every token 1.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "ppm")
    counts = training.select("text").mapInArrow(_count, "is_word boolean, key long, n long")
    counts.groupBy("is_word", "key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    totals = {r["is_word"]: r for r in counts.groupBy("is_word").agg(F.sum("n").alias("n"), F.count("key").alias("kinds")).collect()}
    tokens, kinds = (totals[True]["n"], totals[True]["kinds"]) if totals else (0, 0)
    size = totals[False]["n"] if totals else 0

    words = counts.where("is_word").select("key", "n")
    grams = counts.where("NOT is_word")
    frequent = _pairs(words.where(F.col("n") * SHARE >= tokens).orderBy("key"))
    shared = spark.sparkContext.broadcast((_frequent_strings(grams, size), frequent))

    schema = "row long, doc_id long, n_tokens long, n_frequent long, frequent_logs double, score double, rare array<long>, rare_grams array<long>"
    docs.select("doc_id", "text").mapInArrow(partial(_score, shared), schema).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words.where(F.col("n") * SHARE < tokens), "key")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))

    # at most 256 and 65536 nodes
    ends = [grams.groupBy(F.col("key").bitwiseAND(mask).alias("key")).agg(F.sum("n").alias("n")) for mask in (0xFF, 0xFFFF)]
    short = spark.sparkContext.broadcast([_pairs(own) for own in ends])
    asked = scored.select("row", F.explode("rare_grams").alias("key"))
    pair = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    beside = grams.select("key", "n").unionByName(asked.select("key").distinct().withColumn("n", F.lit(0).cast("long")))
    beside = beside.repartition(pair).sortWithinPartitions(pair)
    beside.mapInArrow(partial(_predict_rare, short), "key long, log double").write.parquet(f"{folder}/predicted")
    predicted = asked.join(spark.read.parquet(f"{folder}/predicted"), "key").groupBy("row").agg(F.sum("log").alias("rare_score"))
    every = float(np.log10(tokens + kinds + 1))
    logs = F.col("frequent_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").join(predicted, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * every).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """True for documents that training never sees, by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents")
    scored = score_texts(docs, docs.where(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *(c for c in scored.columns if c != "doc_id"))
