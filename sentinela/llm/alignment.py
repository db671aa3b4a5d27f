"""Align the tokens of two tokenizers on the same text.

Tokens of both sides end at byte offsets of the text.  The offsets where both
have an end, found by intersecting the keys of two end-to-index dictionaries,
cut the two id lists into groups that cover the same bytes.  A link joins the two
tokens that end together; how often the corpus links two ids tells how well they
correspond.

Neither tokenizer ever joins a visible character to a single space after it, so a
text is aligned word by word, and each repeated word only once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.sources.tables import read_table, scratch_path

ID_BITS = 32  # a link is the first id, shifted by this, plus the second
KEPT_PIECES = 250_000
KEPT_LETTERS = 40
ROWS = 256
FREQUENT = 1 << 18

_CUT = re.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte.

    Visible Latin-1 characters stand for themselves, all others follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns a byte-level BPE (first) with a sentencepiece model (second).

    The second model adds a space before a text, so the first one gets a space too.
    """

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True  # a control string inside a text is ordinary text
        self.second = SentencePieceProcessor(model_file=second)
        letters = byte_letters()
        self.first_bytes = {i: bytes(letters.get(c, 0) for c in t) for t, i in self.first.get_vocab(with_added_tokens=False).items()}
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.numbers = [str(i) for i in range(max(*self.first_bytes, len(self.second_bytes)) + 1)]
        self.known: dict[str, tuple[int, int, bytes, bytes] | None] = {}
        self.older = self.known

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def _learn(self, pieces: list[str]) -> None:
        for at in range(0, len(pieces), 4096):
            some = pieces[at : at + 4096]
            first = self.first.encode_batch_fast([" " + p for p in some], add_special_tokens=False)
            second = self.second.encode(some, num_threads=1)
            for piece, a, b in zip(some, first, second, strict=True):
                self.known[piece] = self.aligned(" " + piece, a.ids, b)

    def aligned(self, text: str, a: list[int], b: list[int]) -> tuple[int, int, bytes, bytes] | None:
        """Numbers of tokens, groups as text and links as 64-bit values; None if either side's bytes are not the text's."""
        a_bytes, b_bytes = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == text.encode():
            return None
        a_ends = dict(zip(accumulate(map(len, a_bytes)), count(1)))
        b_ends = dict(zip(accumulate(map(len, b_bytes)), count(1)))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            next_i, next_j = a_ends[end], b_ends[end]
            groups.append(",".join([self.numbers[x] for x in a[i:next_i]]) + "|" + ",".join([self.numbers[x] for x in b[j:next_j]]))
            links.append((a[next_i - 1] << ID_BITS) + b[next_j - 1])  # a token has a byte at least, so only the last two end here
            i, j = next_i, next_j
        return len(a), len(b), ";".join(groups).encode(), array("q", links).tobytes()

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, bytes, bytes]]:
        """The same for whole texts; zeros and no bytes for a text that is null, empty or not kept by a tokenizer."""
        split = [_CUT.split(text) if text else [] for text in texts]
        if len(self.known) > KEPT_PIECES:  # words that are used again move on from the older ones
            self.known, self.older = {}, self.known
        new = set().union(*split).difference(self.known)
        again = new & self.older.keys()
        self.known.update((p, self.older[p]) for p in again)
        new = list(new - again)
        self._learn(new)
        for pieces in split:
            found = [self.known[p] for p in pieces]
            if not found or None in found:
                yield 0, 0, b"", b""
            else:
                a, b, groups, links = zip(*found, strict=True)
                yield sum(a), sum(b), b";".join(groups), b"".join(links)
        for piece in new:
            if len(piece) > KEPT_LETTERS:
                del self.known[piece]


_aligners: dict[tuple[str, str], Aligner] = {}


def _align(first: str, second: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if (first, second) not in _aligners:
        _aligners[first, second] = Aligner(first, second)
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            rows = batch.slice(at, ROWS)
            n_a, n_b, groups, links = zip(*_aligners[first, second].align(rows["text"].to_pylist()), strict=True)
            ends = pa.array(np.cumsum([0, *(len(x) // 8 for x in links)]).astype(np.int32))
            listed = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(links), np.int64)))
            columns = [rows["doc_id"], pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.binary()).cast(pa.string()), listed]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "groups", "links"])


def aligned(docs: DataFrame, first: str, second: str) -> DataFrame:
    """doc_id, n_a, n_b, ``groups`` and ``links`` of every document.

    ``first`` is a byte-level tokenizer file, ``second`` a sentencepiece model.
    Groups are written ``a1,a2|b1;a3|b2,b3``.  Texts that are null or empty, or
    that a tokenizer alters, have no tokens.
    """
    schema = "doc_id long, n_a long, n_b long, groups string, links array<long>"
    return docs.select("doc_id", "text").mapInArrow(partial(_align, first, second), schema)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a batch with their number."""
    for batch in batches:
        pairs, n = np.unique(batch["links"].flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], ["pair", "n"])


def link_counts(alignments: DataFrame) -> DataFrame:
    """(pair, n, best): how often each two ids are linked, and whether no other first id is linked more often with the second."""
    counts = alignments.select("links").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    second = F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    folder = scratch_path(alignments.sparkSession, "link-counts")
    counts.withColumn("second", second).write.parquet(folder)
    counts = alignments.sparkSession.read.parquet(folder)
    most = counts.groupBy("second").agg(F.max("n").alias("most"))
    return counts.join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _look_up(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a text's frequent links, and the list of its other ones."""
    pairs, n, best = shared.value
    for batch in batches:
        links = batch["links"].flatten().to_numpy()
        at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
        known = pairs[at] == links
        ends = np.r_[0, np.cumsum([len(x) for x in batch["links"]])].astype(np.int64)
        total = [np.r_[0, np.cumsum(value, dtype=np.int64)][ends] for value in (best[at] & known, n[at] * known, ~known)]
        rest = pa.ListArray.from_arrays(pa.array(total[2].astype(np.int32)), pa.array(links[~known]))
        columns = [batch["row"], pa.array(np.diff(total[0])), pa.array(np.diff(total[1])), rest]
        yield pa.RecordBatch.from_arrays(columns, ["row", "n_best", "count_sum", "rest"])


def link_sums(alignments: DataFrame, counts: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """(row, n_best, count_sum) for alignments with a unique ``row``.

    At most ``frequent`` of the most frequent pairs are broadcast; all others, none
    of which can be a large part of the links, are joined.
    """
    spark = alignments.sparkSession
    size = F.floor(F.log2("n"))
    left, least = frequent, 64
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["size"]
    known = counts.where(size >= least).orderBy("pair").toArrow()
    columns = [known[c].to_numpy() for c in ("pair", "n", "best")] if len(known) else [np.array([-1]), np.array([0]), np.array([False])]
    folder = scratch_path(spark, "link-sums")
    schema = "row long, n_best long, count_sum long, rest array<long>"
    found = alignments.select("row", "links").mapInArrow(partial(_look_up, spark.sparkContext.broadcast(columns)), schema)
    found.write.parquet(folder)
    found = spark.read.parquet(folder)
    rest = found.select("row", F.explode("rest").alias("pair")).join(counts, "pair").select("row", F.col("best").cast("long").alias("n_best"), F.col("n").alias("count_sum"))
    return found.drop("rest").unionByName(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_summary(docs: DataFrame, first: str, second: str, frequent: int = FREQUENT) -> DataFrame:
    """Per document: numbers of tokens, groups and links, a digest of the groups, and how usual its links are.

    ``n_best`` counts links whose pair is the most frequent one of its second
    id, ties included; ``count_sum`` adds up the corpus-wide counts of all links.
    Every row counts, also if its doc_id is null or repeated.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "alignments")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    rows = aligned(docs, first, second).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"
    )
    rows.write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)
    sums = link_sums(rows, link_counts(rows), frequent)
    n_links = F.size("links").cast("long")  # one link ends each group
    told = rows.select("row", "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "groups_sha256")
    return told.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of the 50k byte-level and the 32k sentencepiece vocabulary of TOKENIZER_DIR on all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return alignment_summary(read_table(spark, root, "documents"), *(os.path.join(folder, n) for n in names))
