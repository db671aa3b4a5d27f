"""Token ids as binary files: one id array, Elias-Fano document boundaries.

A file holds the ids of its documents end to end (two bytes each if the
vocabulary allows, else four), then two Elias-Fano sequences: where each
document starts, and the ascending document ids.  A reader finds document i
with two select operations and no table of 64-bit offsets.

    magic | ids | starts | doc ids | footer | magic

Documents are range-partitioned by doc_id; each task writes one file and
returns its name, so only files of finished tasks count.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.llm import elias_fano
from sentinela.llm.store import new_file, open_store
from sentinela.sources.tables import read_table, scratch_path

MAGIC = b"IDSEQ01\n"
# width of an id, documents without an id, bytes of ids, starts and doc ids
_FOOTER = struct.Struct("<qqqqq")
READ_IDS = 1 << 21
KEPT_PIECES = 1_000_000
KEPT_LETTERS = 40


class PieceEncoder:
    """Encode texts with a byte-level tokenizer, each repeated piece only once.

    A byte-level tokenizer never joins a visible character to the single space
    after it when another visible character follows, so a text's ids are those
    of the pieces between such places.  Pieces come from the tokenizer itself
    and are kept, up to a bounded number, for the texts that follow.
    """

    cut = re.compile(r"(?<=\S) (?=\S)")
    rare_space = re.compile(r"[^\S \n]")

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # texts are cut at these before they are encoded
        self.added = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.control = re.compile("(" + "|".join(map(re.escape, self.added)) + ")" if self.added else r"(?!)")
        self.code = "H" if max(self.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        self.end = array(self.code, [end_id]).tobytes()
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # a byte-level vocabulary writes each byte as one character
            self.id_bytes[i] = len(token)
        self.known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        """Pieces without the space before them; the first one, which has none, gets one to tell it apart."""
        edged = f" {text} "  # plain if every space stands between two visible characters
        plain = not ("  " in edged or " \n" in edged or "\n " in edged or self.rare_space.search(text))
        pieces = text.split(" ") if plain else self.cut.split(text)
        pieces[0] = " " + pieces[0]
        return pieces

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: those that follow a space in one go, cut apart by the bytes each id stands for."""
        for piece in [p for p in pieces if p[0] == " "]:
            self.known[piece] = array(self.code, self._ids(piece[1:])).tobytes()
        pieces = [p for p in pieces if p[0] != " "]
        ids = np.array(self._ids("".join([" " + p for p in pieces])), self.dtype)
        ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        cuts = (np.searchsorted(np.cumsum(self.id_bytes[ids]), ends) + 1) * self.dtype.itemsize
        data, start = ids.tobytes(), 0
        for piece, end in zip(pieces, cuts.tolist(), strict=True):
            self.known[piece] = data[start:end]
            start = end

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _around_controls(self, text: str) -> bytes:
        """Ids of a text that holds control strings, each of which has an id of its own."""
        parts = [
            array(self.code, [self.added[part]]).tobytes() if i % 2 else self.encode([part])[0][: -len(self.end)]
            for i, part in enumerate(self.control.split(text))
        ]
        return b"".join(parts) + self.end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as bytes of ``dtype``, the end id last."""
        if any(map(self.control.search, texts)):
            return [self._around_controls(t) if self.control.search(t) else self.encode([t])[0] for t in texts]
        split = [self._pieces(text) for text in texts]
        if len(self.known) > KEPT_PIECES:
            self.known = {}
        new = list(set().union(*split).difference(self.known))
        self._learn(new)
        encoded = [b"".join(map(self.known.__getitem__, pieces)) + self.end for pieces in split]
        for piece in new:
            if len(piece) > KEPT_LETTERS:
                del self.known[piece]
        return encoded


_encoders: dict[tuple[str, int], PieceEncoder] = {}


def _write_file(
    tokenizer_path: str, end_id: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = _encoders.setdefault((tokenizer_path, end_id), PieceEncoder(tokenizer_path, end_id))
    lengths, docs, part = [], [], None
    with new_file(folder, ".ids") as (out, uri):
        out.write(MAGIC)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                part = rows["part"][0].as_py()
                for ids in encoder.encode([t or "" for t in rows["text"].to_pylist()]):
                    out.write(ids)
                    lengths.append(len(ids) // encoder.dtype.itemsize)
                docs.append(rows["doc_id"])
        starts = np.r_[0, np.cumsum(np.array(lengths, np.int64))]
        doc_ids = pa.chunked_array(docs, pa.int64()).combine_chunks() if docs else pa.array([], pa.int64())
        known = doc_ids.drop_null().to_numpy()
        sections = [elias_fano.encode(starts), elias_fano.encode(known)]
        out.write(b"".join(sections))
        ids_bytes = int(starts[-1]) * encoder.dtype.itemsize
        out.write(_FOOTER.pack(encoder.dtype.itemsize, doc_ids.null_count, ids_bytes, *map(len, sections)))
        out.write(MAGIC)
    if lengths:
        row = [pa.array([part], pa.int32()), pa.array([uri]), pa.array([len(lengths)]), pa.array([int(starts[-1])])]
        yield pa.RecordBatch.from_arrays(row, ["part", "path", "n_docs", "n_ids"])


class TokenFile:
    """One file: ``doc(i)`` for a document's ids, ``runs()`` to go through all in bounded pieces."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        tail = self.file.read_at(_FOOTER.size + len(MAGIC), size - _FOOTER.size - len(MAGIC))
        if tail[-len(MAGIC) :] != MAGIC or self.file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{uri} is not a complete token file")
        width, self.unnamed, self.ids_bytes, starts, docs = _FOOTER.unpack_from(tail)
        self.dtype = np.dtype(f"<u{width}")
        at = len(MAGIC) + self.ids_bytes
        self.starts = elias_fano.Sequence(self.file.read_at(starts, at))
        self.doc_ids = elias_fano.Sequence(self.file.read_at(docs, at + starts))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids number ``first`` to ``last - 1`` of the file."""
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((last - first) * width, len(MAGIC) + first * width), self.dtype)

    def doc(self, i: int) -> np.ndarray:
        """All ids of document number ``i``."""
        return self.ids(self.starts.select(i), self.starts.select(i + 1))

    def runs(self, docs: int = 2048) -> Iterator[tuple[int, np.ndarray]]:
        """(first document, starts of it and the next ones up to one end) in file order."""
        for first in range(0, len(self), docs):
            yield first, self.starts.slice(first, min(first + docs, len(self)) + 1)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist(), strict=True):
            file = TokenFile(uri)
            for first, starts in file.runs():
                sums = []
                for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                    crc = 0
                    for at in range(start, end, READ_IDS):
                        crc = zlib.crc32(file.ids(at, min(end, at + READ_IDS)).astype("<u4"), crc)
                    sums.append(crc)
                named = file.doc_ids.slice(max(0, first - file.unnamed), max(0, first + len(sums) - file.unnamed))
                doc_ids = pa.array([None] * (len(sums) - len(named)) + named.tolist(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts[:-1] + base), pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write the ids of all documents in ascending doc_id order; returns the list of files.

    A null text is empty and has only its end id.  Documents without an id come
    first; repeated ids follow each other, ordered by a hash of their text.  An
    empty table gives no file.  The list has part, path, n_docs, n_ids and
    ``base``, the ids in all files before.
    """
    spark = docs.sparkSession
    order = ["doc_id", "text_hash"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("text_hash")
    files = rows.withColumn("part", F.spark_partition_id()).mapInArrow(
        partial(_write_file, tokenizer_path, end_id, folder), "part int, path string, n_docs long, n_ids long"
    )
    files.write.parquet(f"{folder}/files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").withColumn("base", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document, from the files: doc_id, start over all files, n_tokens and a checksum of its ids."""
    return (
        files.select("path", "base", "part")
        .repartition(max(1, files.count()), "part")
        .select("path", "base")
        .mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def tokenized(docs: DataFrame) -> DataFrame:
    """Write documents with the 50k byte-level vocabulary of TOKENIZER_DIR and read the files back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(docs, path, scratch_path(docs.sparkSession, "token-files")))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's ids in the written files."""
    return tokenized(read_table(spark, root, "documents"))
