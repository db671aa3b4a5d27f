"""Near-duplicate documents by MinHash with tensored banding.

Plain banding needs its own minhashes for every table.  Here two collections of
``HALVES`` short bands are computed once, and each pair of bands, one from each
collection, is the key of a table: 400 tables from 160 minhashes instead of 3200.

1. Documents with the same set of shingles form one class.
2. Bands that no other class has are dropped; the others are paired into keys.
3. Members of a bucket are compared with its best-connected member on their
   full sets, then, if still apart, with random members of small cells of the
   bucket.  No bucket ever emits all its pairs.
4. Members of buckets that still hold several components are joined on their
   rarest shingles.  Similar sets must share one of them, so no link is lost.
5. Links make components; the smallest doc_id of each stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.components import components
from sentinela.llm.words import blocks, mix, word_hashes
from sentinela.sources.tables import read_table, scratch_path

ROWS = 4
HALVES = 20
CELL = 4
SLOT_BITS = 20
SLICE = 4096

_PAIR = np.uint64(0xD6E8FEB86659FD93)
_SEEDS = np.random.default_rng(7).integers(1, 1 << 32, (2 * HALVES * ROWS, 1), np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed ``words``-word shingles of each text.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    for _, data, offsets in blocks(texts):
        hashes, at = word_hashes(data, offsets)
        joined = hashes.copy()
        for k in range(1, words):
            joined[: len(hashes) - k] = joined[: len(hashes) - k] * _PAIR + hashes[k:]
        joined = mix(joined)
        for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if end - start >= words:
                yield np.unique(joined[start : end - words + 1])
            elif end > start:
                whole = np.uint64(end - start)
                for h in hashes[start:end]:
                    whole = mix(np.array([whole * _PAIR + h]))[0]
                yield np.array([whole])
            else:
                yield np.zeros(0, np.uint64)


def _name(shingles: np.ndarray) -> int:
    """64 bits that name a set: a sum of its mixed members."""
    return int(mix(mix(shingles ^ _PAIR).sum(dtype=np.uint64, keepdims=True)).astype(np.int64)[0])


def _minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each seeded hash over a set, taken in slices."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_SEEDS), np.iinfo(np.uint32).max)
    for at in range(0, len(short), SLICE):
        np.minimum(least, (short[at : at + SLICE] * _SEEDS).min(1), out=least)
    return least


def _sketch(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = np.arange(2 * HALVES, dtype=np.uint64)
    for batch in batches:
        sizes, names, bands = [], [], []
        with np.errstate(over="ignore"):
            for shingles in shingle_sets(batch["text"], words):
                sizes.append(len(shingles))
                names.append(_name(shingles) if len(shingles) else None)
                if len(shingles):
                    least = _minhashes(shingles).reshape(2 * HALVES, ROWS).astype(np.uint64)
                    band = numbers + np.uint64(1)
                    for k in range(ROWS):
                        band = mix(band * _PAIR + least[:, k])
                    bands.append(band.astype(np.int64))
                else:
                    bands.append(np.zeros(0, np.int64))
        ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
        listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands) if bands else [], pa.int64()))
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), listed]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "bands"])


def _full_sets(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        with np.errstate(over="ignore"):
            found = [(_name(s), s.tobytes()) for s in shingle_sets(batch["text"], words) if len(s)]
        nodes, sets = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])


def _linked(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of which the full sets are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch["shingles"], batch["other"], strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= percent * (len(x) + len(y) - common))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of the task's sets fall in each of a fixed number of slots."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for x in batch["shingles"]:
            np.add.at(counts, _slots(np.frombuffer(x.as_buffer(), np.uint64)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _rarest(shared, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, one of which every similar set has too.

    ``rest`` counts the shingles from this one on.  All sets are put in one
    order; rare slots first keeps common shingles out, but any order is right.
    """
    counts = shared.value
    for batch in batches:
        for node, component, x in zip(batch["node"].to_pylist(), batch["component"].to_pylist(), batch["shingles"], strict=True):
            x = np.frombuffer(x.as_buffer(), np.uint64)
            size = len(x)
            # a similar set shares at least percent of this one
            first = x[np.lexsort((x, counts[_slots(x)]))][: size - -(-percent * size // 100) + 1]
            n = len(first)
            columns = [first.view(np.int64), np.full(n, node), np.full(n, component), np.full(n, size), size - np.arange(n)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "node", "component", "size", "rest"])


def _mixed(members: DataFrame, *more: Column) -> DataFrame:
    """Keys of buckets that hold more than one component."""
    ends = [F.min("component").alias("least"), F.max("component").alias("greatest")]
    return members.groupBy("key").agg(*ends, *more).where("least <> greatest").drop("least", "greatest")


def _as_links(found: DataFrame) -> DataFrame:
    return found.select(F.col("node").alias("a"), F.col("component").alias("b"))


class _Search:
    """Tables that the steps of one search share."""

    def __init__(self, docs: DataFrame, words: int, percent: int):
        self.docs, self.words, self.percent = docs.select("doc_id", "text"), words, percent
        self.spark = docs.sparkSession
        self.folder = scratch_path(self.spark, "near-dedup")

    def kept(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table to the shared folder and read it back."""
        table.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def bands(self, classes: DataFrame) -> DataFrame:
        """(band, node, place, n): the bands that classes share, and how many have each."""
        bands = classes.select("node", F.posexplode("bands").alias("place", "band"))
        return bands.join(bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "band")

    def buckets(self, bands: DataFrame) -> DataFrame:
        """(key, node, own, x): the table keys of each class, how many shared bands it has, and the key's first band."""
        by_class = bands.groupBy("node").agg(
            F.collect_list(F.when(F.col("place") < HALVES, F.col("band"))).alias("first"),
            F.collect_list(F.when(F.col("place") >= HALVES, F.col("band"))).alias("second"),
        )
        pairs = by_class.withColumn("own", F.size("first") + F.size("second")).select("node", "own", "second", F.explode("first").alias("x"))
        return pairs.select("node", "own", "x", F.explode("second").alias("y")).select(F.xxhash64("x", "y").alias("key"), "node", "own", "x")

    def sets(self, name: str, nodes: DataFrame) -> DataFrame:
        """(node, shingles): the full sets of the given nodes."""
        wanted = self.classes.join(nodes, "node", "left_semi").select(F.col("first_id").alias("id")).distinct()
        texts = self.docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
        sets = texts.mapInArrow(partial(_full_sets, self.words), "node long, shingles binary")
        return self.kept(f"{name}-sets", sets.join(nodes, "node", "left_semi").dropDuplicates(["node"]))

    def links(self, name: str, pairs: DataFrame) -> DataFrame:
        """Of the pairs (a, b), those that are similar on their full sets."""
        pairs = self.kept(f"{name}-pairs", pairs.distinct())
        sets = self.sets(name, pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
        both = pairs.join(sets.withColumnRenamed("node", "a"), "a").join(
            sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b"
        )
        return self.kept(f"{name}-links", both.select("a", "b", "shingles", "other").mapInArrow(partial(_linked, self.percent), "a long, b long"))

    def sharing_rare(self, members: DataFrame) -> DataFrame:
        """Pairs (a, b) of members (node, component) in different components that may be similar.

        Every similar pair is among them.  ``a`` is the smaller set, of which
        fewer shingles need a look.
        """
        sets = self.sets("rare", members.select("node")).join(members, "node")
        slots = sets.select("shingles").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        counts[slots["slot"].to_numpy()] = slots["n"].to_numpy()
        shared = self.spark.sparkContext.broadcast(counts)
        schema = "shingle long, node long, component long, size long, rest long"
        rare = sets.select("node", "component", "shingles").mapInArrow(partial(_rarest, shared, self.percent), schema)
        rare = self.kept("rare", rare)

        # a shingle's largest component is never paired with itself
        held = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
        main = held.groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("kinds"))
        rare = rare.join(main.where("kinds > 1").drop("kinds"), "shingle").withColumn("outside", F.col("component") != F.col("main"))
        part, whole = self.percent, 100 + self.percent
        small = rare.where(F.col("rest") * whole >= 2 * part * F.col("size"))
        meets = F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
        small = small.select("shingle", F.explode(meets).alias("outside"), *(F.col(c).alias(f"a_{c}") for c in ("node", "component", "size", "rest")))
        enough = F.least("rest", "a_rest") * whole >= part * (F.col("size") + F.col("a_size"))
        ordered = F.struct("a_size", "a_node") < F.struct(F.col("size").alias("a_size"), F.col("node").alias("a_node"))
        both = small.join(rare, ["shingle", "outside"]).where(enough & ordered & (F.col("component") != F.col("a_component")))
        return both.select(F.col("a_node").alias("a"), F.col("node").alias("b"))

    def run(self) -> DataFrame:
        """Documents with n_shingles, node and component_id (both null without words)."""
        sketches = self.kept("sketches", self.docs.mapInArrow(partial(_sketch, self.words), "doc_id long, n_shingles long, node long, bands array<long>"))
        first = F.min(F.struct("doc_id", "bands")).alias("m")
        classes = sketches.where("node IS NOT NULL").groupBy("node").agg(first, F.min("doc_id").alias("least_id"))
        self.classes = self.kept("classes", classes.select("node", F.col("m.doc_id").alias("first_id"), "least_id", "m.bands"))
        bands = self.kept("bands", self.bands(self.classes))
        buckets = self.kept("buckets", self.buckets(bands))

        centre = F.min(F.struct((-F.col("own")).alias("own"), "node"))["node"]
        centres = buckets.groupBy("key").agg(centre.alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
        centres = self.kept("centres", centres)
        pairs = buckets.join(centres, "key").select(F.col("node").alias("a"), "b").where("a <> b")
        links = self.links("centre", pairs)
        found = self.kept("found", components(links, f"{self.folder}/first"))

        # who is still apart from others in a bucket meets a random one of a few of them; the
        # members are told by the bucket's first band, as a class has far fewer bands than keys
        joined = buckets.join(centres.where("n > 2").select("key"), "key").join(found, "node", "left")
        joined = joined.select("key", "x", F.coalesce("component", "node").alias("component"))
        apart = self.kept("apart", _mixed(joined, F.first("x").alias("x")).select(F.col("x").alias("band")).distinct())
        joined = bands.where(F.col("place") < HALVES).join(apart, "band", "left_semi").join(found, "node", "left")
        joined = self.kept("joined", joined.select(F.col("band").alias("key"), "n", "node", F.coalesce("component", "node").alias("component")))
        draw = F.xxhash64("node", "key")
        cells = joined.select("key", F.pmod(draw, F.ceil(F.col("n") / CELL)).alias("cell"), draw.alias("draw"), "node", "component")
        leaders = cells.groupBy("key", "cell").agg(F.min(F.struct("draw", "node", "component")).alias("m"))
        apart = cells.join(leaders, ["key", "cell"]).where("component <> m.component")
        more = self.links("cell", apart.select(F.greatest("node", "m.node").alias("a"), F.least("node", "m.node").alias("b")))
        found = self.kept("found-again", components(_as_links(found).unionByName(more), f"{self.folder}/second"))

        # who is apart even then is searched for by rare shingles
        members = joined.select("key", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        members = self.kept("members", members.join(_mixed(members), "key", "left_semi").select("node", "component").distinct())
        last = self.links("rare-pairs", self.sharing_rare(members))
        final = components(_as_links(found).unionByName(last), f"{self.folder}/third")
        grouped = self.classes.select("node", "least_id").join(final, "node", "left")
        grouped = self.kept("grouped", grouped.withColumn("group", F.coalesce("component", "node")))
        # written before they are joined, so that the joins can split a group that holds much of the corpus
        least = self.kept("least", grouped.groupBy("group").agg(F.min("least_id").alias("component_id")))
        named = self.kept("named", grouped.join(least, "group").select("node", "component_id"))
        return sketches.drop("bands").join(named, "node", "left")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Two documents are linked if their sets of ``words``-word shingles (A-Z
    lower-cased) have a Jaccard similarity of ``percent`` or more.
    component_id is the smallest doc_id that links lead to; kept marks that
    document.  Texts without words are linked with nothing.  Rows that share a
    doc_id are documents of their own with one id.  Only doc_id and text of
    docs are read.
    """
    found = _Search(docs, words, percent).run()
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    named = found.withColumn("component_id", component)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return named.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Documents without near duplicates: of each group the one with the smallest doc_id, with all its columns.

    Of rows that repeat both doc_id and text one stays.  Rows without a doc_id
    all stay, as nothing tells them apart.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "one-of-each")
    near_duplicates(docs, words, percent).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("kept").alias("kept")
    ).where("n > 1 OR NOT kept").write.parquet(folder)
    found = spark.read.parquet(folder)
    gone, again = found.where("NOT kept"), found.where("kept")
    left = docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")
    once = left.join(again, left["doc_id"] == again["doc_id"], "left_anti")
    repeated = left.join(again, left["doc_id"] == again["doc_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), words=2)
