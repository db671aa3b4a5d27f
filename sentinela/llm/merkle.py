"""Merkle manifest of a table: one root digest, and a proof for every row.

Rows are the leaves of one tree per group (say, a source), and the groups'
roots are the leaves of a last tree.  A node is the SHA-256 of up to ``FANOUT``
neighbouring nodes, written as hex text one after the other.

Proofs are made for many rows at once, as an octopus multiproof.  The rows of
one block of a tree list the nodes that they need and cannot derive from each
other, fetch each of them once, derive the nodes they share, and write out each
row's own proof.  :func:`folded` checks a row with nothing but its proof.

Groups may be of any size: places come from a range partition, and a block holds
at most ``FANOUT ** BLOCK_LEVELS`` rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sentinela.sources.tables import scratch_path

FANOUT = 16
BLOCK_LEVELS = 3
DIGEST = 64  # characters of a digest
TOP = ""  # name of the tree over the groups


def row_digest(*values: Column) -> Column:
    """SHA-256 of values, each as byte length, colon and text; null is a hyphen."""
    fields = []
    for value in values:
        text = value.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def group_name(group: Column) -> Column:
    """A group's tree: never null, null before all others, never that of the last tree."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("-"))


def missing_nodes(held: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the nodes that proofs of the leaves ``held`` need and cannot derive."""
    level, held = 0, np.unique(held)
    while n > 1:
        runs = np.unique(held // FANOUT)
        needed = (runs[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        yield level, np.setdiff1d(needed[needed < n], held, assume_unique=True)
        level, held, n = level + 1, runs, -(-n // FANOUT)


def _list_missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["tree", "block", "of", "level", "at", "group_at", "groups"]
    for batch in batches:
        for row in batch.to_pylist():
            group = np.array([row["group_at"]])
            for of, held, n in ((row["tree"], np.array(row["held"]), row["n"]), (TOP, group, row["groups"])):
                for level, at in missing_nodes(held, n):
                    same = [row["tree"], row["block"], of, level]
                    columns = [pa.array([v] * len(at)) for v in same] + [pa.array(at)]
                    columns += [pa.array([row[c]] * len(at), pa.int64()) for c in ("group_at", "groups")]
                    if len(at):
                        yield pa.RecordBatch.from_arrays(columns, names)


def _runs(held: dict[int, str], n: int, fetched: dict[tuple[int, int], str]) -> tuple[list[dict[int, list[str]]], str]:
    """The complete runs above the held nodes, level by level, and the tree's root."""
    levels = []
    while n > 1:
        level = len(levels)
        runs = {
            run: [held.get(i) or fetched[level, i] for i in range(run * FANOUT, min(run * FANOUT + FANOUT, n))]
            for run in {at // FANOUT for at in held}
        }
        levels.append(runs)
        held = {run: sha256("".join(nodes).encode()).hexdigest() for run, nodes in runs.items()}
        n = -(-n // FANOUT)
    return levels, next(iter(held.values()))


def _siblings(levels: list[dict[int, list[str]]], at: int) -> str:
    """Digests beside the path from node ``at`` to the root."""
    found = []
    for runs in levels:
        at, place = divmod(at, FANOUT)
        found += runs[at][:place] + runs[at][place + 1 :]
    return "".join(found)


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Add each leaf's proof and its group's root and place."""
    nodes: dict[bool, dict[tuple[int, int], str]] = {False: {}, True: {}}
    group_at, groups = 0, 1
    for row in fetched.to_pylist():
        nodes[row["of"] == TOP][row["level"], row["at"]] = row["digest"]
        group_at, groups = row["group_at"], row["groups"]
    places, n = leaves["at"].to_pylist(), leaves["n"][0].as_py()
    levels, root = _runs(dict(zip(places, leaves["digest"].to_pylist(), strict=True)), n, nodes[False])
    beyond = _siblings(_runs({group_at: root}, groups, nodes[True])[0], group_at)
    above = {run: _siblings(levels[1:], run) + beyond for run in (levels[0] if levels else ())}
    proofs = [_siblings(levels[:1], at) + above.get(at // FANOUT, beyond) for at in places]
    added = {"group_root": [root], "group_at": [group_at], "groups": [groups]}
    for name, value in added.items():
        leaves = leaves.append_column(name, pa.array(value * len(places)))
    return leaves.append_column("proof", pa.array(proofs, pa.string()))


def _fold(claimed: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the proof by the root to which it leads from the claimed digest."""
    for batch in batches:
        roots = []
        columns = (batch[c].to_pylist() for c in (claimed, "proof", "at", "n", "group_at", "groups"))
        for digest, proof, at, n, group_at, groups in zip(*columns, strict=True):
            used = 0
            for place, size in ((at, n), (group_at, groups)):
                while size > 1:
                    run, own = divmod(place, FANOUT)
                    cut = used + own * DIGEST
                    end = used + (min(FANOUT, size - run * FANOUT) - 1) * DIGEST
                    digest = sha256((proof[used:cut] + digest + proof[cut:end]).encode()).hexdigest()
                    place, size, used = run, -(-size // FANOUT), end
            roots.append(digest)
        kept = [c for c in batch.schema.names if c != "proof"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(roots, pa.string())], [*kept, "folded_root"])


class Manifest:
    """The trees over a table's rows, written to the cluster's shared folder.

    ``rows`` has ``tree`` (see :func:`group_name`), ``digest`` and any other
    columns.  Within a tree, leaves are ordered by ``order`` (nulls first), then
    by digest, so equal keys have a fixed order too.  ``leaves`` are the rows
    with ``at``, their place, and ``n``, the size of their tree.  ``root`` is
    null if there are no rows.
    """

    def __init__(self, rows: DataFrame, order: str):
        self.spark = rows.sparkSession
        self.folder = scratch_path(self.spark, "manifest")
        self.leaves = self._placed("rows", rows, order)
        tops = self._grown("rows", self.leaves)
        groups = self._placed("groups", tops.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest"), "name")
        last = self._grown("groups", groups).head()
        self.root = last["digest"] if last else None
        self.groups = groups.select(F.col("name").alias("tree"), F.col("at").alias("group_at"), F.col("n").alias("groups"))

    def _kept(self, name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _placed(self, name: str, rows: DataFrame, order: str) -> DataFrame:
        """Number the rows of each tree without gathering a tree in one task."""
        ranged = rows.repartitionByRange("tree", order).sortWithinPartitions("tree", order, "digest")
        numbers = {"part": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        ranged = self._kept(f"{name}-ranged", ranged.withColumns(numbers))
        parts = ranged.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
        tree = Window.partitionBy("tree")
        earlier = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
        shift = F.coalesce(earlier, F.lit(0)) - F.col("first")
        parts = parts.select("tree", "part", shift.alias("shift"), F.sum("size").over(tree).alias("n"))
        placed = ranged.join(parts, ["tree", "part"]).withColumn("at", F.col("number") + F.col("shift"))
        return self._kept(f"{name}-leaves", placed.drop("part", "number", "shift"))

    def _grown(self, name: str, leaves: DataFrame) -> DataFrame:
        """Write every level of the trees; returns the trees' roots."""
        nodes = leaves.select("tree", "at", "n", "digest")
        tops, level, most = nodes.where("n = 1"), 0, leaves.agg(F.max("n")).head()[0] or 0
        joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "digest"))), lambda x: x["digest"]), "")
        self._kept(f"{name}/level=0", nodes)
        while most > 1:
            level, most = level + 1, -(-most // FANOUT)
            run = F.floor(F.col("at") / FANOUT).alias("at")
            above = nodes.where("n > 1").groupBy("tree", run).agg(F.ceil(F.max("n") / FANOUT).alias("n"), F.sha2(joined, 256).alias("digest"))
            nodes = self._kept(f"{name}/level={level}", above)
            tops = tops.unionByName(nodes.where("n = 1"))
        return tops

    def proofs(self, leaves: DataFrame) -> DataFrame:
        """Add group_root, group_at, groups and ``proof`` to some or all of ``self.leaves``.

        The proof holds the digests beside the row's path, level by level up to
        the root, each level from left to right.
        """
        leaves = leaves.withColumn("block", F.floor(F.col("at") / FANOUT**BLOCK_LEVELS))
        held = leaves.groupBy("tree", "block").agg(F.collect_list("at").alias("held"), F.max("n").alias("n"))
        schema = "tree string, block long, of string, level long, at long, group_at long, groups long"
        folder = scratch_path(self.spark, "manifest-wanted")
        held.join(self.groups, "tree").mapInArrow(_list_missing, schema).write.parquet(folder)
        wanted = self.spark.read.parquet(folder)
        levels = [r["level"] for r in wanted.where(F.col("of") != TOP).select("level").distinct().collect()]
        nodes = self.spark.read.parquet(f"{self.folder}/rows").where(F.col("level").isin(levels))
        nodes = nodes.unionByName(self.spark.read.parquet(f"{self.folder}/groups"))
        nodes = nodes.select(F.col("tree").alias("of"), "level", "at", "digest")
        fetched = wanted.join(nodes, ["of", "level", "at"])
        schema = StructType([*leaves.schema.fields]).add("group_root", "string").add("group_at", "long").add("groups", "long")
        blocks = leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
        return blocks.applyInArrow(_expand, schema.add("proof", "string")).drop("block")


def folded(proofs: DataFrame, claimed: str) -> DataFrame:
    """Replace ``proof`` by ``folded_root``, computed from column ``claimed`` and the proof alone.

    It equals the manifest's root only if the claimed digest is the row's own.
    """
    schema = StructType([f for f in proofs.schema.fields if f.name != "proof"]).add("folded_root", "string")
    return proofs.mapInArrow(partial(_fold, claimed), schema)


def checked_documents(docs: DataFrame, received: Column) -> DataFrame:
    """Check texts as received against the manifest of the documents.

    The manifest covers doc_id, source, lang, n_chars and text, one tree per
    source, leaves by doc_id.  ``received`` is the text of a copy of the same
    row.  Returns doc_id, leaf, subroot, root, proof_sha256, folded_root and
    ``verified``, one row per document; rows that repeat a doc_id are leaves of
    their own.  An empty table gives no rows.
    """
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select(
        group_name(F.col("source")).alias("tree"), "doc_id",
        row_digest(*columns, F.col("text")).alias("digest"), row_digest(*columns, received).alias("claimed"),
    )
    manifest = Manifest(rows, "doc_id")
    proofs = manifest.proofs(manifest.leaves).withColumn("proof_sha256", F.sha2("proof", 256))
    root = F.lit(manifest.root).cast("string")
    return folded(proofs, "claimed").select(
        "doc_id", F.col("digest").alias("leaf"), F.col("group_root").alias("subroot"), root.alias("root"),
        "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"),
    )
