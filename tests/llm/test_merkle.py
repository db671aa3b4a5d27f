"""Manifest proofs against trees built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F
from tests.llm.texts import DOCS, ODD, sentence

from sentinela.llm import merkle


def _hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root, and for each leaf the siblings (left, right) of every level."""
    beside, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    beside[leaf].append((nodes[run.start : k], nodes[k + 1 : run.stop]))
        nodes, below = [_hash(nodes[k] for k in run) for run in runs], [[i for k in run for i in below[k]] for run in runs]
    return nodes[0], beside


def _leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def test_proofs_equal_plain_trees(spark):
    """Sizes at and beside powers of the fan-out, one hot group, null and empty names, repeated rows."""
    rng = random.Random(5)
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "é": 257, "hot": 4500}
    made = [(rng.randrange(10**6), (ODD + [sentence(rng, 4)])[rng.randrange(9)], None, s, 1) for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame(made + made[-2:] + [(None, "Ab", "en", "a", None)], DOCS).withColumn("tree", F.lit(1))
    changed = F.when(F.col("doc_id") % 5 == 0, F.upper("text")).otherwise(F.col("text"))
    got = merkle.checked_documents(docs, changed)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]

    groups = {}
    for row in docs.withColumn("changed", changed).collect():
        groups.setdefault(row.source, []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in order:
        groups[name].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, _leaf(r, r.text)))
    trees = [_tree([_leaf(r, r.text) for r in groups[name]]) for name in order]
    root, beyond = _tree([t[0] for t in trees])
    want = []
    for name, (subroot, beside), last in zip(order, trees, beyond, strict=True):
        for row, own in zip(groups[name], beside, strict=True):
            fold = _leaf(row, row.changed)
            for left, right in own + last:
                fold = _hash([*left, fold, *right])
            proof = _hash(x for left, right in own + last for x in left + right)
            want.append((row.doc_id, _leaf(row, row.text), subroot, root, proof, fold, fold == root))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_missing_nodes_are_fetched_once_and_never_if_derivable():
    assert list(merkle.missing_nodes(np.arange(5000), 5000))[0][1].size == 0
    levels = {level: at.tolist() for level, at in merkle.missing_nodes(np.array([0, 1, 17, 1]), 300)}
    assert levels == {0: [*range(2, 16), 16, *range(18, 32)], 1: list(range(2, 16)), 2: [1]}


def test_proofs_of_some_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(i, f"t{i}", None, "s", 1) for i in range(700)], DOCS)
    rows = docs.select(merkle.group_name(F.col("source")).alias("tree"), "doc_id", merkle.row_digest(F.col("text")).alias("digest"))
    manifest = merkle.Manifest(rows, "doc_id")
    some = merkle.folded(manifest.proofs(manifest.leaves.where("doc_id IN (3, 4, 650)")), "digest")
    assert [r.folded_root for r in some.collect()] == [manifest.root] * 3
    assert merkle.checked_documents(docs.limit(0), F.col("text")).count() == 0
