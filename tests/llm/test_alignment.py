"""Token alignment against a two-pointer version on whole texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest
from tests.llm.texts import DOCS, ODD, sentence

from sentinela.llm import alignment

# texts made up for this test: control strings, the piece model's space mark, white space at every place
TEXTS = ["a▁b", " lead", "trail ", "a  b\t\n c", " ", "<|endoftext|> x </s><0x41>", "́a ́b", "word " * 3000, "日本 語 \U0001f600 x", "a\r\nb \r c"]


def _pair_up(a, b, a_bytes, b_bytes):
    """Groups of ids between common ends."""
    groups, own, other, reach = [], [], [], [0, 0]
    a, b = collections.deque(a), collections.deque(b)
    while a or b:
        if reach[0] <= reach[1]:
            own.append(a.popleft())
            reach[0] += len(a_bytes[own[-1]])
        else:
            other.append(b.popleft())
            reach[1] += len(b_bytes[other[-1]])
        if reach[0] == reach[1]:
            groups.append((own, other))
            own, other = [], []
    return groups


@pytest.mark.parametrize("frequent", [1 << 18, 20])
def test_alignment_equals_two_pointers(spark, frequent):
    """Also with most links left to the join."""
    rng = random.Random(2)
    texts = [*ODD, *TEXTS, *(sentence(rng, n) for n in (1, 60, 400)), "the same", "the same"]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCS)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = sorted(map(tuple, alignment.alignment_summary(docs, *paths, frequent).collect()))

    model, told, counts = alignment.Aligner(*paths), [], collections.Counter()
    for text in texts:
        a = model.first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.second.encode(text) if text else []
        data = (" " + text).encode() if text else b""
        kept = b"".join(model.first_bytes[i] for i in a) == data == b"".join(model.second_bytes[i] for i in b)
        told.append(_pair_up(a, b, model.first_bytes, model.second_bytes) if kept else [])
        counts.update((x[-1], y[-1]) for x, y in told[-1])
    best = collections.Counter()
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    want = []
    for i, groups in enumerate(told):
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        sizes = (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links))
        want.append((i, *sizes, sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest))
    assert got == want
    assert not told[texts.index("a▁b")] and told[texts.index("a  b\t\n c")]


def test_alignment_of_no_documents(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert alignment.alignment_summary(spark.createDataFrame([], DOCS), *paths).count() == 0
