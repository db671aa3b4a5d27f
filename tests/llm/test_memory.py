"""Memory that text operators take beside the texts themselves."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sentinela.llm import language_id, near_dedup

MB = 1 << 20


def _sets(texts):
    with np.errstate(over="ignore"):
        for _ in near_dedup.shingle_sets(texts, 5):
            pass


def _languages(texts):
    model = language_id.LanguageFilter.build(["en"], [np.arange(4000)])
    language_id._languages(model, texts)


@pytest.mark.parametrize("work", [_sets, _languages])
def test_texts_are_read_in_small_blocks(work):
    texts = pa.array(["some words of a text that is made up for the test " * 40] * 2000)
    assert texts.nbytes > 3 * MB
    tracemalloc.start()
    work(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 * MB, peak / MB
