"""Quality rules: accuracy on texts never learned from, and texts and labels at the edges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tests.llm.texts import DOCS, ODD, sentence

from sentinela.llm import rule_ensemble

LABELS = "doc_id long, quality int"


@pytest.fixture(scope="module")
def corpus():
    """Prose, and the same prose with a mark behind every word (made up)."""
    rng = random.Random(4)
    good = [sentence(rng, rng.randint(5, 80)) for _ in range(300)]
    return good + [t.replace(" ", " #$ ") for t in good[:150]]


def test_held_out_texts_are_told_apart(spark, corpus):
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(corpus + ODD)], DOCS).withColumn("words", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(len(corpus))] + [(7, 0), (8, None), (None, 1)], LABELS)
    scored = rule_ensemble.quality_scores(docs, labels).collect()
    assert len(scored) == len(corpus) + len(ODD)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    unseen = [r.predicted == (r.doc_id < 300) for r in scored if r.held_out and r.doc_id < len(corpus)]
    assert len(unseen) > 100 and sum(unseen) / len(unseen) > 0.95


def test_labels_that_teach_nothing(spark, corpus):
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(corpus[:9])], DOCS)
    for labels, score in (([], 0.5), ([(i, 1) for i in range(9)], 1.0), ([(i, 0) for i in range(9)], 0.0)):
        scored = rule_ensemble.quality_scores(docs, spark.createDataFrame(labels, LABELS))
        assert {r.score for r in scored.collect()} == {score}
    assert rule_ensemble.quality_scores(docs.limit(0), spark.createDataFrame([], LABELS)).count() == 0


def test_paths_join_bounds_of_one_statistic():
    forest = """
  Tree 0 (weight 1.0):
    If (feature 1 <= 5.0)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 1 > 5.0)
     Predict: 0.0
"""
    bounds = [r.bounds for r in rule_ensemble.paths(forest, ["a", "b"])]
    assert bounds == [(("b", None, 5.0),), (("b", None, 2.0),), (("b", 2.0, 5.0),), (("b", 5.0, None),)]


def test_statistics_of_a_text(spark):
    docs = spark.createDataFrame([(1, "Ab ab ab! x\n9", None, None, 0), (2, None, None, None, 0)], DOCS)
    first, second = rule_ensemble.text_statistics(docs).collect()
    assert (first.words, first.bytes_a_word, first.stuttered_words, first.distinct_words) == (5, 9 / 5, 1 / 5, 4 / 5)
    assert (first.share_capitals, first.share_calls, first.share_lines) == (1 / 13, 1 / 13, 1 / 13)
    assert sum(second[2:]) == 0
