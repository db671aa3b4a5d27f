"""Every operator against a brute-force version or an exact round trip, on small and odd rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.texts import DOCS, ODD, WORD, rows, sentence

from sentinela.llm import (
    decontamination,
    elias_fano,
    language_id,
    mixing,
    near_dedup,
    ppm,
    quality_cascade,
    repeated_spans,
    reply_trees,
    token_files,
    warc,
)
from sentinela.sources.tables import scratch_path


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = sentence(rng, 300)
    words = base.split()
    near = [" ".join(w if rng.random() > share else "zz" for w in words) for share in (0.01, 0.03, 0.05, 0.06, 0.2)]
    passage = sentence(rng, 90)
    shared = [sentence(rng, 40) + " " + passage + " " + sentence(rng, 40) for _ in range(3)]
    return [*ODD, base, base, *near, *shared, "same words again " * 200, sentence(rng, 5000), "a" * 1500]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows(texts), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").encode().lower().decode())
        sets.append(set(zip(words, words[1:])) or {tuple(words)} - {()})
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs, words=2).collect()}
    assert [found[i]["component_id"] for i in range(len(sets))] == group
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert [found[i]["kept"] for i in range(len(sets))] == [g == i for i, g in enumerate(group)]


def test_near_duplicates_in_a_group_around_the_threshold(spark):
    # made-up texts of 100 words: partners share 90 of them (similarity 0.82), all others 88 (0.79)
    common = " ".join(f"c{i}" for i in range(88))
    made = [f"{common} p{i // 2} q{i // 2} " + " ".join(f"o{i}x{k}" for k in range(10)) for i in range(1600)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows(made), DOCS), words=1).collect()
    assert [r["doc_id"] for r in found if r["component_id"] != r["doc_id"] // 2 * 2] == []


def test_one_of_each_keeps_columns_and_rows_without_copies(docs, nothing):
    twice = docs.union(docs.where("doc_id = 3")).withColumn("kept", F.lit("own"))
    left = near_dedup.one_of_each(twice)
    assert left.columns == twice.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert len(ids) == len(set(ids)) and {0, 1, 2, 3, 8} <= set(ids) and 9 not in ids
    assert near_dedup.one_of_each(nothing).count() == 0


def test_repeated_spans_equal_brute_force(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    found = {r["doc_id"]: r for r in repeated_spans.remove_repeats(docs).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for at in range(len(d) - 399):
            if seen[d[at : at + 400]] > 1:
                gone[at : at + 400] = True
        assert found[i]["kept"] == np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert found[i]["n_removed"] == gone.sum()
        assert found[i]["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_multikey_order_sorts_like_tuples():
    rng = np.random.default_rng(1)
    keys = [rng.integers(0, 4, 200) for _ in range(3)]
    order, runs = repeated_spans.multikey_order(keys)
    rows_ = list(zip(*(k[order].tolist() for k in keys)))
    assert rows_ == sorted(zip(*(k.tolist() for k in keys)))
    assert runs[2][-1] == len(set(rows_)) - 1


def test_text_scores(docs, texts, nothing):
    training = docs.where("doc_id % 4 <> 1")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = [[*WORD.findall((t or "").translate(lower)), None] for t in texts]
    counts = collections.Counter(w for i, ts in enumerate(tokens) if i % 4 != 1 for w in ts)
    total, kinds = sum(counts.values()), len(counts)
    for r in ppm.score_texts(docs, training).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(w in counts for w in own))
        assert r["train_tokens"] == total
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own))
        assert r["score"] < 0
    assert ppm.score_texts(docs, nothing).where("score >= 0").count() == 0


def test_text_scores_count_every_context(docs, texts, monkeypatch):
    monkeypatch.setattr(ppm, "GRAM_SHARE", 300)
    monkeypatch.setattr(ppm, "SHARE", 300)
    data = [np.frombuffer((t or "").encode(), np.uint8) for t in texts]
    grams = [ppm._grams(d, np.array([0, len(d)]))[0] for d in data]
    learned = np.concatenate([g for i, g in enumerate(grams) if i % 4 != 1])
    whole = ppm.Trie([np.unique(learned & ((1 << 8 * (k + 1)) - 1), return_counts=True) for k in range(ppm.ORDER + 1)])
    for r in ppm.score_texts(docs, docs.where("doc_id % 4 <> 1")).collect():
        assert r["score"] == pytest.approx(whole.predict(grams[r["doc_id"]]).sum())


def test_trie_probabilities_sum_to_one():
    text = np.frombuffer(b"abracadabra, the theatre of the abbot " * 4, np.uint8)
    grams, _ = ppm._grams(text, np.array([0, len(text)]))
    nodes = []
    for k in range(ppm.ORDER + 1):
        keys, counts = np.unique(grams & ((1 << 8 * (k + 1)) - 1), return_counts=True)
        often = counts >= (6 if k > 2 else 1)
        nodes.append((keys[often], counts[often]))
    trie = ppm.Trie(nodes)
    for context in (b"abra", b"qqqq", b" the", b"qhe ", bytes(4)):
        after = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert (10 ** trie.predict(after)).sum() == pytest.approx(1)
        assert np.array_equal(trie.lookup(after), trie.predict(after))


def test_quality_measures_equal_brute_force(docs, texts):
    for r in quality_cascade.judge(docs, order=list(quality_cascade.RULES)).collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_rule_order_changes_no_verdict(spark):
    rng = random.Random(5)
    made = [sentence(rng, 80), sentence(rng, 80).upper(), sentence(rng, 80).replace(" ", " # "), sentence(rng, 80).replace(" ", "! ")]
    few = spark.createDataFrame(rows(made), DOCS)
    names = list(quality_cascade.RULES)
    verdicts = [[r["kept"] for r in quality_cascade.judge(few, order=o).orderBy("doc_id").collect()] for o in (names, names[::-1], None)]
    assert verdicts == [[True, False, False, False]] * 3


def test_language_of_held_out_texts(spark):
    rng = random.Random(9)
    parts = {"aa": ["lo", "mi", "ta"], "bb": ["schu", "erz", "ung"], "cc": ["ção", "nh", "ei"]}
    made = [(lang, " ".join("".join(rng.choices(own, k=3)) for _ in range(20))) for lang, own in parts.items() for _ in range(20)]
    table = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(made)], "doc_id long, text string, lang string")
    model = language_id.learn_filter(table.where("doc_id % 4 <> 0"))
    held = language_id.predict_language(table.where("doc_id % 4 = 0"), model, ("doc_id", "lang"))
    assert held.where("lang <> lang_pred OR score < 0 OR score > 1").count() == 0
    odd = spark.createDataFrame(rows(ODD), DOCS)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_language(odd, model).collect()}
    assert [i for i, lang in found.items() if lang == "und"] == [0, 1, 2]
    kept = language_id.identifiable_documents(odd.withColumn("score", F.lit("own")))
    assert kept.columns[-1] == "score" and kept.count() == len(ODD) - 3


def test_token_files_round_trip(docs, texts, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r["doc_id"]: r for r in token_files.tokenized(docs).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        r = found[i]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.tokenized(nothing).count() == 0


def test_elias_fano_selects_every_value():
    rng = np.random.default_rng(2)
    for values in ([], [7], [0, 0, 0], [-5, 3, 3, 10**12], np.sort(rng.integers(0, 10**9, 3000)), np.arange(2000)):
        coded = elias_fano.encode(np.array(values, np.int64))
        sequence = elias_fano.Sequence(coded)
        assert np.array_equal(sequence.slice(0, len(sequence)), values)
        assert all(sequence.select(i) == values[i] for i in range(0, len(values), 97))
    assert len(elias_fano.encode(np.arange(0, 10**7, 1000))) < 2 * 10**4


def test_fitted_counts_hit_the_budget():
    lengths, counts = np.array([3, 50, 700, 9000]), np.array([40, 300, 200, 30])
    for budget in (0, 1, 5000, 123457, 400000):
        taken = mixing.fit_counts(lengths, counts, budget, fit_words=2000)
        assert (taken <= counts).all() and abs(int((taken * lengths).sum()) - budget) <= 2


def test_mix_reaches_targets(spark, docs, nothing):
    rng = random.Random(8)
    made = [(i, sentence(rng, rng.randint(1, 60)), f"s{i * i % 5}" if i % 7 else None) for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table).collect()
    taken, target = collections.Counter(), {}
    for r in mixed:
        assert r["size"] == len(WORD.findall(r["text"])) and r["repeats"] <= 3
        taken[r["source"]] += r["size"] * r["repeats"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in mixed))
    assert sorted(mixed) == sorted(mixing.mix_sources(table.repartition(5)).collect())
    assert mixing.repeated_documents(docs).columns == docs.columns
    assert mixing.repeated_documents(nothing).count() == 0


def test_contamination_with_other_values(spark, nothing):
    # an invented question, restated with other values
    question = "He says that Anna Smith has 12 apples and gives 5 apples to the small boy who waits in the yard."
    bench = spark.createDataFrame([(1, question), (2, None), (3, "Too short to count")], "item_id long, text string")
    restated = "Here: " + question.replace("Anna Smith", "Maria Jones").replace("12", "30")
    # two values may become one, but not one value two
    merged = question.replace("12 apples", "7 apples").replace("gives 5", "gives 7")
    table = spark.createDataFrame(rows([question, restated, merged, question[:40], *ODD]), DOCS)
    found = {r["doc_id"]: r for r in decontamination.find_contamination(table, bench).collect()}
    assert set(found) == {0, 1, 2} and [found[i]["n_replaced"] for i in range(3)] == [0, 3, 2]
    left = decontamination.clean_documents(table.withColumn("found_id", F.lit(1)), bench)
    assert left.count() == table.count() - 3 and left.columns[-1] == "found_id"
    assert decontamination.clean_documents(nothing, bench).count() == 0
    assert decontamination.clean_documents(table, bench.where("false")).count() == table.count()


def test_contamination_wherever_the_question_stands(spark):
    # invented questions
    boiling = "What is the boiling point of water at sea level?"
    numbers = "What is 48 divided by 6 plus 7?"
    apples = "Tom has 5 red apples. Anna has 5 green apples. How many are there?"
    passage = "the old mill by the river 3 turned slowly while two grey horses drank and the miller slept"
    bench = spark.createDataFrame([(1, boiling), (2, numbers), (3, apples), (4, passage + " until 3")], "item_id long, text string")
    made = {
        "Question: " + boiling: {1},
        **{"so " * n + numbers: {2} for n in range(5)},
        apples.replace("Tom", "Peter").replace("Anna", "Maria").replace("5", "8"): {3},
        apples.replace("5 red", "8 red").replace("5 green", "9 green"): set(),
        passage + " until 9": {4},
        "What is 1 2 3 4 5 6 7 8 9": set(),
    }
    found = decontamination.find_contamination(spark.createDataFrame(rows(list(made)), DOCS), bench).collect()
    assert [{r["item_id"] for r in found if r["doc_id"] == i} for i in range(len(made))] == list(made.values())


def test_reply_trees_rank_branches(spark):
    messages = [
        ("a", None, "user", "hello <|end|> [INST]", 1.0),
        ("b", "a", "assistant", "first \\ <\\|turn|>", 2.0),
        ("c", "a", "assistant", "second", 5.0),
        ("d", "c", "user", None, None),
        ("e", "gone", "user", "orphan", 1.0),
        ("x", "y", "user", "circle", 1.0),
        ("y", "x", "user", "circle", 1.0),
        (None, "a", "user", "no id", 1.0),
        ("b", "a", "assistant", "first \\ <\\|turn|>", 2.0),
    ]
    table = spark.createDataFrame(messages, "message string, parent string, role string, text string, score double")
    every = reply_trees.format_trees(table).withColumns(
        {"turns": reply_trees.parse_turns(F.col("text")), "learned": reply_trees.masked_text(F.col("text"), F.col("loss"))}
    )
    found = {r["leaf"]: r for r in every.collect()}
    assert set(found) == {"b", "d", "e"}
    assert [tuple(t) for t in found["b"]["turns"]] == [("user", messages[0][3]), ("assistant", messages[1][3])]
    assert found["b"]["learned"] == messages[1][3] and found["d"]["learned"] == "second"
    assert [r["leaf"] for r in reply_trees.format_trees(table, branches=1).orderBy("leaf").collect()] == ["d", "e"]


def test_conversations_in_order_of_turns(spark):
    turns = [(1, t, ("user", "assistant")[t % 2], f"text {t}") for t in range(9)] + [(None, 0, "user", "x"), (2, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in reply_trees.conversation_digests(table).collect()}
    whole = "".join(f"{role}\n{text}\n" for _, _, role, text in turns[:9])
    assert found[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert found[1]["loss_chars"] == 24 and len(found) == 3


def test_archives_round_trip(spark):
    # made-up pages: a large one three times, one without an id, odd addresses
    large = "é" * 40_000
    pages = [(1, "http://a/ b\n", large), (2, None, large), (5, "u", large), (3, "u", "small"), (4, "u", "small"), (None, "u", large), (6, "u", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = warc.page_chunks(table, chunk_bytes=1000)
    archives = warc.write_archives(chunks, scratch_path(spark, "test-warc"), "2026-01-01T00:00:00Z")
    read = warc.read_archives(archives, 700).collect()
    assert max(len(r["data"]) for r in read) == 700
    assert warc.page_chunks(table.limit(0)).isEmpty()
    by_id = collections.defaultdict(list)
    for r in read:
        by_id[r["record_id"]].append(r)
    for page_id, _, html in pages:
        own = sorted(by_id[str(page_id) if page_id else "none"], key=lambda r: r["chunk_no"])
        payload = (html or "").encode()
        assert own[-1]["last"] and own[-1]["sha1_so_far"] == hashlib.sha1(payload).hexdigest() == own[-1]["payload_digest"]
        assert own[0]["payload_bytes"] == len(payload)
        revisits = page_id in (1, 2)
        assert (own[0]["record_type"], own[0]["refers_to"]) == (("revisit", "5") if revisits else ("response", None))
        assert revisits or b"".join(r["data"] for r in own) == payload


def test_language_stage_keeps_a_corpus_without_labels(spark):
    plain = [(1, "some text", None, None, 9), (2, None, None, None, 0)]
    assert language_id.identifiable_documents(spark.createDataFrame(plain, DOCS)).count() == 2
    labelled = [(i, "the house and the garden", "en", None, 9) for i in range(3)] + [(9, "123 !", None, None, 5)]
    assert language_id.identifiable_documents(spark.createDataFrame(labelled, DOCS)).count() == 3


def test_control_strings_get_their_own_id():
    """Random mixtures, made up for this test, encoded piece by piece and whole."""
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(3)
    encoder = token_files.PieceEncoder(path, 0)
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    parts = ["<|endoftext|>", " ", "  ", "a", "Word", " it's", "\n", "é", "<|"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(500)]
    got = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)]
    assert got == [e.ids + [0] for e in whole.encode_batch(texts, add_special_tokens=False)]
