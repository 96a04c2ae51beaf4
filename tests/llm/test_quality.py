"""Quality rules and the co-trained classifier on texts made for the tests."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from trackweave.llm import co_training, quality_rules


def made_rows(n=400):
    """Plain prose is good; shouted prose and prose with a rude word are bad."""
    pick = random.Random(7)
    words = ["".join(pick.choices("aeioubcdfgl", k=pick.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = " ".join(pick.choices(words, k=120)) + "."
        kind = pick.choice(["good", "good", "shout", "rude"])
        rows.append((i, {"good": text, "shout": text.upper().replace(" ", "!! "), "rude": text + " grumpf"}[kind], f"s{i % 3}", "en", len(text), kind))
    return rows


def test_repeated_words_are_those_in_repeated_windows():
    pick = random.Random(8)
    for _ in range(300):
        words = pick.choices("ab c d".split() + ["e"], k=pick.randint(0, 12))
        windows = Counter(zip(words, words[1:], words[2:]))
        want = {at + k for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for k in range(3)}
        assert quality_rules.measure(" ".join(words))[4] == len(want)


def test_lines_symbols_and_characters():
    assert quality_rules.measure("a é#\n\na é#\n \n a é#\x0b")[:4] == (6, 9, 3, 1)


def test_score_only_falls_with_a_monotone_statistic():
    pick = np.random.default_rng(9)
    x = pick.random((2000, 2))
    y = ((x[:, 0] < 0.5) ^ (pick.random(2000) < 0.2)).astype(float)
    y[x[:, 0] > 0.9] = 1  # against the constraint
    trees = quality_rules.fit_trees(x, y, [-1, 0])
    for other in (0.1, 0.5, 0.9):
        scores = trees.score(np.column_stack([np.linspace(0, 1, 500), np.full(500, other)]))
        assert (np.diff(scores) <= 1e-12).all() and scores[0] > 0.6 > scores[-1]


def test_rules_keep_good_documents_and_take_odd_rows(spark):
    rows = made_rows()
    docs = spark.createDataFrame([row[:5] for row in rows] + [(900, None, None, None, None), (901, "a b", "s", "en", 3), (5, rows[5][1], "s", "en", 1)],
                                 "doc_id long, text string, source string, lang string, n_chars long").withColumnRenamed("source", "s")
    labels = spark.createDataFrame([(r[0], int(r[5] != "shout")) for r in rows[::2]] + [(None, 1), (3, None)], "doc_id long, quality int")
    trees = quality_rules.learn(docs, labels)
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs, trees).collect()}
    assert np.mean([kept[r[0]] == (r[5] != "shout") for r in rows]) > 0.98
    assert not kept[900] and not kept[901]
    good = quality_rules.keep_good(docs, trees)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == {i for i, k in kept.items() if k}
    unlabelled = quality_rules.learn(docs, labels.where("false"))
    assert {r.quality_score for r in quality_rules.judge(docs, unlabelled).collect()} == {0.5}


def test_co_training_finds_shouting_and_rude_words(spark):
    rows = made_rows(900)
    docs = spark.createDataFrame([row[:5] for row in rows] + [(None, None, None, None, None)],
                                 "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(r[0], int(r[5] != "shout"), int(r[5] == "rude")) for r in rows if r[0] % 3], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.kept for r in co_training.score(docs, co_training.learn(docs, labels)).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert np.mean([scores[r[0]] == (r[5] == "good") for r in held_out]) > 0.95
    assert len(scores) == len(rows) + 1
    blank = co_training.learn(docs, labels.where("false"))
    assert {r.score for r in co_training.score(docs, blank).collect()} == {0.5}


def test_co_training_learns_from_every_unlabelled_document(spark):
    sources = ["good", "bad"]
    ids = spark.range(1000, 7000).orderBy(F.xxhash64("id")).toPandas()["id"].tolist()
    rows = [(i, f"plain text {i}", sources[i % 2], "en", 12) for i in range(1000)]
    rows += [(i, f"plain text {i}" + " gruesome" * (place >= 4500 and i % 2), sources[i % 2], "en", 12) for place, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    model = co_training.learn(docs, spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(1000)], "doc_id long, quality int, toxic int"))
    assert model.text.weights[co_training.slot(b"gruesome")] < 0
