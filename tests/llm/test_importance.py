"""Importance resampling against a plain version; all texts are made up for the test."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from trackweave.llm import importance

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 500


def plain_features(text, longest):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % BUCKETS for run in runs]


def plain_draw(documents, target, longest):
    found = [(doc_id, *plain_features(text, longest)) for doc_id, text in documents]
    s, t = Counter(b for *_, own in found for b in own), Counter(b for text in target for b in plain_features(text, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS)))) for b in range(BUCKETS)]
    rows = []
    for doc_id, words, own in found:
        weight = math.floor(sum(gain[b] for b in own) / len(own)) if own else 0
        share = (int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        rows.append([words, doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None])
    eligible = sorted((row for row in rows if row[0] >= 20), key=lambda row: (-row[4], row[1] is not None, row[1]))
    for rank, row in enumerate(eligible[:len(eligible) * 30 // 100], 1):
        row[5] = rank
    return Counter(tuple(row[1:]) for row in rows)


@pytest.mark.parametrize("longest", [1, 2])
def test_the_draw_equals_a_plain_version(spark, longest):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["The", "café", "É", "a-b", "\n", "x1", "中文"]
    texts = [" ".join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(400)]
    documents = [*enumerate(texts), (1000, None), (1001, ""), (1002, "long " * 50_000), (None, texts[0] + " one more" * 20), (7, texts[7]), (7, texts[7])]
    target = [text for text in texts[:30]] + [None]
    rows = spark.createDataFrame([(d, t, 1, "x") for d, t in documents], "doc_id long, text string, weight long, rank string")
    got = importance.draw(rows, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest, buckets=BUCKETS)
    assert Counter(map(tuple, got.collect())) == plain_draw(documents, target, longest)


def test_ranks_are_exact_over_many_segments_and_equal_rows(spark):
    pick = random.Random(6)
    rows = [(pick.choice([None, *range(50)]), pick.randint(-3, 3)) for _ in range(900)] + [(5, 3)] * 600
    got = importance.ranked(spark.createDataFrame(rows, "doc_id long, score long").repartition(7), segment_rows=100).orderBy("rank").collect()
    key = lambda row: (-row[1], -1 if row[0] is None else row[0])
    assert [r["rank"] for r in got] == list(range(1, 1501))
    assert [(r.doc_id, r.score) for r in got] == sorted(rows, key=key)


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw(none, none).collect() == []
    some = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert [tuple(r)[-1] for r in importance.draw(some, none, percent=100).collect()] == [1]
