"""The word-pair model against a version with dictionaries."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from trackweave.llm import katz


@pytest.mark.parametrize(("per_partition", "frequent"), [(4_000_000, 1 << 18), (2_000, 1 << 18), (4_000_000, 20), (2_000, 20)])
def test_scores_equal_a_plain_model_whose_chances_add_up_to_one(spark, monkeypatch, per_partition, frequent):
    choose = katz.frequent_words
    monkeypatch.setattr(katz, "PER_PARTITION", per_partition)
    monkeypatch.setattr(katz, "frequent_words", lambda counts: choose(counts, frequent))
    pick = random.Random(3)
    words = [f"w{int(pick.paretovariate(0.7))}" for _ in range(6000)]
    rows = [(i, " ".join(pick.choices(words, k=pick.randint(1, 90))), i % 5 == 1) for i in range(300)] + [(300, None, False), (301, "Zzz\x0bÉ w1", True)]
    scores, total = katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    found = {r.doc_id: r for r in scores.collect()}
    texts = {i: (text or "").encode().lower().split() + [b""] for i, text, _ in rows}
    single, after = Counter(), defaultdict(Counter)
    for i, _, held_out in rows:
        if not held_out:
            single.update(texts[i])
            for first, second in zip([b" ", *texts[i]], texts[i]):
                after[first][second] += 1
    n, size = sum(single.values()), len(single)
    assert total == n
    of_counts = Counter(count for pairs in after.values() for count in pairs.values())
    discount = [*katz.discounts(np.array([of_counts[r] for r in range(1, 7)])), 1.0]

    def own(word):
        return (single[word] + 0.5) / (n + 0.5 * (size + 1))

    def follow(first):
        pairs = after[first]
        seen = {w: discount[min(c, 6) - 1] * c / (sum(pairs.values()) + 0.5) for w, c in pairs.items()}
        return seen, (1 - sum(seen.values())) / (1 - sum(map(own, seen)))

    for i, text in texts.items():
        score = 0.0
        for first, second in zip([b" ", *text], text):
            seen, back_off = follow(first)
            score += math.log10(seen[second] if second in seen else back_off * own(second))
        assert found[i].score == pytest.approx(score)
        assert found[i].base_score == pytest.approx(sum(math.log10(own(w)) for w in text))
        assert (found[i].n_tokens, found[i].n_known) == (len(text), sum(single[w] > 0 for w in text))
    seen, back_off = follow(b"w1")
    others = [w for w in single if w not in seen] + [b"never seen"]
    assert sum(seen.values()) + back_off * sum(map(own, others)) == pytest.approx(1)


def test_frequent_words_stay_under_their_limit(spark):
    counts = spark.createDataFrame([(i, i % 50 + 1) for i in range(1000)], "word long, count long")
    assert 0 < katz.frequent_words(counts, 100).count() <= 100
    assert katz.frequent_words(counts, 1000).count() == 1000


def test_no_documents(spark):
    scores, total = katz.score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean"))
    assert (scores.count(), total) == (0, 0)
