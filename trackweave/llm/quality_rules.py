"""Quality rules: fixed limits on a text's statistics, then gradient-boosted trees over them.

The trees learn from labelled documents.  All trees have the same depth and lie in flat arrays,
so a batch of documents goes down every tree with a few array look-ups.  For chosen statistics
the score may only fall as they rise (more repetition is never better): a split that would break
this is not taken, and the bounds it sets hold for everything below it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackweave.llm.common import ASCII_SPACE, prepare_workers, whole_text

SYMBOLS = "#*$%&|<>"
WORD = re.compile(rf"[^{ASCII_SPACE}]+")
#: What is measured in a text.
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
              "n_distinct_words", "n_upper", "n_digits", "n_stops"]
#: What the trees see, and how the score may change as it rises: -1 only fall, 0 freely.
FEATURES = {"log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
            "distinct_share": 0, "upper_share": -1, "digit_share": -1, "stop_share": 0, "words_per_line": 0}


def measure(text: str) -> tuple[int, ...]:
    """The statistics of one text; see ``STATISTICS``."""
    words = text.encode().split()  # bytes split at ASCII white space only
    n = len(words)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        covered = 0  # first position not yet counted
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    return (n, len(text) - sum(map(text.count, ASCII_SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated, len(lines), len(set(words)), sum(1 for word in words if word.isupper()),
            sum(map(text.count, "0123456789")), text.count(".") + text.count("!") + text.count("?"))


def statistics(text: Column) -> Column:
    """A struct of the statistics of a text column; null counts as empty."""
    kind = T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS])

    @F.arrow_udf(kind)
    def measure_texts(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(text or "") for text in texts.to_pylist()], np.int64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], STATISTICS)

    return measure_texts(text)


def features(stats: pd.DataFrame) -> np.ndarray:
    """Size-free features of rows of statistics, in the order of ``FEATURES``."""
    words, chars = np.maximum(stats.n_words, 1), np.maximum(stats.word_chars, 1)
    lines = np.maximum(stats.n_lines, 1)
    return np.column_stack([np.log1p(stats.n_words), stats.word_chars / words, stats.n_symbols / chars, stats.n_dup_lines / lines,
                            stats.n_repeat_words / words, stats.n_distinct_words / words, stats.n_upper / words,
                            stats.n_digits / chars, stats.n_stops / words, words / lines]).astype(float)


@dataclass
class Trees:
    """Complete binary trees in flat arrays: node i of a tree has the children 2i+1 and 2i+2."""

    feature: np.ndarray  # trees x inner nodes
    border: np.ndarray  # trees x inner nodes; a value above it goes right
    leaf: np.ndarray  # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row."""
        total, inner, rows = np.full(len(x), self.base), self.feature.shape[1], np.arange(len(x))
        for feature, border, leaf in zip(self.feature, self.border, self.leaf):
            node = np.zeros(len(x), int)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > border[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 40, depth: int = 3,
              rate: float = 0.2, bins: int = 32, least: int = 10, penalty: float = 1.0) -> Trees:
    """Boost trees on the logistic loss, with borders between quantiles of the features."""
    prior = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    base, inner = float(np.log(prior / (1 - prior))), 2 ** depth - 1
    borders = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(1) for column in x.T]
    binned = np.column_stack([np.searchsorted(b, column, side="left") for b, column in zip(borders, x.T)])
    out = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    total = np.full(len(x), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = y - chance, chance * (1 - chance)
        node, low, high = np.zeros(len(x), int), np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            gain, where, middle = 1e-9, None, 0.0
            whole = slope[rows].sum() ** 2 / (bend[rows].sum() + penalty)
            for k, b in enumerate(borders):
                sums = [np.cumsum(np.bincount(binned[rows, k], weights=w, minlength=len(b) + 1)) for w in (slope[rows], bend[rows], None)]
                (g, h, n), last = (s[:-1] for s in sums), [s[-1] for s in sums]
                left = np.clip(g / (h + penalty), low[at], high[at])
                right = np.clip((last[0] - g) / (last[1] - h + penalty), low[at], high[at])
                better = g ** 2 / (h + penalty) + (last[0] - g) ** 2 / (last[1] - h + penalty) - whole
                better[(n < least) | (last[2] - n < least) | (monotone[k] * (right - left) < 0)] = -np.inf
                if better.max(initial=-np.inf) > gain:
                    cut = int(better.argmax())
                    gain, where, middle = better[cut], (k, cut), (left[cut] + right[cut]) / 2
            low[[2 * at + 1, 2 * at + 2]], high[[2 * at + 1, 2 * at + 2]] = low[at], high[at]
            if where is None:
                node[rows] = 2 * at + 1  # all rows go left
                continue
            k, cut = where
            out.feature[tree, at], out.border[tree, at] = k, borders[k][cut]
            node[rows] = 2 * at + 1 + (binned[rows, k] > cut)
            if monotone[k]:
                upper, lower = (2 * at + 1, 2 * at + 2) if monotone[k] < 0 else (2 * at + 2, 2 * at + 1)
                low[upper], high[lower] = max(low[upper], middle), min(high[lower], middle)
        for leaf in range(inner, 2 * inner + 1):
            rows = np.flatnonzero(node == leaf)
            value = np.clip(slope[rows].sum() / (bend[rows].sum() + penalty), low[leaf], high[leaf])
            out.leaf[tree, leaf - inner] = rate * value
            total[rows] += rate * value
    return out


def learn(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Trees:
    """Trees for the labelled documents: at most ``most_rows`` of them, chosen by a hash of the id.

    ``labels(doc_id, quality)`` may repeat ids and hold nulls; such labels count once or not at
    all.  Without any label the trees say 0.5 for every text.
    """
    prepare_workers(documents.sparkSession)
    picked = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    rows = (documents.select("doc_id", whole_text().alias("text")).join(F.broadcast(picked), "doc_id")
            .select(F.col("quality").cast("double").alias("quality"), statistics(F.col("text")).alias("s"))
            .select("quality", "s.*").toPandas())
    order = rows.sort_values(list(rows.columns), ignore_index=True)  # the sums then don't depend on the cluster
    return fit_trees(features(order), order.quality.to_numpy(), list(FEATURES.values()))


def verdict(trees: Trees) -> tuple[Column, Column]:
    """From a column ``s`` of statistics: the trees' score, and whether the fixed limits are broken.

    A text has failed with under 50 words, or over half of them in repeated three-word windows.
    """

    @F.arrow_udf(T.DoubleType())
    def score_rows(stats: pa.Array) -> pa.Array:
        return pa.array(trees.score(features(pd.DataFrame({name: stats.field(name).to_numpy() for name in STATISTICS}))))

    failed = (F.col("s.n_words") < 50) | (100 * F.col("s.n_repeat_words") > 50 * F.col("s.n_words"))
    return score_rows("s"), failed


def judge(documents: DataFrame, trees: Trees, least_score: float = 0.5) -> DataFrame:
    """Statistics, score and verdict of every document, by its id.

    Documents that break the fixed limits go, and so do those that the trees give a chance of
    good quality below ``least_score``.  Null text counts as empty; repeated rows are judged alike.
    """
    prepare_workers(documents.sparkSession)
    score, failed = verdict(trees)
    measured = documents.select("doc_id", statistics(whole_text()).alias("s"))
    return measured.select("doc_id", "s.*", score.alias("quality_score"), failed.alias("base_failed")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_score") >= least_score))


def keep_good(documents: DataFrame, trees: Trees, least_score: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that ``judge`` keeps, with all their columns."""
    prepare_workers(documents.sparkSession)
    score, failed = verdict(trees)
    held = documents.select(F.struct("*").alias("row"), statistics(whole_text()).alias("s"))
    return held.where(~failed).where(score >= least_score).select("row.*")
