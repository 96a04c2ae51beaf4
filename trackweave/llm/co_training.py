"""A quality classifier from two views that teach each other.

One view is what a text says, its words and their shape; the other is what is known about the
page, its source, language and length.  Both learn from labelled documents.  Then, in rounds,
each labels the unlabelled documents of which it is sure, and the other view learns from these
labels too.  All documents take part in that: Spark scores them and adds up, by feature, what
the labels say, so that a view learns from sums of any number of documents.  At the end each view is calibrated on labelled documents kept aside, and the two
are combined into one probability for every document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackweave.llm.common import BoundedCache, prepare_workers, whole_text
from trackweave.session import ensure_checkpoint_dir

#: Weights of a view; features are hashed to so many.
SLOTS = 1 << 18
WORDS = 400_000
ROUNDS, SURE = 3, 0.97


def slot(feature: bytes) -> int:
    return xxhash.xxh64_intdigest(feature) % SLOTS


def text_features(text: str) -> set[bytes]:
    """Distinct words in lower case, and marks for how much is shouted, repeated or full of signs."""
    words = text.encode().split()
    n = max(1, len(words))
    shares = {"upper": sum(map(bytes.isupper, words)), "same": sum(a == b for a, b in zip(words, words[1:])),
              "signs": sum(map(text.count, "#*$%&|<>!")), "distinct": len(set(words))}
    return set(text.encode().lower().split()) | {f" {name} {min(9, 10 * count // n)}".encode() for name, count in shares.items()}


def page_features(source: str | None, lang: str | None, n_chars: int | None) -> set[bytes]:
    """Source, language and order of length; what is missing is a feature of its own."""
    size = None if n_chars is None else max(0, n_chars).bit_length()
    return {f"source {source}".encode(), f"lang {lang}".encode(), f"size {size}".encode(), f"lang {lang} size {size}".encode()}


@dataclass
class View:
    """A logistic regression over the presence of hashed features, with its calibration."""

    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def raw(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[row].sum() for row in rows]) + self.weights[SLOTS]

    def chance(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.raw(rows) + self.shift, -30, 30)))


@dataclass
class Lesson:
    """Sums by feature over the documents that the other view has labelled; the last slot counts every document.

    The view's loss on these documents is held as a parabola around the weights it had then: its
    slope there, and a bend that is steep enough for the loss to stay below.
    """

    weights: np.ndarray
    in_good: np.ndarray
    in_all: np.ndarray
    slope: np.ndarray
    bend: np.ndarray


def lesson_sums(view: View, flat: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """A row of sums for each field of a lesson but the first; ``owner`` has the document of each feature."""
    n = len(labels)
    flat, owner = np.append(flat, np.full(n, SLOTS)), np.append(owner, np.arange(n))
    weights = view.weights[flat]
    error = 1 / (1 + np.exp(-np.clip(np.bincount(owner, weights=weights, minlength=n), -30, 30))) - labels
    error = np.rint(error * 2 ** 20) / 2 ** 20  # so that sums are exact, in whatever order they are made
    bend = (1 + np.bincount(owner, weights=weights != 0, minlength=n)) / 4
    return np.stack([np.bincount(flat, weights=each[owner], minlength=SLOTS + 1) for each in (labels, np.ones(n), error, bend)])


def telling(in_good: np.ndarray, in_all: np.ndarray, least_rows: int = 5, least_z: float = 4.0) -> np.ndarray:
    """Which features are clearly more frequent among good or among bad rows; the others are noise."""
    good, bad = max(1.0, in_good[SLOTS]), max(1.0, in_all[SLOTS] - in_good[SLOTS])
    share = np.clip(in_all / (good + bad), 1e-9, 1 - 1e-9)
    z = (in_good / good - (in_all - in_good) / bad) / np.sqrt(share * (1 - share) * (1 / good + 1 / bad))
    return (in_all >= least_rows) & (np.abs(z) >= least_z)


def fit_view(rows: list[np.ndarray], y: np.ndarray, lesson: Lesson | None = None, steps: int = 300, rate: float = 0.3, penalty: float = 1e-4) -> View:
    """Weights of the telling features, by gradient steps that shrink with what a feature has seen."""
    weights = np.zeros(SLOTS + 1)
    if not len(rows):
        return View(weights)
    lesson = lesson or Lesson(*np.zeros((5, SLOTS + 1)))
    flat, owner = np.concatenate(rows).astype(np.int64), np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    in_good, in_all = np.bincount(flat, weights=y[owner], minlength=SLOTS + 1), np.bincount(flat, minlength=SLOTS + 1)
    in_good[SLOTS], in_all[SLOTS] = y.sum(), len(y)
    used = telling(in_good + lesson.in_good, in_all + lesson.in_all)
    used[SLOTS] = True  # the last slot is the bias, for all rows
    slots, n = np.flatnonzero(used), len(y) + lesson.in_all[SLOTS]
    flat, owner = np.searchsorted(slots, flat[used[flat]]), owner[used[flat]]
    start, slope_there, bend = lesson.weights[slots], lesson.slope[slots], lesson.bend[slots]
    own, seen = np.zeros(len(slots)), np.full(len(slots), 1e-8)
    for _ in range(steps):
        total = np.bincount(owner, weights=own[flat], minlength=len(y)) + own[-1]
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - y
        slope = np.bincount(flat, weights=error[owner], minlength=len(slots))
        slope[-1] = error.sum()
        slope = (slope + slope_there + bend * (own - start)) / n
        slope[:-1] += penalty * own[:-1]
        seen += slope ** 2
        own -= rate * slope / np.sqrt(seen)
    weights[slots] = own
    return View(weights)


def calibrate(view: View, rows: list[np.ndarray], y: np.ndarray) -> None:
    """Fit scale and shift on documents that the view hasn't learnt from, by Newton steps."""
    if len(set(y.tolist())) < 2:
        return
    x = np.column_stack([view.raw(rows), np.ones(len(rows))])
    at = np.array([0.0, math.log(y.mean() / (1 - y.mean()))])
    ridge = np.diag([1e-2, 1e-2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ at)
    view.scale, view.shift = max(0.0, float(at[0])), float(at[1])


@dataclass
class Classifier:
    text: View
    page: View
    prior: float

    def combine(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Both views' evidence on top of the share of good documents, which each view contains."""
        odds = [np.log(p / (1 - p)) for p in (np.clip(text, 1e-9, 1 - 1e-9), np.clip(page, 1e-9, 1 - 1e-9), np.array(self.prior))]
        return 1 / (1 + np.exp(-(odds[0] + odds[1] - odds[2])))


def co_train(texts: list[np.ndarray], pages: list[np.ndarray], y: np.ndarray, teach: Callable[[list[View]], list[Lesson]], rounds: int = ROUNDS) -> Classifier:
    """Learn from labelled rows of both views, and from what ``teach`` makes of all other documents."""
    aside = np.arange(len(y)) % 5 == 0
    prior = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    lessons: list[Lesson | None] = [None, None]
    for turn in range(rounds + 1):
        fitted = []
        for rows, lesson in zip((texts, pages), lessons):
            view = fit_view([row for row, kept in zip(rows, aside) if not kept], y[~aside], lesson)
            calibrate(view, [row for row, kept in zip(rows, aside) if kept], y[aside])
            fitted.append(view)
        if turn < rounds and len(y):
            lessons = teach(fitted)
    return Classifier(*fitted, prior)


def lessons_from(others: DataFrame, views: list[View], sure: float = SURE) -> list[Lesson]:
    """What each view learns from all documents ``others(text_slots, page_slots)`` of which the other view is sure."""
    shared = others.sparkSession.sparkContext.broadcast(views)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 4, SLOTS + 1))
        for batch in batches:
            n, features, chances = batch.num_rows, [], []
            for view, column in zip(shared.value, batch.columns):
                flat, owner = column.flatten().to_numpy().astype(np.int64), np.repeat(np.arange(n), np.diff(column.offsets.to_numpy()))
                raw = np.bincount(owner, weights=view.weights[flat], minlength=n) + view.weights[SLOTS]
                features.append((flat, owner))
                chances.append(1 / (1 + np.exp(-np.clip(view.scale * raw + view.shift, -30, 30))))
            for number, (flat, owner) in enumerate(features):
                other = chances[1 - number]
                certain = (other >= sure) | (other <= 1 - sure)
                taken, place = certain[owner], np.cumsum(certain) - 1
                sums[number] += lesson_sums(shared.value[number], flat[taken], place[owner[taken]], (other[certain] > 0.5).astype(float))
        for number, each in enumerate(sums):
            slots = np.flatnonzero(each[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slots), number), pa.int32()), pa.array(slots, pa.int32()), *map(pa.array, each[:, slots])],
                                             ["view", "slot", "in_good", "in_all", "slope", "bend"])

    names = ["in_good", "in_all", "slope", "bend"]
    found = (others.select("text_slots", "page_slots").mapInArrow(add_up, "view int, slot int, in_good double, in_all double, slope double, bend double")
             .groupBy("view", "slot").agg(*(F.sum(name).alias(name) for name in names)).toPandas())  # at most a row per slot and view
    lessons = []
    for number, view in enumerate(views):
        own, sums = found[found["view"] == number], np.zeros((4, SLOTS + 1))
        sums[:, own["slot"].to_numpy()] = own[names].to_numpy().T
        lessons.append(Lesson(view.weights, *sums))
    return lessons


def learn(documents: DataFrame, labels: DataFrame, most_labelled: int = 8000) -> Classifier:
    """Learn from the labels of at most so many documents, picked by a hash of their ids, and from all other documents.

    A document is good if its quality is 1 and it isn't toxic.  Labels without id or quality
    don't count; of repeated ones the worst counts.  Without labels every score is a half.
    """
    prepare_workers(documents.sparkSession)
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text", "source", "lang", "n_chars")
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    judged = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(good).alias("good"))
    picked = judged.join(documents.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled).checkpoint()

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def text_slots(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(map(slot, text_features(text)))) for text in texts.to_pylist()], pa.list_(pa.int32()))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def page_slots(sources: pa.Array, langs: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([sorted(set(map(slot, page_features(*row)))) for row in zip(*(column.to_pylist() for column in (sources, langs, sizes)))], pa.list_(pa.int32()))

    slots = [text_slots(whole_text()).alias("text_slots"), page_slots("source", "lang", F.col("n_chars").cast("long")).alias("page_slots")]
    few = F.broadcast(picked)  # at most most_labelled rows
    found = documents.join(few, "doc_id").select("doc_id", "good", *slots).toPandas().sort_values("doc_id", ignore_index=True)
    found = found.iloc[np.argsort([xxhash.xxh64_intdigest(str(i)) for i in found.doc_id], kind="stable")] if len(found) else found
    others = documents.where("doc_id is not null").join(few, "doc_id", "left_anti").select(*slots)
    others = others.checkpoint() if len(found) else others  # every round reads them again
    return co_train(list(found.text_slots), list(found.page_slots), found.good.to_numpy(float), lambda views: lessons_from(others, views))


def score(documents: DataFrame, classifier: Classifier, least: float = 0.5) -> DataFrame:
    """``doc_id, text_score, page_score, score, kept`` for every row; null text counts as empty."""
    spark = documents.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(classifier)
    kind = T.StructType([T.StructField(name, T.DoubleType()) for name in ("text_score", "page_score", "score")])

    @F.arrow_udf(kind)
    def score_rows(texts: pa.Array, sources: pa.Array, langs: pa.Array, sizes: pa.Array) -> pa.Array:
        model = shared.value
        chances = []
        for view, rows in ((model.text, map(text_features, texts.to_pylist())),
                           (model.page, map(page_features, sources.to_pylist(), langs.to_pylist(), sizes.to_pylist()))):
            if not hasattr(view, "weight_of"):
                view.weight_of = BoundedCache(lambda feature, weights=view.weights: float(weights[slot(feature)]), WORDS)
            raw = np.array([math.fsum(map(view.weight_of.__getitem__, row)) for row in rows]) + view.weights[SLOTS]
            chances.append(1 / (1 + np.exp(-np.clip(view.scale * raw + view.shift, -30, 30))))
        return pa.StructArray.from_arrays([pa.array(x, pa.float64()) for x in (*chances, model.combine(*chances))], kind.names)

    scores = documents.select("doc_id", score_rows(whole_text(), F.col("source"), F.col("lang"), F.col("n_chars").cast("long")).alias("s"))
    return scores.select("doc_id", "s.*", (F.col("s.score") >= least).alias("kept"))
