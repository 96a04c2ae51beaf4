"""Documents drawn so that their words resemble those of a target set.

Every run of words is hashed into one of a fixed number of buckets.  How much more often the
target falls into a bucket than the documents do is the bucket's gain, and a document weighs the
mean gain of its features.  Weights with random noise of the right shape (Gumbel's), sorted from
the top, give a sample without replacement in proportion to the weights.

The order comes from parallel sorting by regular sampling: each run of rows is sorted where it
lies and gives samples at regular distances; these together give the borders of segments of
nearly equal size.  The runs exchange segments, each segment is merged in one task, and the sizes
of the segments before it turn places in a segment into exact ranks.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackweave.llm.common import prepare_workers
from trackweave.session import ensure_checkpoint_dir

#: Rows in a segment, about.
SEGMENT_ROWS = 500_000
#: Letters, digits and all bytes beyond ASCII belong to words; capitals of ASCII become small.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def features(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words in a text and the bucket of every run of 1 to ``longest`` words."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    runs, found = words, [np.fromiter(map(crc32, words), np.int64, len(words))]
    for more in range(1, longest):
        runs = [run + b" " + word for run, word in zip(runs, words[more:])]
        found.append(np.fromiter(map(crc32, runs), np.int64, len(runs)))
    return len(words), np.concatenate(found) % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all rows of ``texts(text)`` fall into each bucket; null holds none."""
    prepare_workers(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(features(text, longest, buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier the target is to fall into each bucket, rounded down."""
    buckets, of_documents, of_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((float(t) + 1) * (of_documents + buckets) / ((float(s) + 1) * (of_target + buckets))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(text: Column, gains: np.ndarray, longest: int = 1) -> Column:
    """A struct of a text's ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down (0 without words)."""
    names = ["n_words", "n_features", "weight"]

    @F.arrow_udf(T.StructType([T.StructField(name, T.LongType(), False) for name in names]))
    def weigh_texts(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            words, found = features(text, longest, len(gains))
            rows.append((words, len(found), int(gains[found].sum()) // max(len(found), 1)))
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in np.array(rows, np.int64).reshape(-1, 3).T], names)

    return weigh_texts(text)


def noise(doc_id: Column, seed: int) -> Column:
    """A thousand times Gumbel noise, rounded down; the same for equal ids."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def ranked(rows: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Add ``rank``, from 1 on: by ``score`` (long), highest first, then by ``doc_id`` (long), null first.

    Rows equal in both keep a fixed order of their own, so ranks have no gaps and no ties.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = rows.checkpoint()
    total = kept.count()
    segments = max(1, -(-total // segment_rows))
    first = F.coalesce("doc_id", F.lit(-(1 << 63)))
    runs = (kept.coalesce(segments).select(F.struct("*").alias("row"), (-F.col("score")).alias("a"), first.alias("b"), F.monotonically_increasing_id().alias("c"))
            .sortWithinPartitions("a", "b", "c").checkpoint())

    def keys(batch: pa.RecordBatch) -> list[tuple[int, int, int]]:
        return list(zip(*(batch[name].to_pylist() for name in "abc")))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = [key for batch in batches for key in keys(batch)]
        picked = [run[len(run) * i // segments] for i in range(segments)] if run else []
        yield pa.RecordBatch.from_arrays([pa.array([key[i] for key in picked], pa.int64()) for i in range(3)], ["a", "b", "c"])

    samples = sorted(map(tuple, runs.select("a", "b", "c").mapInArrow(sample, "a long, b long, c long").collect()))
    borders = [samples[len(samples) * i // segments] for i in range(1, segments)] if samples else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_keys = keys(batch)
            cuts = [0, *(bisect_left(sorted_keys, border) for border in borders), len(sorted_keys)]
            segment = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
            yield pa.RecordBatch.from_arrays([pa.array(segment, pa.int32()), *batch.columns], ["segment", *batch.schema.names])

    types = {field.name: field.dataType for field in runs.schema}
    dealt = runs.mapInArrow(deal, T.StructType([T.StructField("segment", T.IntegerType()), *(T.StructField(n, t) for n, t in types.items())])).checkpoint()
    sizes = dict(dealt.groupBy("segment").count().collect())
    before = np.cumsum([0, *(sizes.get(segment, 0) for segment in range(segments))]).tolist()

    def merge(segment: pa.Table) -> pa.Table:
        order = np.lexsort([segment[name].to_numpy() for name in "cba"])
        rank = before[segment["segment"][0].as_py()] + 1 + np.arange(len(order))
        return pa.table([segment["row"].take(pa.array(order)), pa.array(rank)], ["row", "rank"])

    merged = dealt.groupBy("segment").applyInArrow(merge, T.StructType([T.StructField("row", types["row"]), T.StructField("rank", T.LongType())]))
    return merged.select("row.*", "rank")


def draw(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
         longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, so that they resemble ``target(text)``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``documents(doc_id, text)``; the
    rank is null for rows not drawn.  A null text has no words.  Rows that repeat an id have the
    same noise and are drawn one by one.  An empty target or table of documents is no error.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = documents.select("doc_id", weigh(F.col("text"), gains, longest).alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + noise(F.col("doc_id"), seed)).alias("score")).checkpoint()
    eligible = weighed.where(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    rest = weighed.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked(eligible).withColumn("rank", rank).union(rest).select("doc_id", "n_features", "weight", "score", "rank")
