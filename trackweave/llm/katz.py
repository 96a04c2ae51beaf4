"""Text scores by a Katz back-off model over word pairs.

The probability of a word after another is its Good-Turing discounted count if the pair was seen
in training, else the back-off weight of the first word times the second one's own probability.
Every word's probabilities add up to one exactly, with one place for all words never seen.

Pairs of all documents are dealt out by their first word, packed in arrays.  A partition then
holds all that the model knows of these words, and all places where it is asked for.  First each
partition counts pairs, from which the discounts follow; then the same partitions, read again
from Spark's shuffle files, score the pairs and hand the sums back by document.  First words
that are very frequent are divided over several partitions by the second word, and what these
know of them is added up in between.

A second word's own count is known to every task if the word is frequent.  For all others, each
partition of pairs asks the partitions that hold the counts of words, dealt out by the word.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave.llm.common import prepare_workers, whole_text
from trackweave.session import ensure_checkpoint_dir

END, START = xxhash.xxh64_intdigest(b""), xxhash.xxh64_intdigest(b" ")  # no word is empty or a space
#: Counts up to this are discounted.
DISCOUNTED = 5
#: Pairs packed at once, pairs per partition, and the most frequent words, whose own counts every task knows.
BLOCK, PER_PARTITION, FREQUENT = 4_000_000, 4_000_000, 1 << 18
#: Counts of words dealt out at once.
TOLD = 500_000
#: Partial sums of documents that one task adds up.
DOCS_PER_PARTITION = 50_000
SPREAD, SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)


def word_hashes(text: str) -> np.ndarray:
    """A hash per word, A-Z in lower case, then the end mark."""
    words = text.encode().lower().split()  # as bytes: only ASCII letters and white space count
    words.append(b"")
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def look_up(hashes: np.ndarray, counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Counts of words by sorted hashes; -1 for words that aren't there."""
    if not len(hashes):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
    return np.where(hashes[at] == words, counts[at], -1)


def gathered(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of several parts, sorted by hash."""
    hashes, counts = map(np.concatenate, zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *parts))
    order = np.argsort(hashes)
    return hashes[order], counts[order]


def deal(numbers: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple[int, tuple]]:
    """The arrays' rows that have the same number, by number."""
    order = np.argsort(numbers, kind="stable")
    each, starts = np.unique(numbers[order], return_index=True)
    for number, own in zip(each.tolist(), np.split(order, starts[1:])):
        yield number, tuple(array[own] for array in arrays)


def count_words(documents: DataFrame) -> DataFrame:
    """``word, count`` by the hash of the word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.append(word_hashes(text))
                size += len(held[-1])
                if size >= BLOCK:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return documents.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The words whose count reaches a limit, set so that there are ``most`` of them at most.

    The limit comes from a histogram with eight classes for every doubling of the count.
    """
    size = F.floor(8 * F.log2("count"))
    held, limit = 0, 1 << 20
    classes = counts.groupBy(size.alias("class")).agg(F.count("*").alias("words"))
    for number, words in classes.orderBy(F.desc("class")).collect():  # a few hundred rows at most
        held += words
        if held > most:
            break
        limit = number
    return counts.where(size >= limit)


@dataclass
class Words:
    """What every task knows of single words: totals, and the most frequent words with their counts."""

    total: int
    distinct: int
    hashes: np.ndarray  # sorted
    counts: np.ndarray
    partitions: int

    def known(self, words: np.ndarray) -> np.ndarray:
        """Counts of frequent words; -1 for all others."""
        return look_up(self.hashes, self.counts, words)

    def place(self, keys: np.ndarray) -> np.ndarray:
        """The partition of a key that is spread evenly."""
        return (keys >> SHIFT) * np.uint64(self.partitions) >> SHIFT

    def ways(self, words: np.ndarray) -> np.ndarray:
        """Over how many partitions the pairs that start with a word are dealt out."""
        known = np.where(words == START, self.known(np.array([END], np.uint64))[0], self.known(words))
        return np.maximum(1, known * 4 * self.partitions // max(1, self.total)).astype(np.uint64)

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """A word's probability by its own count, half a count being added to each."""
        return (counts + 0.5) / (self.total + 0.5 * (self.distinct + 1))


def pack_pairs(batches: Iterable[pa.RecordBatch], words: Words) -> Iterator[tuple[int, tuple]]:
    """Pairs of words as arrays, by partition: (first word and way, times), second words, documents."""
    ids, trained, hashes = [], [], []

    def packed() -> Iterator[tuple[int, tuple]]:
        second = np.concatenate(hashes)
        sizes = np.array([len(h) for h in hashes])
        first = np.roll(second, 1)
        first[np.cumsum(sizes) - sizes] = START
        key = (first + second % words.ways(first)) * SPREAD
        order = np.argsort(key, kind="stable")
        key, first, second = key[order], first[order], second[order]
        doc = np.repeat(np.arange(len(ids), dtype=np.uint16), sizes)[order]
        partition = words.place(key)
        ends = np.searchsorted(partition, np.arange(words.partitions + 1, dtype=np.uint64))
        for number in np.flatnonzero(np.diff(ends)).tolist():
            part = slice(ends[number], ends[number + 1])
            runs = np.flatnonzero(np.concatenate([[True], first[part][1:] != first[part][:-1]]))
            times = np.diff(np.append(runs, ends[number + 1] - ends[number])).astype(np.uint32)
            yield number, (first[part][runs], times, second[part], doc[part], np.array(ids), np.array(trained))

    size = 0
    for batch in batches:
        for doc_id, text, held_out in zip(*(column.to_pylist() for column in batch.columns)):
            ids.append(doc_id)
            trained.append(not held_out)
            hashes.append(word_hashes(text))
            size += len(hashes[-1])
            if size >= BLOCK or len(ids) == 1 << 16:
                yield from packed()
                ids, trained, hashes, size = [], [], [], 0
    if ids:
        yield from packed()


class Pairs:
    """The pairs of one partition, counted."""

    def __init__(self, blocks: list[tuple], words: Words, rarer: list[tuple[np.ndarray, np.ndarray]]):
        firsts, times, seconds, docs, ids, trained = zip(*blocks)
        self.first, which = np.unique(np.concatenate(firsts), return_inverse=True)
        self.of_first = np.repeat(which.astype(np.uint32), np.concatenate(times))  # by place in a text
        starts = np.cumsum([0, *map(len, ids)])[:-1]
        self.doc = np.concatenate([doc + np.uint32(start) for doc, start in zip(docs, starts)])
        self.ids = np.concatenate(ids)
        counted = np.concatenate(trained)[self.doc]
        self.first_count = np.bincount(self.of_first, weights=counted, minlength=len(self.first))
        second = np.concatenate(seconds)
        pair = (self.first[self.of_first] * SPREAD ^ second) * SPREAD
        self.order = np.argsort(pair)
        pair = pair[self.order]
        self.new = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
        self.count = np.add.reduceat(counted[self.order].astype(np.int64), self.new)  # by distinct pair
        self.pair_first = self.of_first[self.order[self.new]]
        second = second[self.order[self.new]]
        del pair
        known = words.known(second)
        rare = np.flatnonzero(known < 0)
        known[rare] = np.maximum(0, look_up(*gathered(rarer), second[rare]))
        self.own = words.chance(known)  # the second word's probability where its pair was never seen

    def sums(self) -> np.ndarray:
        """By first word: seen pairs of each discounted count, the sum of higher counts, their second words' own probability."""
        seen, count = self.count > 0, np.minimum(self.count, DISCOUNTED + 1)
        table = np.zeros((len(self.first), DISCOUNTED + 2))
        for r in range(1, DISCOUNTED + 1):
            table[:, r - 1] = np.bincount(self.pair_first[count == r], minlength=len(self.first))
        high = count > DISCOUNTED
        table[:, -2] = np.bincount(self.pair_first[high], weights=self.count[high], minlength=len(self.first))
        table[:, -1] = np.bincount(self.pair_first[seen], weights=self.own[seen], minlength=len(self.first))
        return table


def discounts(of_counts: np.ndarray) -> np.ndarray:
    """Katz's discount for counts 1 to ``DISCOUNTED`` from how many pairs have each count.

    Where these are too few for the estimate to lie between 0 and 1, a pair loses half a count.
    """
    r, n = np.arange(1, DISCOUNTED + 1), np.maximum(of_counts.astype(float), 1e-9)
    tail = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
    found = ((r + 1) * n[1:] / (r * n[:-1]) - tail) / (1 - tail if abs(1 - tail) > 1e-9 else 1e-9)
    return np.where((found > 0) & (found < 1), found, (r - 0.5) / r)


def score_pairs(pairs: Pairs, words: Words, discount: np.ndarray, divided: dict[int, np.ndarray]) -> np.ndarray:
    """By document: tokens, known tokens, base score and score, as far as these pairs go."""
    table, total = pairs.sums(), pairs.first_count.copy()
    for at in np.flatnonzero(words.ways(pairs.first) > 1):
        table[at] = divided[int(pairs.first[at])][:-1]
        total[at] = divided[int(pairs.first[at])][-1]
    held = total + 0.5  # so that something is left for unseen pairs even where nothing is discounted
    r = np.arange(1, DISCOUNTED + 1)
    left = 1 - (table[:, :DISCOUNTED] @ (discount * r) + table[:, -2]) / held
    back_off = np.where(total > 0, left / np.maximum(1 - table[:, -1], 1e-12), 1.0)
    kept = np.append(discount, 1.0)[np.clip(pairs.count, 1, DISCOUNTED + 1) - 1] * pairs.count
    chance = np.where(pairs.count > 0, kept / held[pairs.pair_first], back_off[pairs.pair_first] * pairs.own)
    score = np.empty(len(pairs.order))
    score[pairs.order] = np.repeat(np.log10(chance), np.diff(np.append(pairs.new, len(pairs.order))))
    # A word's own count is that of the pairs it starts; the start mark stands in for the end mark.
    base = np.log10(words.chance(total))
    n = len(pairs.ids)
    return np.column_stack([np.bincount(pairs.doc, minlength=n), np.bincount(pairs.doc, weights=(total > 0)[pairs.of_first], minlength=n),
                            np.bincount(pairs.doc, weights=base[pairs.of_first], minlength=n), np.bincount(pairs.doc, weights=score, minlength=n)])


def add_up(ids: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of sums per id."""
    each, which = np.unique(ids, return_inverse=True)
    return each, np.column_stack([np.bincount(which, weights=column, minlength=len(each)) for column in sums.T])


def score_texts(documents: DataFrame) -> tuple[DataFrame, int]:
    """Scores of all ``documents(doc_id, text, held_out)``, and the number of training tokens.

    The model learns from those not held out.  Columns: ``doc_id, n_tokens, n_known, base_score,
    score``; scores are log10 probabilities, the base score that of the words without their
    neighbours.  Null text counts as empty, and only its end is scored.  Rows that share an id are
    one document whose numbers add up; rows without an id are left out.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    ensure_checkpoint_dir(spark)
    texts = documents.where("doc_id is not null").select("doc_id", whole_text().alias("text"), "held_out")
    counts = count_words(texts.where("not held_out")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = frequent_words(counts).toPandas()
    order = np.argsort(top.word.to_numpy().view(np.uint64))
    n_docs, all_words = texts.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0)) / 6).first()
    shared = spark.sparkContext.broadcast(Words(total, distinct, top.word.to_numpy().view(np.uint64)[order], top["count"].to_numpy()[order],
                                                int(all_words // PER_PARTITION) + 1))
    schema = "partition int, block binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in pack_pairs(batches, shared.value):
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([pickle.dumps(block, 5)], pa.binary())], ["partition", "block"])

    def ask(number: int, rows: Iterable[tuple[int, bytes]]) -> Iterator[tuple[int, tuple]]:
        held = [np.zeros(0, np.uint64)]
        for _, block in rows:
            second = pickle.loads(block)[2]
            held.append(np.unique(second[shared.value.known(second) < 0]))
        asked = np.unique(np.concatenate(held))
        for place, (hashes,) in deal(shared.value.place(asked), asked):
            yield place, (hashes, number)

    def tell(rows: Iterable[tuple[int, int]]) -> Iterator[tuple[int, tuple]]:
        rows = iter(rows)
        while held := list(islice(rows, TOLD)):
            hashes, counted = np.array(held, np.int64).T
            yield from deal(shared.value.place(hashes.view(np.uint64)), hashes.view(np.uint64), counted)

    def answer(rows: Iterable[tuple[int, tuple]]) -> Iterator[tuple[int, tuple]]:
        told, asked = [], []
        for _, (hashes, what) in rows:
            (asked if isinstance(what, int) else told).append((hashes, what))
        known = gathered(told)
        for hashes, number in asked:
            found = look_up(*known, hashes)
            yield number, (hashes[found > 0], found[found > 0])

    def blocks(rows: Iterable[tuple[int, bytes | tuple]]) -> Pairs | None:
        held, rarer = [], []
        for _, block in rows:
            if isinstance(block, tuple):
                rarer.append(block)
            else:
                held.append(pickle.loads(block))
        return Pairs(held, shared.value, rarer) if held else None

    def count_pairs(rows: Iterable[tuple[int, bytes | tuple]]) -> Iterator[tuple[np.ndarray, dict[int, np.ndarray]]]:
        if (pairs := blocks(rows)) is not None:
            often = np.flatnonzero(shared.value.ways(pairs.first) > 1)
            sums = np.column_stack([pairs.sums(), pairs.first_count])[often]
            yield (np.bincount(np.minimum(pairs.count, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2],
                   dict(zip(pairs.first[often].tolist(), sums)))

    def add(one: tuple, other: tuple) -> tuple:
        return one[0] + other[0], {word: one[1].get(word, 0) + other[1].get(word, 0) for word in one[1].keys() | other[1].keys()}

    dealt = texts.mapInArrow(pack, schema).rdd.map(tuple).partitionBy(shared.value.partitions, int)
    asked = dealt.mapPartitionsWithIndex(ask).union(counts.rdd.mapPartitions(tell)).partitionBy(shared.value.partitions, int)
    dealt = dealt.union(asked.mapPartitions(answer).partitionBy(shared.value.partitions, int))  # partition by partition
    of_counts, divided = dealt.mapPartitions(count_pairs).treeAggregate((np.zeros(DISCOUNTED + 1), {}), add, add)
    discount, buckets = discounts(of_counts), int(n_docs // DOCS_PER_PARTITION) + 1

    def score(rows: Iterable[tuple[int, bytes | tuple]]) -> Iterator[tuple[int, tuple]]:
        if (pairs := blocks(rows)) is not None:
            ids, sums = add_up(pairs.ids, score_pairs(pairs, shared.value, discount, divided))
            yield from deal(ids % buckets, ids, sums)

    def gather(rows: Iterable[tuple[int, tuple]]) -> Iterator[tuple]:
        held, size = [(np.zeros(0, np.int64), np.zeros((0, 4)))], 0
        for _, part in rows:
            held.append(part)
            size += len(part[0])
            if size > 20 * DOCS_PER_PARTITION:
                held = [add_up(*map(np.concatenate, zip(*held)))]
                size = 0
        for doc_id, (tokens, known, base, own) in zip(*(column.tolist() for column in add_up(*map(np.concatenate, zip(*held))))):
            yield doc_id, int(tokens), int(known), base, own

    scores = dealt.mapPartitions(score).partitionBy(buckets, int).mapPartitions(gather)
    return spark.createDataFrame(scores, "doc_id long, n_tokens long, n_known long, base_score double, score double"), total
