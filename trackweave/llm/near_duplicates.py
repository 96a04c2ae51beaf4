"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word shingles.  To
find all fingerprints that differ in at most three bits, each is looked up in 15 tables, and
each table looks at another 32 of the bits.  The bits belong to vectors of a four-dimensional space over
two elements; a table looks at the bits whose vector has an odd product with the table's own.
Three differing bits leave at least one table that looks at none of them, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackweave.llm.common import join_groups, prepare_workers, whole_text
from trackweave.llm.components import connected_components
from trackweave.session import ensure_checkpoint_dir

#: Fingerprints of one table entry that a task compares; fuller entries are divided once more.
CROWD = 8192
#: Hashes whose votes fit in one 16-bit counter.
VOTES = 65_535


def shingle_hashes(text: str, words_per_shingle: int, seed: int = 42) -> Iterable[int]:
    """XXH64 of each run of words, A-Z in lower case; of all words if there are fewer."""
    words = text.encode().lower().split()  # as bytes: only ASCII letters and white space count
    if len(words) > words_per_shingle:
        runs = map(b" ".join, zip(*(words[k:] for k in range(words_per_shingle))))
        return map(xxhash.xxh64_intdigest, runs, repeat(seed))
    return [xxhash.xxh64_intdigest(b" ".join(words), seed)] if words else []


def vote(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fingerprints of texts that have ``counts`` hashes each: a bit is set if it is in over half."""
    used = np.flatnonzero(counts)
    ends = np.cumsum(counts[used])
    starts = np.sort(np.concatenate([np.arange(end - n, end, VOTES) for end, n in zip(ends, counts[used])] or [np.zeros(0, int)]))
    owner = np.searchsorted(ends, starts, side="right")
    prints, lanes = np.zeros(len(used), np.uint64), np.uint64(0x0001000100010001)
    for shift in range(16 if len(used) else 0):  # four bits at a time, 16 apart, in counters of 16 bits
        sums = np.add.reduceat(hashes >> np.uint64(shift) & lanes, starts)
        for lane in range(0, 64, 16):
            votes = np.bincount(owner, weights=(sums >> np.uint64(lane) & np.uint64(0xFFFF)).astype(float), minlength=len(used))
            prints |= (2 * votes > counts[used]).astype(np.uint64) << np.uint64(shift + lane)
    out = np.zeros(len(counts), np.uint64)
    out[used] = prints
    return out


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """The SimHash of a text column as a long; null counts as empty, and no words give 0."""

    @F.arrow_udf(T.LongType())
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        each = [np.fromiter(shingle_hashes(text or "", words_per_shingle), np.uint64) for text in texts.to_pylist()]
        hashes = np.concatenate([*each, np.zeros(0, np.uint64)])
        return pa.array(vote(hashes, np.array([len(h) for h in each], int)).view(np.int64))

    return fingerprint_texts(text)


def covering_masks(vectors: list[int]) -> list[int]:
    """One mask per table, as signed 64-bit numbers; ``vectors`` gives each bit its vector."""
    masks = [sum(1 << bit for bit, vector in enumerate(vectors) if (vector & table).bit_count() % 2) for table in range(1, 16)]
    return [mask - (mask >> 63 << 64) for mask in masks]


TABLES = covering_masks([bit % 16 for bit in range(64)])
#: For entries of each table with many fingerprints: masks over the 32 bits that the table doesn't look at.
INNER_TABLES = [covering_masks([0 if table >> bit & 1 else 1 + (~table & (1 << bit) - 1).bit_count() % 15 for bit in range(64)]) for table in TABLES]


def look_up(rows: DataFrame, name: str, masks: list[Column]) -> DataFrame:
    """``rows`` once per table, with the entry that their fingerprint has there."""
    entries = F.array(*(F.struct(F.lit(table).alias("table"), F.col("print").bitwiseAND(mask).alias("bits"))
                        for table, mask in enumerate(masks)))
    return rows.withColumn(name, F.explode(entries))


def link_entry(prints: np.ndarray, most_bits: int) -> np.ndarray:
    """For each fingerprint the first one that it is linked to through others of the entry."""
    bits = prints.view(np.uint64)  # of signed numbers numpy counts the bits of the absolute value
    leader, open_ = np.arange(len(prints)), np.arange(len(prints))
    while len(open_):
        first, frontier, open_ = open_[0], [open_[0]], open_[1:]
        while frontier and len(open_):
            near = np.bitwise_count(bits[open_] ^ bits[frontier.pop()]) <= most_bits
            leader[open_[near]] = first
            frontier += open_[near].tolist()
            open_ = open_[~near]
    return prints[leader]


def links(prints: DataFrame, most_bits: int = 3, crowd: int = CROWD) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct fingerprints ``print`` within ``most_bits`` bits.

    Each entry gives at most one pair per fingerprint, not all its pairs.  Entries with more than
    ``crowd`` fingerprints are looked up in a second set of tables, which look at half of the other bits.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("15 tables cover differences of at most three bits")
    entries = look_up(prints, "entry", list(map(F.lit, TABLES)))
    sizes = entries.groupBy("entry").count().where("count > 1")
    shared = entries.join(sizes, "entry").withColumn("inner", F.lit(None).cast("struct<table:int,bits:bigint>"))
    inner = [F.array(*map(F.lit, masks))[F.col("entry.table")] for masks in zip(*INNER_TABLES)]  # by the outer table
    crowded = look_up(shared.where(F.col("count") > crowd).drop("inner"), "inner", inner)
    groups = (shared.where(F.col("count") <= crowd).unionByName(crowded)
              .groupBy("entry", "inner").agg(F.collect_list("print").alias("prints")).where("size(prints) > 1"))

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])))
    def link_entries(rows: pa.Array) -> pa.Array:
        values, ends, found = rows.values.to_numpy(), rows.offsets.to_numpy(), []
        for start, end in zip(ends, ends[1:]):
            own = values[start:end]
            leaders = link_entry(own, most_bits)
            found.append([{"a": a, "b": b} for a, b in zip(own[own != leaders].tolist(), leaders[own != leaders].tolist())])
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return groups.select(F.explode(link_entries("prints")).alias("link")).select("link.*").distinct()


def near_duplicate_groups(documents: DataFrame, words_per_shingle: int = 3, most_bits: int = 3, crowd: int = CROWD) -> DataFrame:
    """``doc_id, print, component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``most_bits`` bits, and belong
    together with all that links lead to; the smallest id names the component.  Copies share a
    fingerprint and are handled as one.  Texts without words have fingerprint 0 like any other.
    Every row gives a row, repeated ones too; rows without an id never name a component, unless all are.
    """
    prepare_workers(documents.sparkSession)
    ensure_checkpoint_dir(documents.sparkSession)
    marked = documents.select("doc_id", fingerprint(whole_text(), words_per_shingle).alias("print")).checkpoint()
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    linked = connected_components(links(distinct.select("print"), most_bits, crowd))
    placed = distinct.join(linked.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "component").select("print", "component_id", "n")
    return join_groups(marked, named, "print", "n").select("doc_id", "print", "component_id")
