"""State that is kept between runs: the stored issue snapshot and the ids given to issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave.operators.ordinals import dense_index
from trackweave.sources import tables

KEYS = ["repo_id", "number"]


def merge_refetches(stored: DataFrame, refetched: DataFrame, path: str) -> DataFrame:
    """Merge a later crawl's snapshot into the stored one, written to a new ``path`` as one JSON document per issue.

    A refetched document counts only if it is later than the stored one, by fetch time and then doc id,
    so older answers and repeats change nothing.  ``change`` tells what became of each document:
    'replaced', 'added' or 'kept'.  The stored snapshot is only read.  Which documents are later is
    found by their keys and times; stored texts are not compared.
    """
    known = stored.select(*KEYS, F.struct("fetched_at", "doc_id").alias("_known"))
    later = refetched.join(known, KEYS, "left").where(F.col("_known").isNull() | (F.struct("fetched_at", "doc_id") > F.col("_known")))
    fresh = later.withColumn("change", F.when(F.col("_known").isNull(), "added").otherwise("replaced")).drop("_known")
    return tables.write_keyed_snapshot(stored.withColumn("change", F.lit("kept")), fresh, KEYS, path)


ENTITY_IDS = "repo_id bigint, number bigint, entity_id bigint"


def stable_entity_ids(issues: DataFrame, key_dir: str) -> DataFrame:
    """Give every issue that the key table at ``key_dir`` lacks the next free id; return the whole key table.

    New issues are taken by repository and number.  Ids given once stay, also for issues that are gone.
    Each run adds one version with its new keys only; one run at a time may write to a key table.
    """
    spark = issues.sparkSession
    known = tables.read_log(spark, key_dir, ENTITY_IDS)
    last = known.agg(F.max("entity_id").alias("id"), F.max("v").alias("version")).first()
    numbered = dense_index(issues.select(*KEYS).distinct().join(known, KEYS, "left_anti"), KEYS, "entity_id")
    if not numbered.isEmpty():
        first_free = 0 if last.id is None else last.id + 1
        fresh = numbered.select(*KEYS, (F.col("entity_id") + first_free).alias("entity_id"))
        tables.write_version(fresh, key_dir, (last.version or 0) + 1)
    return tables.read_log(spark, key_dir, ENTITY_IDS).drop("v")
