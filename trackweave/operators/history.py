"""Comparing versions: each fetch of a record with the one before it, and two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackweave.functions import json as J
from trackweave.functions.keys import number_from_file_name
from trackweave.operators import landing as L


def with_previous(rows: DataFrame, keys: list[str], at: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the ``value`` of the row before, among the rows of equal ``keys`` in the order of ``at`` (a time) and ``order``.

    Where there is none it is null, and so are null values; they are best wrapped in a struct.  Rows are
    compared within a day, and a day's first row with the last one of the key's day before, so a key with
    very many rows spreads over tasks by day.
    """
    day, place = F.to_date(at), F.struct(at, *order)
    dated = rows.withColumn("_day", day)
    last = dated.groupBy(*keys, "_day").agg(F.max_by(value, place).alias("_last"))
    before = last.withColumn("_carried", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_day"))).drop("_last")
    within = Window.partitionBy(*keys, "_day").orderBy(at, *order)
    numbered = dated.withColumn("_before", F.lag(value).over(within)).withColumn("_row", F.row_number().over(within))
    return (numbered.join(before, [*keys, "_day"])
            .withColumn(name, F.when(F.col("_row") == 1, F.col("_carried")).otherwise(F.col("_before")))
            .drop("_day", "_before", "_row", "_carried"))


def issue_label_history(issue_docs: DataFrame) -> DataFrame:
    """Every good issue response whose set of labels differs from the issue's response before, with what came and went.

    Only names, not response bodies, are shuffled and sorted.
    """
    good = L.classify(issue_docs, L.ISSUE).where(F.col("reason").isNull() & ~J.has_key(F.col("v"), "pull_request"))
    fetches = (good.select("repo_id", number_from_file_name("file_name").alias("number"), "doc_id", "fetched_at",
                           J.name_list(F.col("v")).alias("labels_after"))
               .where("number is not null").distinct().withColumn("_labels", F.struct("labels_after")))
    compared = with_previous(fetches, ["repo_id", "number"], "fetched_at", ["doc_id"], "_labels", "_earlier").where("_earlier is not null")
    now, before = F.col("labels_after"), F.col("_earlier.labels_after")
    return compared.select("repo_id", "number", "doc_id", "fetched_at", before.alias("labels_before"), "labels_after",
                           F.sort_array(F.array_except(now, before)).alias("added"), F.sort_array(F.array_except(before, now)).alias("removed")
                           ).where((F.size("added") > 0) | (F.size("removed") > 0))


def row_digest(columns: list[str]) -> Column:
    """A digest of the exact values of some columns; null differs from every value."""
    return F.sha2(F.to_json(F.struct(*columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}), 256)


def changed_rows(old: DataFrame, new: DataFrame, key: str, shown: list[str]) -> DataFrame:
    """One row per ``key`` that was 'added', 'removed' or 'changed' from ``old`` to ``new``, with the ``shown`` columns.

    These come from the new version where it has the key.  Both versions have the same columns and
    unique keys.  Digests stand for the rows, so that no wide row is shuffled.
    """
    values = [column for column in new.columns if column != key]
    before, after = (rows.select(key, F.struct(row_digest(values).alias("digest"), *shown).alias(side)) for rows, side in [(old, "_old"), (new, "_new")])
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(F.col("_old.digest") != F.col("_new.digest"), "changed"))
    both = before.join(after, key, "full").select(key, F.coalesce("_new", "_old").alias("row"), change.alias("change"))
    return both.where("change is not null").select(key, *[f"row.{column}" for column in shown], "change")
