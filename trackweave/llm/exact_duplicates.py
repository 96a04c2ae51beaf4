"""Exact duplicates by progressive refinement.

Texts are equal when they are identical after all ASCII white space is deleted.  Documents are
grouped by the length of that text, then by a hash of its beginning, and only those that still
share a group have their whole text hashed.  Each step counts groups before anything is joined,
and the few very large groups are sent to their rows, not the rows to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackweave.llm.common import ASCII_SPACE, join_groups, whole_text
from trackweave.session import ensure_checkpoint_dir

#: Characters of the normalised text that the second step looks at.
PREFIX = 256


def without_space(text: Column) -> Column:
    """The text without its ASCII white space."""
    return F.translate(text, ASCII_SPACE, "")


def shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys occur more than once."""
    often = rows.groupBy(*keys).count().where("count > 1").select(*keys)
    return rows.join(often, keys, "left_semi")


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per document that has equal ones: ``doc_id, keep_id, group_size``.

    Of equal texts the one with the most characters as written stays, then the smallest id.  Null
    text counts as empty.  Every row counts, so a repeated row makes a group with itself.  Rows
    without an id are left out.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    bare = without_space(F.col("text"))
    sketches = (documents.select("doc_id", whole_text().alias("text"))
                .select("doc_id", F.length(bare).alias("size"), F.xxhash64(F.substring(bare, 1, PREFIX)).alias("prefix"))
                .checkpoint())
    close = shared(shared(sketches, ["size"]), ["size", "prefix"]).select("doc_id").distinct()
    hashed = (documents.join(close, "doc_id", "left_semi").select("doc_id", whole_text().alias("text"))
              .select("doc_id", F.length("text").alias("chars"), F.sha2(bare, 256).alias("digest"))
              .checkpoint())
    first = F.max_by("doc_id", F.struct("chars", -F.col("doc_id")))
    groups = hashed.groupBy("digest").agg(first.alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return join_groups(hashed, groups, "digest", "group_size").select("doc_id", "keep_id", "group_size").distinct()
