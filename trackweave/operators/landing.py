"""Landing: classify raw responses, keep the latest good one per key, set aside the rest.

A landed response (a *doc*) is good when its HTTP status is missing or 200 and its
body has the shape its source promises.  Every doc that is not good gets exactly one
reason, tested in a fixed order, so that good docs plus rejected docs are all docs.

The snapshot of a source keeps, per key, the good doc with the latest ``fetched_at``
(ties by the larger ``doc_id``).  The winner is chosen with ``max_by`` in a grouped
aggregate, so exact repeats and row order do not matter, and a hot key (an issue
fetched by every crawl) is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackweave.functions import json as J
from trackweave.functions.keys import number_from_file_name

ISSUE, COMMENT, USER = "issue", "comment", "user"

REASONS = ("status", "empty", "invalid_json", "error_body", "wrong_shape")


def status_ok(status: Column) -> Column:
    return status.isNull() | (status == 200)


def _reason(source: str, status: Column, body: Column, v: Column) -> Column:
    """First reason that makes a doc unusable, or null for a good doc."""
    if source == ISSUE:
        error_body = J.is_object(v) & J.has_key(v, "message") & ~J.has_key(v, "number")
        wrong_shape = ~(J.is_object(v) & J.is_integer(v, "$.number"))
    elif source == USER:
        error_body = J.is_object(v) & J.has_key(v, "message") & ~J.has_key(v, "login")
        wrong_shape = ~(J.is_object(v) & J.non_null(v, "$.login"))
    elif source == COMMENT:
        error_body = J.is_object(v) & J.has_key(v, "message")
        wrong_shape = J.as_array(v).isNull()
    else:
        raise ValueError(f"unknown source {source!r}")
    return (F.when(~status_ok(status), F.lit("status"))
            .when(body.isNull() | body.rlike(r"^\s*$"), F.lit("empty"))
            .when(v.isNull(), F.lit("invalid_json"))
            .when(error_body, F.lit("error_body"))
            .when(wrong_shape, F.lit("wrong_shape")))


def classify(docs: DataFrame, source: str) -> DataFrame:
    """Add ``v`` (the parsed body) and ``reason`` (null for good docs) to landed docs."""
    parsed = docs.withColumn("v", J.parse_once("body"))
    return parsed.withColumn("reason", _reason(source, F.col("status"), F.col("body"), F.col("v")))


def _latest(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per key, the row with the largest (fetched_at, doc_id)."""
    order = F.struct("fetched_at", "doc_id")
    winner = F.max_by(F.struct(*payload), order).alias("w")
    return df.groupBy(*keys).agg(winner).selectExpr(*keys, *[f"w.{c} AS {c}" for c in payload])


def issue_snapshot(issue_docs: DataFrame, content: str | None = "body") -> DataFrame:
    """Current issue snapshot: one good doc per (repo_id, file number).

    Columns repo_id, number, doc_id, fetched_at, file_name and ``content``: the
    body text ("body"), the parsed body ("v") or nothing (None).  ``number`` is the
    file number: all trailing digits of the file name's stem.  Carrying ``v`` lets
    later steps read fields without parsing the text a second time.
    """
    good = (classify(issue_docs, ISSUE).where(F.col("reason").isNull())
            .withColumn("number", number_from_file_name("file_name"))
            .where(F.col("number").isNotNull()))
    payload = ["doc_id", "fetched_at", "file_name"] + ([content] if content else [])
    return _latest(good, ["repo_id", "number"], payload)


def land_issue_docs(issue_docs: DataFrame) -> DataFrame:
    return issue_snapshot(issue_docs).select("repo_id", "number", "doc_id", "fetched_at", "body")


def issue_keys(issue_docs: DataFrame) -> DataFrame:
    """``repo_id, number`` of the snapshot's issues, pull requests set aside, found without shuffling bodies."""
    good = classify(issue_docs, ISSUE).where(F.col("reason").isNull())
    keyed = good.select("repo_id", number_from_file_name("file_name").alias("number"), "doc_id", "fetched_at",
                        J.has_key(F.col("v"), "pull_request").alias("is_pull_request")).where("number is not null")
    return _latest(keyed, ["repo_id", "number"], ["is_pull_request"]).where("not is_pull_request").select("repo_id", "number")


def profile_locations(user_docs: DataFrame) -> DataFrame:
    """The location text of every profile in the snapshot, found without shuffling bodies."""
    good = classify(user_docs, USER).where(F.col("reason").isNull())
    return _latest(good.withColumn("location", J.get(F.col("v"), "$.location", "string")), ["login"], ["location"])


def distinct_docs(docs: DataFrame) -> DataFrame:
    """Each landed response once.  Only those that are repeated, found by their ids, are compared by content."""
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def comment_page_snapshot(comment_docs: DataFrame, parsed: bool = False) -> DataFrame:
    """Current thread-page snapshot: one good doc per (comments_url, page)."""
    good = classify(comment_docs, COMMENT).where(F.col("reason").isNull())
    content = "v" if parsed else "body"
    return _latest(good, ["comments_url", "page"], ["repo_id", "doc_id", "fetched_at", content]).select(
        "repo_id", "comments_url", "page", "doc_id", "fetched_at", content)


def comment_page_sizes(comment_docs: DataFrame) -> DataFrame:
    """Comments on each page of the thread-page snapshot, found without shuffling the pages' text."""
    good = classify(comment_docs, COMMENT).where(F.col("reason").isNull())
    return _latest(good.withColumn("n", F.size(J.as_array(F.col("v")))), ["comments_url", "page"], ["n"])


def land_comment_docs(comment_docs: DataFrame) -> DataFrame:
    return comment_page_snapshot(comment_docs)


def profile_snapshot(user_docs: DataFrame, parsed: bool = False) -> DataFrame:
    """Current profile snapshot: one good doc per login (compared exactly)."""
    good = classify(user_docs, USER).where(F.col("reason").isNull())
    return _latest(good, ["login"], ["doc_id", "fetched_at", "v" if parsed else "body"])


def land_user_docs(user_docs: DataFrame) -> DataFrame:
    return profile_snapshot(user_docs)


def parsed_body(df: DataFrame) -> Column:
    """The parsed body of a snapshot: its ``v`` column, or the parse of ``body``."""
    return F.col("v") if "v" in df.columns else J.parse("body")


def rejected(docs: DataFrame, source: str) -> DataFrame:
    """Rejected docs of one source: source, doc_id, fetched_at, status, reason."""
    out = (classify(docs, source).where(F.col("reason").isNotNull())
           .select("doc_id", "fetched_at", "status", "reason"))
    # Exact repeats share their doc_id; they are removed after the body is dropped.
    out = out.distinct()
    return out.select(F.lit(source).alias("source"), "doc_id", "fetched_at", "status", "reason")


def quarantine_error_docs(issue_docs: DataFrame, comment_docs: DataFrame,
                          user_docs: DataFrame) -> DataFrame:
    """Every unusable landed response of the three sources, with the reason."""
    return (rejected(issue_docs, ISSUE)
            .unionByName(rejected(comment_docs, COMMENT))
            .unionByName(rejected(user_docs, USER)))


def parse_issue_docs(issue_docs: DataFrame) -> DataFrame:
    """One row per issue doc with ``ok`` and, when ok, the main fields of the body."""
    c = classify(issue_docs, ISSUE)
    ok = F.col("reason").isNull()

    def when_ok(col: Column) -> Column:
        return F.when(ok, col)

    v = F.col("v")
    out = c.select(
        "doc_id", "file_name", ok.alias("ok"),
        when_ok(J.get(v, "$.number", "bigint")).alias("number"),
        when_ok(J.get(v, "$.id", "bigint")).alias("issue_id"),
        when_ok(J.get(v, "$.title", "string")).alias("title"),
        when_ok(J.get(v, "$.state", "string")).alias("state"),
        when_ok(J.get(v, "$.user.login", "string")).alias("user_login"),
        when_ok(J.get(v, "$.created_at", "timestamp")).alias("created_at"),
        when_ok(J.has_key(v, "pull_request")).alias("has_pull_request"),
        when_ok(F.coalesce(F.size(J.as_array(J.get(v, "$.labels", "variant"))), F.lit(0))).alias("n_labels"),
    )
    return out.distinct()


def explode_comment_pages(comment_docs: DataFrame) -> DataFrame:
    """Every element of every good thread page (all fetches, not only the snapshot)."""
    good = classify(comment_docs, COMMENT).where(F.col("reason").isNull())
    rows = good.select("doc_id", "comments_url", "page",
                       F.posexplode(J.as_array(F.col("v"))).alias("position", "e"))
    e = F.col("e")
    out = rows.select(
        "doc_id", "comments_url", "page", F.col("position").cast("int").alias("position"),
        J.get(e, "$.id", "bigint").alias("comment_id"),
        J.get(e, "$.html_url", "string").alias("html_url"),
        J.get(e, "$.user.login", "string").alias("user_login"),
        J.get(e, "$.created_at", "timestamp").alias("created_at"),
    )
    return out.distinct()
