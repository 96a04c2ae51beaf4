"""Incremental update of the snapshots, entity tables and per-issue summary.

Each run reads only the docs landed after the last processed doc ids, merges them
into keyed version logs (see :mod:`trackweave.sources.tables`) and recomputes
summary rows only for the issues the new docs can affect:

* issues whose winning issue doc changed;
* issues that gain or lose comments because a page of their thread changed;
* issues authored or commented by a user whose profile changed.

The result equals a full rebuild over all docs.  Deleted rows are written as
tombstones (``_gone`` true) so that a newer version can remove an older row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.constants import REACTION_KEYS
from trackweave.functions.keys import number_from_html_url
from trackweave.operators import entities as E
from trackweave.operators import landing as L
from trackweave.operators import wide as W
from trackweave.sources import landing as src
from trackweave.sources.tables import current_one, of_keys, read_log, write_version

ISSUE_SNAP = "repo_id bigint, number bigint, doc_id bigint, fetched_at timestamp, body string, file_name string"
PAGE_SNAP = "comments_url string, page int, repo_id bigint, doc_id bigint, fetched_at timestamp, body string"
PROFILE_SNAP = "login string, doc_id bigint, fetched_at timestamp, body string"


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _merge_snapshot(spark, log_dir, schema, keys, new_good, version):
    """Merge new good docs into a keyed snapshot log; return the winners that changed.

    Only keys and fetch times of the log are read: a new doc changes its key unless the log
    has one at least as late.
    """
    # Versions at or above this one belong to an earlier attempt of the same run.
    log = read_log(spark, log_dir, schema).where(F.col("v") < F.lit(version))
    order = ["fetched_at", "doc_id"]
    payload = [c for c in _cols(schema) if c not in keys]
    win = new_good.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("w"))
    winners = win.select(*keys, *[F.col(f"w.{c}").alias(c) for c in payload])
    known = log.select(*[F.col(c).alias(f"_known_{c}") for c in keys + order])
    same_key = [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in keys]
    as_late = F.struct(*[F.col(f"_known_{c}").alias(c) for c in order]) >= F.struct(*order)
    return _written(winners.join(known, reduce(and_, same_key) & as_late, "left_anti"), log_dir, version)


def _written(rows: DataFrame, log_dir: str, version: int) -> DataFrame:
    """Write ``rows`` as a version of a log and return them read back, so that later steps don't compute them again."""
    write_version(rows, log_dir, version)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{log_dir}/v={version}")


class IncrementalState:
    """Folders of the version logs kept between runs."""

    def __init__(self, state_dir: str):
        d = state_dir.rstrip("/")
        self.issue_snap = f"{d}/issue_snapshot"
        self.page_snap = f"{d}/page_snapshot"
        self.profile_snap = f"{d}/profile_snapshot"
        self.threads = f"{d}/thread_comments"
        self.users = f"{d}/user_table"
        self.issues = f"{d}/issue_table"
        self.summary = f"{d}/issue_summary"
        self.affected = f"{d}/affected_keys"
        self.marks = f"{d}/last_doc_ids"


ISSUE_ROW = ", ".join(f"{c} {t}" for c, t in [
    ("repo_id", "bigint"), ("number", "bigint"), ("title", "string"), ("issue_text", "string"),
    ("issue_user_login", "string"), ("author_association", "string"), ("label_names", "array<string>"),
    ("issue_created_at", "timestamp"), ("issue_updated_at", "timestamp")]
    + [(c, "bigint") for c in W.ISSUE_COUNTERS] + [("n_comments", "bigint"), ("_gone", "boolean")])


def _tombstoned(rows: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` plus a tombstone for each key of ``keys_df`` that has no row."""
    found = rows.withColumn("_gone", F.lit(False)).join(keys_df.select(*keys), keys, "full_outer")
    return found.select(*rows.columns, F.coalesce("_gone", F.lit(True)).alias("_gone"))


def _live(log: DataFrame, keys: list[str]) -> DataFrame:
    return current_one(log, keys).where(~F.col("_gone")).drop("_gone", "v")


THREAD_ROW = "comments_url string, " + ", ".join(
    f"{c} {t}" for c, t in [("repo_id", "bigint"), ("comment_id", "bigint"), ("number", "bigint"),
                            ("comment_text", "string"), ("comment_user_login", "string"),
                            ("comment_created_at", "timestamp"), ("comment_updated_at", "timestamp")]
    + [(c, "bigint") for c in W.COMMENT_COUNTERS]
    + [("fetched_at", "timestamp"), ("doc_id", "bigint"), ("position", "int"), ("_gone", "boolean")])


def _cols(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def merge_issues(spark, s: IncrementalState, issue_docs: DataFrame, version: int) -> DataFrame:
    """Merge issue docs; write changed issue rows; return the changed keys."""
    igood = (L.classify(issue_docs, L.ISSUE).where(F.col("reason").isNull())
             .withColumn("number", L.number_from_file_name("file_name"))
             .where(F.col("number").isNotNull()))
    changed_issues = _merge_snapshot(spark, s.issue_snap, ISSUE_SNAP, ["repo_id", "number"], igood, version)
    ikeys = changed_issues.select("repo_id", "number")
    issue_rows = _tombstoned(E.parse_issues(changed_issues), ikeys, ["repo_id", "number"])
    write_version(issue_rows.select(*_cols(ISSUE_ROW)), s.issues, version)
    return ikeys


def merge_threads(spark, s: IncrementalState, comment_docs: DataFrame, version: int):
    """Merge thread pages; rebuild the comment sets of touched threads.

    Returns (old comment rows, new comment rows) of the touched threads.
    """
    cgood = L.classify(comment_docs, L.COMMENT).where(F.col("reason").isNull())
    changed_pages = _merge_snapshot(spark, s.page_snap, PAGE_SNAP, ["comments_url", "page"], cgood, version)
    threads = changed_pages.select("comments_url").distinct()
    old_log = read_log(spark, s.threads, THREAD_ROW).where(F.col("v") < F.lit(version))
    old_sets = _live(of_keys(old_log, threads), ["comments_url", "comment_id"])
    page_log = read_log(spark, s.page_snap, PAGE_SNAP).where(F.col("v") <= F.lit(version))
    pages_now = current_one(of_keys(page_log, threads), ["comments_url", "page"])
    thread_rows = _tombstoned(_thread_comments(pages_now), old_sets, ["comments_url", "comment_id"])
    written = _written(thread_rows.select(*_cols(THREAD_ROW)), s.threads, version)
    return old_sets, written.where(~F.col("_gone"))


def affected_keys(s: IncrementalState, old_sets: DataFrame, new_sets: DataFrame, keys: list[str], version: int) -> DataFrame:
    """The distinct ``keys``, none of them null, of the comments that touched threads had or have; kept in the state."""
    rows = old_sets.select(*keys).unionByName(new_sets.select(*keys)).dropna().distinct()
    return _written(rows, s.affected, version)


def current_comments(spark, s: IncrementalState, keys: DataFrame | None = None,
                     columns: tuple[str, ...] = E.COMMENT_COLUMNS) -> DataFrame:
    """The comment table, or those ``columns`` of it, from the live thread comment sets.

    With ``keys`` (columns named as in the comment rows, e.g. repo_id and number, or
    comment_user_login), only comment ids that have a logged row matching the keys in some
    version are resolved, so a run touches the comments of the affected issues or users
    instead of de-duplicating the whole log.  Callers filter the result by the
    keys again, since a comment's current row decides.
    """
    log = read_log(spark, s.threads, THREAD_ROW)
    if keys is not None:
        ids = log.join(keys, list(keys.columns), "left_semi").select("comment_id").distinct()
        log = log.join(ids, "comment_id", "left_semi")
    return _dedupe_comments(_live(log, ["comments_url", "comment_id"]), columns)


def merge_profiles(spark, s: IncrementalState, user_docs: DataFrame, gazetteer: DataFrame, version: int):
    """Merge profile docs; write the user rows of changed profiles, keyed by the login asked for.

    Returns (user log, logins whose user row changed).  The login in a profile's body can
    differ from the one asked for and from its previous one, so the logins include those
    that the changed profiles had in any earlier version.
    """
    ugood = L.classify(user_docs, L.USER).where(F.col("reason").isNull())
    changed_profiles = _merge_snapshot(spark, s.profile_snap, PROFILE_SNAP, ["login"], ugood, version)
    user_rows = E.user_table(changed_profiles, gazetteer, keep=("login",))
    write_version(user_rows, s.users, version)
    log = read_log(spark, s.users, _ddl(user_rows)).where(F.col("v") <= F.lit(version))
    return log, of_keys(log, changed_profiles.select("login")).select("user_login").distinct()


#: What the summary needs of a comment; its text is left where it is.
SUMMED_COLUMNS = ("repo_id", "number", "comment_id", "comment_user_login", "comment_created_at", "comment_reactions_total_count")


def update(spark: SparkSession, state_dir: str, issue_docs: DataFrame, comment_docs: DataFrame,
           user_docs: DataFrame, gazetteer: DataFrame, version: int) -> DataFrame:
    """Merge new docs into the state at ``state_dir`` as ``version``; return the current summary."""
    s = IncrementalState(state_dir)
    ikeys = merge_issues(spark, s, issue_docs, version)
    old_sets, new_sets = merge_threads(spark, s, comment_docs, version)
    touched_by_comments = old_sets.select(*W.ISSUE_KEYS).unionByName(new_sets.select(*W.ISSUE_KEYS))
    user_log, changed_logins = merge_profiles(spark, s, user_docs, gazetteer, version)

    # Issues whose summary row can change.  Any logged version of an issue or comment may name
    # a changed login: a few issues too many are recomputed, but no log is ranked for it.
    issue_log, thread_log = read_log(spark, s.issues, ISSUE_ROW), read_log(spark, s.threads, THREAD_ROW)
    by_author = of_keys(issue_log, changed_logins.toDF("issue_user_login")).select(*W.ISSUE_KEYS)
    by_commenter = of_keys(thread_log, changed_logins.toDF("comment_user_login")).select(*W.ISSUE_KEYS)
    affected = _written(ikeys.unionByName(touched_by_comments).unionByName(by_author).unionByName(by_commenter)
                        .where(F.col("number").isNotNull()).distinct(), s.affected, version)

    issues_now = _live(of_keys(issue_log, affected), W.ISSUE_KEYS)
    comments_now = current_comments(spark, s, affected, SUMMED_COLUMNS).join(affected, W.ISSUE_KEYS, "left_semi")
    users_now = current_one(user_log, ["login"]).drop("login", "v")
    summary_rows = _tombstoned(W.issue_summary(issues_now, comments_now, users_now), affected, W.ISSUE_KEYS)
    write_version(summary_rows, s.summary, version)
    return _live(read_log(spark, s.summary, _ddl(summary_rows)), W.ISSUE_KEYS)


def _thread_comments(pages: DataFrame) -> DataFrame:
    """Comment rows of the given pages, one per (comments_url, comment_id), latest fetch first."""
    flat = E.comment_rows(pages.drop("v"), keep=("comments_url",)).select(
        "comments_url", "repo_id", F.col("o.id").alias("comment_id"),
        number_from_html_url(F.col("o.html_url")).alias("number"),
        F.col("o.body").alias("comment_text"), F.col("o.user.login").alias("comment_user_login"),
        F.col("o.created_at").alias("comment_created_at"), F.col("o.updated_at").alias("comment_updated_at"),
        *[F.col("o.reactions").getField(k).alias(f"comment_reactions_{sfx}") for k, sfx in REACTION_KEYS],
        "fetched_at", "doc_id", "position")
    payload = [c for c in flat.columns if c not in ("comments_url", "comment_id")]
    win = flat.groupBy("comments_url", "comment_id").agg(
        F.max_by(F.struct(*payload), F.struct("fetched_at", "doc_id", "position")).alias("w"))
    return win.select("comments_url", "comment_id", *[F.col(f"w.{c}").alias(c) for c in payload])


def _dedupe_comments(thread_rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The comment table from thread comment sets: one row per comment id, latest fetch wins."""
    payload = [c for c in columns if c != "comment_id"]
    win = thread_rows.groupBy("comment_id").agg(
        F.max_by(F.struct(*payload), F.struct("fetched_at", "doc_id", "position")).alias("w"))
    return win.select(*[F.col(f"w.{c}").alias(c) if c != "comment_id" else F.col(c) for c in columns])


def last_doc_ids(docs: dict[str, DataFrame]) -> DataFrame:
    """The largest doc_id of each landing table: (landing_table, last_doc_id)."""
    parts = [d.agg(F.max("doc_id").alias("last_doc_id")).select(F.lit(n).alias("landing_table"), "last_doc_id")
             for n, d in docs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MARKS = "landing_table string, last_doc_id bigint"


def run_increment(spark: SparkSession, state_dir: str, issue_docs: DataFrame, comment_docs: DataFrame,
                  user_docs: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Process the given landing rows past the stored doc ids; store the new marks; return the summary."""
    s = IncrementalState(state_dir)
    latest = current_one(read_log(spark, s.marks, MARKS), ["landing_table"]).collect()
    last = {r["landing_table"]: r["last_doc_id"] for r in latest}
    version = (max(r["v"] for r in latest) + 1) if latest else 0

    def newer(name, df):
        bound = last.get(name)
        return df if bound is None else df.where(F.col("doc_id") > F.lit(bound))

    idocs, cdocs, udocs = newer("issue_docs", issue_docs), newer("comment_docs", comment_docs), newer(
        "user_docs", user_docs)
    summary = update(spark, state_dir, idocs, cdocs, udocs, gazetteer, version)
    marks_now = last_doc_ids({"issue_docs": idocs, "comment_docs": cdocs, "user_docs": udocs})
    prev = spark.createDataFrame([(k, v) for k, v in last.items()], MARKS)
    merged = marks_now.unionByName(prev).groupBy("landing_table").agg(F.max("last_doc_id").alias("last_doc_id"))
    write_version(merged, s.marks, version)
    return summary


def incremental_issue_summary(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Process the docs landed under ``root`` after the stored doc ids and return the summary.

    The first run over an empty ``state_dir`` is a full build.
    """
    return run_increment(spark, state_dir, src.issue_docs(spark, root), src.comment_docs(spark, root),
                         src.user_docs(spark, root), src.gazetteer(spark, root))
