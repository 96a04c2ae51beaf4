"""Landing tables read as streams: snapshot upserts, running counts, first comments, rejects.

Each job reads a landing table with ``readStream`` (new Parquet files as they
arrive) and handles every micro-batch in ``foreachBatch``.  A batch writes only
its own version of each log table (``v=<batch id>``) and reads earlier versions
only, so a batch retried after a failure rewrites exactly what it wrote before;
together with the stream checkpoint, a restart neither loses nor repeats docs.
The state merges are the ones of the incremental plan, so the final tables equal
the batch jobs over the whole input whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave import schemas
from trackweave.operators import landing as L
from trackweave.plans import incremental as I
from trackweave.session import new_run_dir
from trackweave.sources.tables import current_one, read_log, write_version

DOC_SCHEMAS = {
    "issue_docs": "doc_id bigint, repo_id bigint, file_name string, fetched_at timestamp, status int, body string",
    "comment_docs": ("doc_id bigint, repo_id bigint, comments_url string, page int, fetched_at timestamp, "
                     "status int, body string"),
    "user_docs": "doc_id bigint, login string, file_name string, fetched_at timestamp, status int, body string",
}
SOURCES = {"issue_docs": L.ISSUE, "comment_docs": L.COMMENT, "user_docs": L.USER}


#: Size of the files in a micro-batch.  Each batch merges into all that is known, so a backlog of small files
#: is worked off in batches that keep a cluster busy, not file by file.
BATCH_BYTES = 1 << 30


def landing_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream the Parquet files of landing table ``table`` under ``folder``.

    The table is a folder ``<table>.parquet`` of part files, as Spark writes it, or files
    whose names start with the table's.  ``files_per_batch`` files go into a micro-batch, or as many
    as :data:`BATCH_BYTES` allows if it is None.
    """
    cols = [c.split()[0] for c in DOC_SCHEMAS[table].split(", ")]
    assert tuple(cols) == getattr(schemas, f"{table.upper()}_COLUMNS")
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (spark.readStream.schema(DOC_SCHEMAS[table]).option(*limit)
            .parquet(f"{folder.rstrip('/')}/{table}*.parquet"))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


REJECT_SCHEMA = "source string, doc_id bigint, fetched_at timestamp, status int, reason string"


def _append_rejects(spark, batch: DataFrame, source: str, log_dir: str, version: int) -> None:
    """Append this batch's rejected docs not already recorded by an earlier batch."""
    rej = L.rejected(batch, source)
    earlier = read_log(spark, log_dir, REJECT_SCHEMA).where(F.col("v") < F.lit(version))
    fresh = rej.join(earlier.select("doc_id"), "doc_id", "left_anti")
    write_version(fresh.select("source", "doc_id", "fetched_at", "status", "reason"), log_dir, version)


def stream_issue_snapshot(spark: SparkSession, folder: str, out_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Keep the issue snapshot up to date from issue docs read as a stream; return the final snapshot."""
    state = I.IncrementalState(f"{out_dir}/state")
    rejects = f"{out_dir}/rejects"

    def handle(batch: DataFrame, batch_id: int) -> None:
        I.merge_issues(spark, state, batch, batch_id)
        _append_rejects(spark, batch, L.ISSUE, rejects, batch_id)

    _run(landing_stream(spark, folder, "issue_docs", files_per_batch), handle, f"{out_dir}/checkpoint")
    snap = current_one(read_log(spark, state.issue_snap, I.ISSUE_SNAP), ["repo_id", "number"])
    return snap.select("repo_id", "number", "doc_id", "fetched_at", "body")


COUNTS_SCHEMA = "repo_id bigint, number bigint, comments bigint, reactions bigint, _gone boolean"


def stream_comment_reactions(spark: SparkSession, folder: str, out_dir: str,
                             files_per_batch: int | None = 1) -> DataFrame:
    """Running per-issue comment and reaction counts from thread pages read as a stream."""
    state = I.IncrementalState(f"{out_dir}/state")
    counts_log = f"{out_dir}/issue_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        old_sets, new_sets = I.merge_threads(spark, state, batch, batch_id)
        affected = I.affected_keys(state, old_sets, new_sets, ["repo_id", "number"], batch_id)
        comments = I.current_comments(spark, state, affected, ("repo_id", "number", "comment_id", "comment_reactions_total_count"))
        comments = comments.join(affected, ["repo_id", "number"], "left_semi")
        counts = comments.groupBy("repo_id", "number").agg(
            F.count(F.lit(1)).alias("comments"),
            F.coalesce(F.sum("comment_reactions_total_count"), F.lit(0)).cast("bigint").alias("reactions"))
        write_version(I._tombstoned(counts, affected, ["repo_id", "number"]).select(
            "repo_id", "number", "comments", "reactions", "_gone"), counts_log, batch_id)

    _run(landing_stream(spark, folder, "comment_docs", files_per_batch), handle, f"{out_dir}/checkpoint")
    return I._live(read_log(spark, counts_log, COUNTS_SCHEMA), ["repo_id", "number"])


FIRST_SCHEMA = ("user_login string, first_comment_id bigint, first_comment_at timestamp, comments bigint, "
                "_gone boolean")


def stream_new_commenters(spark: SparkSession, folder: str, out_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Each commenter's first comment and comment count, from thread pages read as a stream."""
    state = I.IncrementalState(f"{out_dir}/state")
    first_log = f"{out_dir}/first_comments"

    def handle(batch: DataFrame, batch_id: int) -> None:
        old_sets, new_sets = I.merge_threads(spark, state, batch, batch_id)
        keys = I.affected_keys(state, old_sets, new_sets, ["comment_user_login"], batch_id)
        comments = I.current_comments(spark, state, keys, ("comment_user_login", "comment_id", "comment_created_at"))
        logins, mine = keys.toDF("user_login"), comments.join(keys, "comment_user_login", "left_semi").withColumnRenamed("comment_user_login", "user_login")
        first = F.min(F.struct("comment_created_at", "comment_id"))
        agg = mine.groupBy("user_login").agg(first.alias("f"), F.count(F.lit(1)).alias("comments"))
        rows = agg.select("user_login", F.col("f.comment_id").alias("first_comment_id"),
                          F.col("f.comment_created_at").alias("first_comment_at"), "comments")
        write_version(I._tombstoned(rows, logins, ["user_login"]).select(
            "user_login", "first_comment_id", "first_comment_at", "comments", "_gone"), first_log, batch_id)

    _run(landing_stream(spark, folder, "comment_docs", files_per_batch), handle, f"{out_dir}/checkpoint")
    return I._live(read_log(spark, first_log, FIRST_SCHEMA), ["user_login"])


def stream_quarantine(spark: SparkSession, folder: str, out_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Rejected docs of the three landing streams, each appended exactly once."""
    logs = []
    for table, source in SOURCES.items():
        log_dir = f"{out_dir}/rejects_{source}"
        logs.append(log_dir)

        def handle(batch: DataFrame, batch_id: int, source=source, log_dir=log_dir) -> None:
            _append_rejects(spark, batch, source, log_dir, batch_id)

        _run(landing_stream(spark, folder, table, files_per_batch), handle, f"{out_dir}/checkpoint_{source}")
    out = None
    for log_dir in logs:
        part = read_log(spark, log_dir, REJECT_SCHEMA).drop("v")
        out = part if out is None else out.unionByName(part)
    return out


def _job(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(spark, root, new_run_dir(spark, fn.__name__), files_per_batch=None)

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


stream_issue_snapshot_job = _job(stream_issue_snapshot)
stream_comment_reactions_job = _job(stream_comment_reactions)
stream_new_commenters_job = _job(stream_new_commenters)
stream_quarantine_job = _job(stream_quarantine)
