"""Incremental runs and streams end with the same tables as the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from fixtures import COMMENT_DOCS, ISSUE_DOCS, USER_DOCS, at, comment, issue, page, profile
from pyspark.sql import functions as F

from trackweave import jobs
from trackweave.plans import incremental
from trackweave.sources import landing as src
from trackweave.streaming import landing_streams as S


def same(a, b):
    cols = b.columns
    a, b = a.select(*cols), b.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_equals_full_build(spark, tmp_dir):
    folder = data_dir("odd")
    idocs, cdocs, udocs = (src.issue_docs(spark, folder), src.comment_docs(spark, folder),
                           src.user_docs(spark, folder))
    gaz = src.gazetteer(spark, folder)
    state = f"{tmp_dir}/state"
    for frac in (0.3, 0.7):
        cuts = [d.approxQuantile("doc_id", [frac], 0.0)[0] for d in (idocs, cdocs, udocs)]
        older = [d.where(F.col("doc_id") <= F.lit(c)) for d, c in zip((idocs, cdocs, udocs), cuts)]
        incremental.run_increment(spark, state, *older, gaz)
    final = incremental.incremental_issue_summary(spark, folder, state)
    same(final, jobs.issue_summary(spark, folder))
    # A run with nothing new changes nothing.
    same(incremental.incremental_issue_summary(spark, folder, state), final)


def test_a_renamed_profile_leaves_no_old_user(spark, tmp_dir):
    issues = spark.createDataFrame([(1, 1, "issue_detail_1.json", at(0), 200, issue(1))], ISSUE_DOCS)
    url = "https://api.tracker.example/repos/o/r/issues/1/comments"
    comments = spark.createDataFrame([(1, 1, url, 1, at(0), 200, page(comment(1, 1), comment(2, 1, login="cy")))], COMMENT_DOCS)
    users = spark.createDataFrame([
        (n, login, f"user_detail_{login}.json", at(n), 200, profile(body_login))
        for n, (login, body_login) in enumerate([("ann", "ann"), ("bob", "bob"), ("cy", "cy"), ("bob", "rob")])], USER_DOCS)
    places = spark.createDataFrame([], "place string, lat double, lon double, region string")

    def run(profiles, state):
        return [tuple(r) for r in incremental.run_increment(spark, f"{tmp_dir}/{state}", issues, comments, profiles, places)
                .select("number", F.size("commenters"), "comment_reactions").collect()]

    assert run(users.where("doc_id < 3"), "steps") == [(1, 2, 2)]
    assert run(users, "steps") == run(users, "at_once") == [(1, 1, 1)]


@pytest.fixture(scope="module")
def sliced(tmp_path_factory):
    """The landing tables of one scale cut into three files each, in doc_id order."""
    src_dir = data_dir("sf0.01")
    out = str(tmp_path_factory.mktemp("slices"))
    for t in ("issue_docs", "comment_docs", "user_docs"):
        table = pq.read_table(os.path.join(src_dir, f"{t}.parquet")).sort_by("doc_id")
        n = table.num_rows
        for i in range(3):
            pq.write_table(table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3), os.path.join(out, f"{t}_{i}.parquet"))
    return src_dir, out


def test_stream_issue_snapshot(spark, sliced, tmp_dir):
    folder, parts = sliced
    same(S.stream_issue_snapshot(spark, parts, tmp_dir), jobs.land_issue_docs(spark, folder))


def test_stream_quarantine(spark, sliced, tmp_dir):
    folder, parts = sliced
    same(S.stream_quarantine(spark, parts, tmp_dir), jobs.quarantine_error_docs(spark, folder))


def test_stream_comment_counts_and_first_comments(spark, sliced, tmp_dir):
    folder, parts = sliced
    c = jobs.comment_table(spark, folder)
    want = (c.where(F.col("number").isNotNull()).groupBy("repo_id", "number")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.coalesce(F.sum("comment_reactions_total_count"), F.lit(0)).cast("bigint").alias("reactions")))
    same(S.stream_comment_reactions(spark, parts, f"{tmp_dir}/a"), want)
    first = F.min(F.struct("comment_created_at", "comment_id"))
    want2 = (c.where(F.col("comment_user_login").isNotNull())
             .groupBy(F.col("comment_user_login").alias("user_login"))
             .agg(first.alias("f"), F.count(F.lit(1)).alias("comments"))
             .select("user_login", F.col("f.comment_id").alias("first_comment_id"),
                     F.col("f.comment_created_at").alias("first_comment_at"), "comments"))
    same(S.stream_new_commenters(spark, parts, f"{tmp_dir}/b"), want2)


def test_stream_restart_neither_loses_nor_repeats(spark, tmp_dir):
    folder = data_dir("sf0.01")
    table = pq.read_table(os.path.join(folder, "issue_docs.parquet")).sort_by("doc_id")
    n = table.num_rows
    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    pq.write_table(table.slice(0, n // 3), f"{landing}/issue_docs_0.parquet")
    pq.write_table(table.slice(n // 3, n // 3), f"{landing}/issue_docs_1.parquet")
    out = f"{tmp_dir}/out"
    S.stream_issue_snapshot(spark, landing, out)
    # New files land after the stop; the restart picks up only those.
    pq.write_table(table.slice(2 * (n // 3), n - 2 * (n // 3)), f"{landing}/issue_docs_2.parquet")
    final = S.stream_issue_snapshot(spark, landing, out)
    same(final, jobs.land_issue_docs(spark, folder))
    rejects = spark.read.schema(S.REJECT_SCHEMA + ", v bigint").parquet(f"{out}/rejects")
    assert rejects.groupBy("doc_id").count().where("count > 1").count() == 0
    same(rejects.drop("v"), jobs.quarantine_error_docs(spark, folder).where("source = 'issue'"))


def test_streams_read_tables_stored_as_folders(spark, tmp_dir):
    from trackweave import jobs
    from trackweave.streaming.landing_streams import stream_issue_snapshot

    spark.read.parquet(f"{data_dir('sf0.001')}/issue_docs.parquet").repartition(2).write.parquet(f"{tmp_dir}/issue_docs.parquet")
    found = stream_issue_snapshot(spark, tmp_dir, f"{tmp_dir}/out")
    want = jobs.land_issue_docs(spark, tmp_dir)
    assert found.count() == want.count() > 0
    assert found.select("doc_id").exceptAll(want.select("doc_id")).count() == 0


@pytest.mark.parametrize("job, log", [
    (S.stream_comment_reactions_job, "issue_counts"), (S.stream_new_commenters_job, "first_comments"),
    (S.stream_issue_snapshot_job, "rejects"), (S.stream_quarantine_job, "rejects_comment")])
def test_small_files_share_a_batch(spark, sliced, tmp_dir, monkeypatch, job, log):
    folder, parts = sliced
    monkeypatch.setattr(S, "new_run_dir", lambda spark, name: f"{tmp_dir}/jobs")
    same(job(spark, parts), getattr(S, job.__name__)(spark, parts, f"{tmp_dir}/by_file"))
    assert sorted(os.listdir(f"{tmp_dir}/jobs/{log}")) == ["v=0"]
    assert sorted(os.listdir(f"{tmp_dir}/by_file/{log}")) == ["v=0", "v=1", "v=2"]
