"""Folders of JSON files and tracker paging through a made-up in-process tracker."""

import json
import os

from fixtures import ERROR_BODY, issue
from pyspark.sql import functions as F

from trackweave.operators import landing as L
from trackweave.sources import fetch as FE
from trackweave.sources import folders


def test_issue_folder_reads_as_landed_docs(spark, tmp_dir):
    files = {"issue_detail_00001.json": issue(1), "issue_detail_00002.json": ERROR_BODY,
             "issue_detail_123456.json": issue(123456, pr_null=True), "issue_detail_00003.json": issue(3)[:30],
             "issue_detail_00004.json": "", "notes.txt": "not json"}
    for name, text in files.items():
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as f:
            f.write(text)
    docs = folders.issue_docs_from_folder(spark, tmp_dir, repo_id=1)
    names = sorted(r.file_name for r in docs.collect())
    assert "notes.txt" not in names and "issue_detail_00001.json" in names
    snap = L.land_issue_docs(docs)
    assert sorted(r.number for r in snap.collect()) == [1, 123456]
    rejected = {r.doc_id for r in L.rejected(docs, L.ISSUE).collect()}
    assert len(rejected) + snap.count() == docs.count()
    manifest = folders.file_manifest(spark, tmp_dir)
    sizes = {r.file_name: r.length for r in manifest.collect()}
    assert sizes["issue_detail_00001.json"] == len(issue(1).encode("utf-8")) and "notes.txt" not in sizes


def listing_tracker_factory():
    """A made-up tracker for the test: repo 1 has 2 full pages then an empty one; repo 2 fails on page 2."""
    def fetch(url):
        repo, page = url.split("/")[-2], int(url.rsplit("=", 1)[1])
        if repo == "r1":
            items = [] if page > 2 else [{"number": page * 10 + i, "state": "open"} for i in range(2)]
            return 200, json.dumps(items)
        if page == 1:
            return 200, json.dumps([{"number": 5, "state": "open"}])
        return 403, json.dumps({"message": "rate limited"})

    return lambda: fetch


def test_fetch_listing_pages_stops_at_first_failed_or_empty_page(spark):
    listings = spark.createDataFrame([(1, 1, "https://api.tracker.example/repos/o/r1/issues?page="),
                                      (2, 2, "https://api.tracker.example/repos/o/r2/issues?page=")],
                                     "crawl_id bigint, repo_id bigint, listing_url string")
    pages = FE.fetch_listing_pages(listings, listing_tracker_factory(), concurrency=2)
    got = sorted((r.crawl_id, r.page, r.status) for r in pages.collect())
    assert got == [(1, 1, 200), (1, 2, 200), (1, 3, 200), (2, 1, 200), (2, 2, 403)]
    assert pages.where(F.col("crawl_id") == 1).where(F.col("page") == 3).first().body == "[]"


def test_thread_and_profile_folders(spark, tmp_dir):
    from fixtures import comment, page, profile

    files = {"issue_comment_00001.json": page(comment(5, 1), comment(6, 1)), "issue_comment_00002.json": "[]",
             "user_detail_ann.json": profile("ann", "Ann"), "user_detail_a_b.json": profile("a_b")}
    for name, text in files.items():
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as f:
            f.write(text)
    c = folders.comment_docs_from_folder(spark, tmp_dir, 1, "https://api.tracker.example/repos/o/r")
    urls = sorted(r.comments_url for r in L.land_comment_docs(c).collect())
    assert urls == ["https://api.tracker.example/repos/o/r/issues/1/comments",
                    "https://api.tracker.example/repos/o/r/issues/2/comments"]
    u = folders.user_docs_from_folder(spark, tmp_dir)
    assert sorted(r.login for r in L.land_user_docs(u).collect()) == ["a_b", "ann"]


def test_keyed_snapshot_replaces_only_new_keys(spark, tmp_dir):
    from trackweave.sources.tables import write_keyed_snapshot

    old = spark.createDataFrame([("a", "1"), ("b", "1")], "key string, body string")
    new = spark.createDataFrame([("b", "2"), ("c", "2")], "key string, body string")
    first = write_keyed_snapshot(None, old, ["key"], f"{tmp_dir}/s1")
    second = write_keyed_snapshot(first, new, ["key"], f"{tmp_dir}/s2")
    assert sorted((r.key, r.body) for r in second.collect()) == [("a", "1"), ("b", "2"), ("c", "2")]
    assert sorted((r.key, r.body) for r in spark.read.json(f"{tmp_dir}/s1").collect()) == [("a", "1"), ("b", "1")]
