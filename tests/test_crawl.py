"""Listing crawls and thread pagination on invented pages."""

import json

from fixtures import COMMENT_DOCS, ERROR_BODY, LISTING_PAGES, at, comment, page

from trackweave.operators import crawl as C
from trackweave.operators import landing as L


def items(*numbers, pr=(), bot=()):
    out = []
    for n in numbers:
        o = {"url": f"u/{n}", "id": 2_000_000_000 + n, "number": n, "title": f"t{n}",
             "user": {"login": "GPUtester" if n in bot else "ann", "type": "User"},
             "labels": [{"name": "bug"}], "state": "open", "comments": 1, "created_at": "2024-01-01T00:00:00Z"}
        if n in pr:
            o["pull_request"] = None
        out.append(o)
    return json.dumps(out, indent=4)


def listing(spark):
    return spark.createDataFrame([
        # crawl 1: two pages, then the closing empty page
        (1, 1, 1, 1, at(0), 200, items(10, 9, pr=(9,))), (2, 1, 1, 2, at(1), 200, items(8, bot=(8,))),
        (3, 1, 1, 3, at(2), 200, "[]"), (4, 1, 1, 4, at(3), 200, items(1)),
        # crawl 2: fails at page 2; page 3 is still landed but ignored
        (5, 2, 2, 1, at(0), 200, items(5)), (6, 2, 2, 2, at(1), 403, ERROR_BODY), (7, 2, 2, 3, at(2), 200, items(4)),
        # crawl 3: page 2 re-fetched; the latest fetch counts; no closing page
        (8, 3, 3, 1, at(0), 200, items(7)), (9, 3, 3, 2, at(1), 502, "bad"), (10, 3, 3, 2, at(5), None, items(6)),
        # crawl 4: page 1 missing
        (11, 4, 4, 2, at(0), 200, items(3)),
    ], LISTING_PAGES)


def test_crawl_reads_until_first_missing_failed_or_empty_page(spark):
    got = sorted((r.crawl_id, r.page, r.position, r.number, r.is_pull_request)
                 for r in C.crawl_listing_pages(listing(spark)).collect())
    assert got == [(1, 1, 0, 10, False), (1, 1, 1, 9, True), (1, 2, 0, 8, False), (2, 1, 0, 5, False),
                   (3, 1, 0, 7, False), (3, 2, 0, 6, False)]


def test_resume_points(spark):
    got = {r.crawl_id: (r.pages_read, r.items_read, r.ended, r.next_page)
           for r in C.crawl_resume_points(listing(spark)).collect()}
    assert got == {1: (2, 3, "empty", None), 2: (1, 1, "failed", 2), 3: (2, 2, "open", 3), 4: (0, 0, "open", 1)}
    rej = [(r.crawl_id, r.page, r.doc_id) for r in C.crawl_rejects(listing(spark)).collect()]
    assert rej == [(2, 2, 6)]


def test_issues_to_fetch_filters_prs_and_bots(spark):
    repos = spark.createDataFrame([(1, "o", "r"), (2, "o", "s"), (3, "o", "t")], "repo_id bigint, owner string, name string")
    got = sorted((r.repo_id, r.number, r.file_name) for r in
                 C.issues_to_fetch(C.crawl_listing_pages(listing(spark)), repos).collect())
    assert got == [(1, 10, "issue_detail_00010.json"), (2, 5, "issue_detail_00005.json"),
                   (3, 6, "issue_detail_00006.json"), (3, 7, "issue_detail_00007.json")]


def test_thread_pagination(spark):
    full = page(*[comment(i, 1) for i in range(30)])
    docs = spark.createDataFrame([
        (1, 1, "a", 1, at(0), 200, full), (2, 1, "a", 2, at(0), 200, page(comment(99, 1))),
        (3, 1, "b", 1, at(0), 200, full), (4, 1, "b", 3, at(0), 200, full),
        (5, 1, "c", 2, at(0), 200, full), (6, 1, "d", 1, at(0), 200, "[]"),
        (7, 1, "e", 1, at(0), 200, full), (8, 1, "e", 2, at(0), 200, full),
    ], COMMENT_DOCS)
    got = {r.comments_url: (r.pages_read, r.comments_read, r.complete, r.next_page)
           for r in C.thread_pagination(L.comment_page_sizes(docs)).collect()}
    assert got == {"a": (2, 31, True, None), "b": (1, 30, False, 2), "c": (0, 0, False, 1),
                   "d": (1, 0, True, None), "e": (2, 60, False, 3)}


def test_thread_refetch_plan(spark):
    full = page(*[comment(i, 1) for i in range(30)])
    docs = spark.createDataFrame([
        (1, 1, "u/1/comments", 1, at(0), 200, page(comment(99, 1))),
        (2, 1, "u/2/comments", 1, at(0), 200, full), (3, 1, "u/2/comments", 3, at(0), 200, full),
        (4, 1, "u/3/comments", 1, at(0), 500, "oops"),
        # a thread of an issue that is not in the thread list is not planned
        (5, 1, "u/9/comments", 1, at(0), 200, full),
    ], COMMENT_DOCS)
    threads = spark.createDataFrame([
        (1, 1, "u/1/comments", "issue_comment_00001.json"),
        (1, 2, "u/2/comments", "issue_comment_00002.json"),
        (1, 3, "u/3/comments", "issue_comment_00003.json"),
        (1, 4, "u/4/comments", "issue_comment_00004.json"),
        (1, 5, None, None),
    ], "repo_id bigint, number bigint, comments_url string, file_name string")
    plan = C.thread_refetch_plan(threads, C.thread_pagination(L.comment_page_sizes(docs)))
    got = {r.number: (r.page, r.reason, r.key, r.url, r.file_name) for r in plan.collect()}
    assert got == {
        2: (2, "incomplete", "u/2/comments|2", "u/2/comments?per_page=30&page=2", "issue_comment_00002.json"),
        3: (1, "not_landed", "u/3/comments|1", "u/3/comments?per_page=30&page=1", "issue_comment_00003.json"),
        4: (1, "not_landed", "u/4/comments|1", "u/4/comments?per_page=30&page=1", "issue_comment_00004.json"),
    }
