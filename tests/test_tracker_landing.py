"""Landing end to end from a made-up in-process tracker, then the full refresh over it."""

import json

from pyspark.sql import functions as F

from trackweave.operators import wide as W
from trackweave.plans import refresh
from trackweave.plans import tracker as tracker_plan
from trackweave.sources import fetch


def fake_tracker_factory():
    """Made up for the test: one repository with two issues, a pull request and a bot's issue.

    Issue 1 has 31 comments (two thread pages); issue 2 has none; the profile of
    'carol' is missing.
    """
    api = "https://api.tracker.example"

    def user(login):
        return {"login": login, "type": "User"}

    def issue(n, login, comments):
        return {"url": f"{api}/repos/o/r/issues/{n}", "comments_url": f"{api}/repos/o/r/issues/{n}/comments",
                "id": 9_000_000_000 + n, "number": n, "title": f"Issue {n}", "user": user(login), "labels": [],
                "state": "open", "comments": comments, "created_at": "2024-01-01T00:00:00Z",
                "updated_at": "2024-01-02T00:00:00Z", "author_association": "NONE", "body": f"text {n}",
                "reactions": {"total_count": 1, "+1": 1, "-1": 0}}

    issues = {1: issue(1, "ann", 31), 2: issue(2, "bob", 0), 4: issue(4, "dependabot[bot]", 0)}
    listing = [issues[1], issues[2], dict(issue(3, "ann", 0), pull_request={"url": "x"}), issues[4]]

    def comment(i):
        who = ["bob", "carol", "ann"][i % 3]
        return {"id": 700 + i, "html_url": f"https://tracker.example/o/r/issues/1#issuecomment-{700 + i}",
                "user": user(who), "created_at": f"2024-02-01T00:{i:02d}:00Z", "updated_at": f"2024-02-01T00:{i:02d}:00Z",
                "body": f"c{i}", "reactions": {"total_count": i % 2}}

    thread = [comment(i) for i in range(31)]

    def fetch(url):
        path = url.split(api, 1)[1]
        if path.startswith("/repos/o/r/issues?"):
            page = int(path.rsplit("=", 1)[1])
            return 200, json.dumps(listing if page == 1 else [])
        if "/comments" in path:
            n = int(path.split("/issues/")[1].split("/")[0])
            page = int(path.rsplit("=", 1)[1]) if "?page=" in path else 1
            items = thread[(page - 1) * 30: page * 30] if n == 1 else []
            return 200, json.dumps(items)
        if path.startswith("/repos/o/r/issues/"):
            return 200, json.dumps(issues[int(path.rsplit("/", 1)[1])])
        if path.startswith("/users/"):
            login = path.rsplit("/", 1)[1]
            if login == "carol":
                return 404, json.dumps({"message": "Not Found"})
            return 200, json.dumps({"login": login, "name": login.title(), "company": None, "location": None})
        return 404, json.dumps({"message": "Not Found"})

    return lambda: fetch


def test_land_from_tracker_then_refresh(spark, tmp_dir):
    listings = spark.createDataFrame([(1, 1, "https://api.tracker.example/repos/o/r/issues?state=open&per_page=100&page=")],
                                     "crawl_id bigint, repo_id bigint, listing_url string")
    repos = spark.createDataFrame([(1, "o", "r", "o/r")], "repo_id bigint, owner string, name string, full_name string")
    t = tracker_plan.land_from_tracker(spark, listings, repos, fake_tracker_factory(), f"{tmp_dir}/landing", concurrency=2)
    assert sorted(r.page for r in t["listing_pages"].collect()) == [1, 2]
    assert sorted(r.file_name for r in t["issue_docs"].collect()) == ["issue_detail_00001.json", "issue_detail_00002.json"]
    assert sorted((r.comments_url.split("/")[-2], r.page) for r in t["comment_docs"].collect()) == [("1", 1), ("1", 2), ("2", 1)]
    assert sorted((r.login, r.status) for r in t["user_docs"].collect()) == [("ann", 200), ("bob", 200), ("carol", 404)]
    assert t["issue_docs"].select("doc_id").distinct().count() == 2

    folder = f"{tmp_dir}/landing"
    for name in ("issue_docs", "comment_docs", "user_docs"):
        t[name].write.parquet(f"{folder}/{name}.parquet")
    repos.write.parquet(f"{folder}/repositories.parquet")
    spark.createDataFrame([], "place string, lat double, lon double, region string").write.parquet(f"{folder}/gazetteer.parquet")
    tables = refresh.run(spark, folder, f"{tmp_dir}/refresh")
    summary = tables["issue_summary"].collect()
    assert len(summary) == 1 and summary[0].number == 1
    # carol has no profile, so her 10 comments drop; 21 remain.
    assert len(summary[0].commenters) == 21
    assert tables["issue_with_comments"].columns == list(W.WIDE_COLUMNS)
    assert tables["rejects"].where(F.col("source") == "user").count() == 1


def test_a_grown_thread_is_followed_to_its_end_and_no_url_is_asked_twice(spark, tmp_dir):
    """Made up for the test: the issue counts 1 comment, but the thread has 185 on 7 pages; page 5 of another thread fails."""
    api, asked = "https://api.tracker.example/repos/o/r/issues", []
    issue = lambda n, count: (f"{api}/{n}", 200, json.dumps({"number": n, "comments": count, "comments_url": f"{api}/{n}/comments", "user": None}))
    page = lambda n, p, size: (f"{api}/{n}/comments" + f"?page={p}" * (p > 1), 200, json.dumps([{"id": n * 1000 + p * 30 + i, "user": None} for i in range(size)]))
    answers = [issue(1, 1), issue(2, 170), *(page(1, p, 30) for p in range(1, 7)), page(1, 7, 5), *(page(2, p, 30) for p in (1, 2, 3, 4, 6))]
    recorded = spark.createDataFrame([(i, *a) for i, a in enumerate([*answers, (f"{api}/2/comments?page=5", 502, "{}")])],
                                     "response_id long, url string, status int, body string").withColumn("recorded_at", F.current_timestamp())

    def tracker(urls):
        asked.extend(r.url for r in urls.collect())
        return fetch.recorded_tracker(recorded)(urls)

    chosen = spark.createDataFrame([(1, n, f"{api}/{n}", f"issue_detail_0000{n}.json") for n in (1, 2, 3)], "repo_id long, number long, detail_url string, file_name string")
    tables = tracker_plan.crawl(chosen, tracker, tmp_dir)
    found = {r.url: (r.status, r.good) for r in tables["answers"].collect()}
    threads = [f"{api}/1/comments", *(f"{api}/1/comments?page={p}" for p in range(2, 8)), f"{api}/2/comments", *(f"{api}/2/comments?page={p}" for p in range(2, 6))]
    assert set(found) == {f"{api}/{n}" for n in (1, 2, 3)} | set(threads)
    assert found[f"{api}/3"] == (None, False) and found[f"{api}/2/comments?page=5"] == (502, False)
    assert len(asked) == len(set(asked))
    assert {r.reason for r in tables["rejects"].collect()} == {"empty", "status"}
