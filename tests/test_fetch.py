"""Fetching through a caller-supplied fetcher, here an in-process fake tracker."""

import json

from trackweave.operators import crawl as C
from trackweave.sources import fetch as FE


def fake_tracker_factory():
    """A made-up tracker for the test: profiles for every login except one, which is missing.

    Defined inside a function so that it is shipped to the workers by value.
    """
    def fetch(url):
        login = url.rsplit("/", 1)[-1]
        if login == "gone":
            return 404, json.dumps({"message": "Not Found"})
        return 200, json.dumps({"login": login, "name": login.title()})

    return lambda: fetch


def test_fetch_lands_one_response_per_key(spark):
    FakeTracker = fake_tracker_factory()
    posters = spark.createDataFrame([("ann",), ("bob",), ("ann",)], "user_login string")
    commenters = spark.createDataFrame([("bob",), ("gone",), (None,)], "user_login string")
    todo = C.users_to_fetch(posters, commenters)
    landed = FE.fetch_by_key(FE.user_keys(todo), FakeTracker, concurrency=3).collect()
    got = sorted((r.key, r.file_name, r.status) for r in landed)
    assert got == [("ann", "user_detail_ann.json", 200), ("bob", "user_detail_bob.json", 200),
                   ("gone", "user_detail_gone.json", 404)]
    assert all(r.fetched_at is not None and r.url.endswith(r.key) for r in landed)
