"""Fetching tracker documents on the executors through a caller-supplied fetcher.

The keys to fetch (issues, thread pages or users, each with its URL and file
name) are de-duplicated and spread over ``concurrency`` tasks, which caps the
number of requests in flight.  Each task builds the fetcher once and calls it per
URL; the responses are landed as rows, never as one file per key.  A retried task
fetches its keys again, so the result is written before anything reads it twice.
Tokens and other credentials stay in the fetcher (the executors' environment),
never in a column.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave.session import ship_package

# fetcher(url) -> (http status, response text)
Fetcher = Callable[[str], tuple[int, str]]

LANDED_SCHEMA = "key string, url string, file_name string, fetched_at timestamp, status int, body string"


def fetch_by_key(keys: DataFrame, fetcher_factory: Callable[[], Fetcher], concurrency: int = 8) -> DataFrame:
    """Land one response per distinct key: key, url, file_name, fetched_at, status, body.

    ``keys`` has columns key, url and file_name.
    """
    ship_package(keys.sparkSession)
    todo = keys.select("key", "url", "file_name").where(F.col("url").isNotNull()).distinct()
    todo = todo.repartition(concurrency, "key")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetcher_factory()
        for pdf in batches:
            stamps, statuses, bodies = [], [], []
            for url in pdf["url"]:
                status, body = fetch(url)
                stamps.append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                statuses.append(status)
                bodies.append(body if body is not None else "")
            yield pd.DataFrame({"key": pdf["key"], "url": pdf["url"], "file_name": pdf["file_name"],
                                "fetched_at": stamps, "status": statuses, "body": bodies})

    return todo.mapInPandas(run, LANDED_SCHEMA)


# Answers requests, given as distinct values of ``url``, with url, fetched_at, status and body.
Tracker = Callable[[DataFrame], DataFrame]


def live_tracker(fetcher_factory: Callable[[], Fetcher], concurrency: int = 8) -> Tracker:
    """A tracker asked through the caller's fetcher, with at most ``concurrency`` requests in flight."""

    def answer(urls: DataFrame) -> DataFrame:
        keys = urls.select(F.col("url").alias("key"), "url", F.lit(None).cast("string").alias("file_name"))
        return fetch_by_key(keys, fetcher_factory, concurrency).select("url", "fetched_at", "status", "body")

    return answer


def recorded_tracker(responses: DataFrame) -> Tracker:
    """A tracker that repeats recorded answers: the latest one for exactly the URL asked, if there is one.

    ``responses`` has response_id, url, recorded_at, status and body.
    """
    def answer(urls: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(F.col("recorded_at").alias("fetched_at"), "status", "body"), F.struct("recorded_at", "response_id"))
        return urls.join(responses, "url").groupBy("url").agg(latest.alias("r")).select("url", "r.*")

    return answer


def ask(tracker: Tracker, requests: DataFrame) -> DataFrame:
    """``requests`` with the answer to each row's ``url``; equal URLs are asked once, and no answer gives nulls."""
    return requests.join(tracker(requests.select("url").distinct()), "url", "left")


def user_keys(users_to_fetch: DataFrame) -> DataFrame:
    """Fetch keys of the user profiles to fetch."""
    return users_to_fetch.select(F.col("user_login").alias("key"), F.col("profile_url").alias("url"), "file_name")


def issue_keys(issues_to_fetch: DataFrame) -> DataFrame:
    """Fetch keys of the issue details to fetch."""
    return issues_to_fetch.select(
        F.concat_ws("/", F.col("repo_id").cast("string"), F.col("number").cast("string")).alias("key"),
        F.col("detail_url").alias("url"), "file_name")


PAGE_COLUMNS = ["crawl_id", "repo_id", "page", "fetched_at", "status", "body"]
# Pages that a task holds before it hands them on.
PAGES_AT_ONCE = 50
PAGES_SCHEMA = "crawl_id bigint, repo_id bigint, page int, fetched_at timestamp, status int, body string"


def fetch_listing_pages(listings: DataFrame, fetcher_factory: Callable[[], Fetcher],
                        concurrency: int = 8, page_size: int | None = None) -> DataFrame:
    """Page through each listing from page 1 until the first failed or empty page.

    ``listings`` has crawl_id, repo_id and listing_url, a URL that ends with
    ``page=`` (the page number is appended).  Pages of one listing are fetched in
    order by one task; listings are spread over ``concurrency`` tasks.  Every
    fetched page is landed, including the failed or empty one that ended the read.
    With ``page_size``, a page with fewer items also ends the read.
    """
    ship_package(listings.sparkSession)
    todo = listings.select("crawl_id", "repo_id", "listing_url").repartition(concurrency, "crawl_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetcher_factory()
        for pdf in batches:
            out = []
            for crawl_id, repo_id, url in pdf.itertuples(index=False):
                for page in itertools.count(1):
                    if len(out) == PAGES_AT_ONCE:
                        yield pd.DataFrame(out, columns=PAGE_COLUMNS)
                        out = []
                    status, body = fetch(f"{url}{page}")
                    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    out.append((crawl_id, repo_id, page, now, status, body if body is not None else ""))
                    if status != 200:
                        break
                    try:
                        items = json.loads(body)
                    except ValueError:
                        break
                    if not isinstance(items, list) or not items or (page_size and len(items) < page_size):
                        break
            yield pd.DataFrame(out, columns=PAGE_COLUMNS)

    return todo.mapInPandas(run, PAGES_SCHEMA)


def thread_keys(threads_to_fetch: DataFrame, page: int = 1) -> DataFrame:
    """Fetch keys of one page of every thread to fetch."""
    return threads_to_fetch.where(F.col("comments_url").isNotNull()).select(
        F.concat_ws("?page=", F.col("comments_url"), F.lit(str(page))).alias("key"),
        F.concat(F.col("comments_url"), F.lit(f"?per_page=30&page={page}")).alias("url"), "file_name")
