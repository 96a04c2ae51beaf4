"""Landing from the tracker: listings, then issue details, thread pages and profiles.

Every step asks a tracker (:mod:`trackweave.sources.fetch`) for the URLs that the answers so far
call for, and writes the answers before the next step reads them, so a retried task never makes
the next step see a second, different answer and no URL is asked twice.  An issue's own comment
count says how many thread pages to ask for at once; threads that turn out longer are followed in
further rounds, each asking for twice as many pages ahead, until every thread has ended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.constants import THREAD_PAGE_SIZE
from trackweave.functions import json as J
from trackweave.functions.keys import profile_url, user_file_name
from trackweave.operators import crawl as C
from trackweave.operators import landing as L
from trackweave.operators.ordinals import dense_index
from trackweave.sources import fetch as FE
from trackweave.sources.tables import write_stage

#: Thread pages asked for at once on the word of an issue's comment count.
MOST_AHEAD = 1000
ANSWER = ["url", "kind", "status", "good", "body"]


def _with_doc_ids(df: DataFrame, base: int, order: list[str]) -> DataFrame:
    """Landing-order ids: ``base`` plus the dense rank of (fetched_at, ``order``).

    The fetched rows are written first, so that no URL is fetched twice.
    """
    return dense_index(df, ["fetched_at", *order], "_i").withColumn("doc_id", (F.lit(base) + F.col("_i")).cast("bigint")).drop("_i")


def _answers(tracker: FE.Tracker, requests: DataFrame, kind: str, shape: Column, path: str, *more: Column) -> DataFrame:
    """Ask for ``requests``, mark the good answers (status 200, and ``shape`` of the parsed body ``v``) and write them all."""
    asked = FE.ask(tracker, requests).withColumn("v", J.parse("body"))
    good = F.coalesce((F.col("status") == 200) & shape, F.lit(False))
    return write_stage(asked.select(*requests.columns, F.lit(kind).alias("kind"), "fetched_at", "status", "body", good.alias("good"), *more), path)


def crawl_threads(threads: DataFrame, tracker: FE.Tracker, path: str, page_size: int = THREAD_PAGE_SIZE) -> DataFrame:
    """All pages of ``threads(comments_url, repo_id, n_comments)``: up to each thread's first page that failed or isn't full.

    Pages asked ahead that lie past a thread's end are left out of the result.
    """
    url = F.when(F.col("page") == 1, F.col("comments_url")).otherwise(F.concat("comments_url", F.lit("?page="), F.col("page").cast("string")))
    expected = F.least(F.floor(F.greatest(F.coalesce("n_comments", F.lit(0)), F.lit(0)) / page_size) + 1, F.lit(MOST_AHEAD)).cast("int")
    todo = threads.select("comments_url", "repo_id", F.lit(1).alias("first"), expected.alias("last"))
    size = F.size(J.as_array(F.col("v")))
    pages, ahead = [], 1
    while True:
        requests = todo.select("comments_url", "repo_id", F.explode(F.sequence("first", "last")).alias("page")).withColumn("url", url)
        landed = _answers(tracker, requests, "comments", J.as_array(F.col("v")).isNotNull(), f"{path}/{len(pages)}", size.alias("n"))
        full = F.col("good") & (F.col("n") == page_size)
        ends = landed.groupBy("comments_url", "repo_id").agg(F.min(F.when(~full, F.col("page"))).alias("end"), F.max("page").alias("read"))
        past = landed.select("url", "comments_url", "page").join(ends.select("comments_url", "end"), "comments_url").where("page > end").select("url")
        pages.append(landed.join(past, "url", "left_anti"))
        longer = ends.where("end is null")
        if longer.isEmpty():
            return reduce(DataFrame.unionByName, pages)
        todo = longer.select("comments_url", "repo_id", (F.col("read") + 1).alias("first"), (F.col("read") + ahead).alias("last"))
        ahead = min(2 * ahead, MOST_AHEAD)


def crawl(to_fetch: DataFrame, tracker: FE.Tracker, out_dir: str) -> dict[str, DataFrame]:
    """Fetch the chosen issues, their comment threads and the profiles of everybody in them, and land all answers.

    ``to_fetch`` has repo_id, number, detail_url and file_name.  Returns the tables written under
    ``out_dir``: ``answers`` (one row per URL), the landing tables ``issue_docs``, ``comment_docs`` and
    ``user_docs``, and ``rejects`` with the reason why a landed answer can't be used.
    """
    out, v = out_dir.rstrip("/"), F.col("v")
    requests = to_fetch.select(F.col("detail_url").alias("url"), "repo_id", "file_name").dropDuplicates(["url"])
    is_issue = J.is_object(v) & J.is_integer(v, "$.number")
    thread = F.when(~J.has_key(v, "pull_request"), F.struct(J.get(v, "$.comments_url", "string").alias("comments_url"),
                                                           J.get(v, "$.comments", "bigint").alias("n_comments"),
                                                           J.get(v, "$.user.login", "string").alias("login")))
    issues = _answers(tracker, requests, "issue", is_issue, f"{out}/answers/issues", thread.alias("thread"))
    discussed = issues.where(F.col("good") & F.col("thread").isNotNull()).select("repo_id", "thread.*")
    threads = (discussed.where("comments_url is not null").groupBy("comments_url")
               .agg(F.min("repo_id").alias("repo_id"), F.max("n_comments").alias("n_comments")))
    pages = crawl_threads(threads, tracker, f"{out}/answers/threads")

    elements = pages.where("good").select(F.explode(J.as_array(J.parse("body"))).alias("e"))
    logins = discussed.select("login").union(elements.select(J.get(F.col("e"), "$.user.login", "string"))).where("login is not null").distinct()
    profiles = _answers(tracker, logins.select(profile_url("login").alias("url"), "login", user_file_name("login").alias("file_name")),
                        "user", J.is_object(v) & J.non_null(v, "$.login"), f"{out}/answers/users")

    tables = {"answers": reduce(DataFrame.union, (answers.select(ANSWER) for answers in (issues, pages, profiles)))}
    for name, answers, base, columns in [("issue_docs", issues, 1 << 40, ["repo_id", "file_name"]),
                                         ("comment_docs", pages, 2 << 40, ["repo_id", "comments_url", "page"]),
                                         ("user_docs", profiles, 4 << 40, ["login", "file_name"])]:
        rows = _with_doc_ids(answers.select("url", *columns, "fetched_at", "status", "body"), base, ["url"])
        tables[name] = write_stage(rows.select("doc_id", *columns, "fetched_at", "status", "body"), f"{out}/{name}")
    tables["rejects"] = write_stage(L.quarantine_error_docs(tables["issue_docs"], tables["comment_docs"], tables["user_docs"]), f"{out}/rejects")
    return tables


def land_from_tracker(spark: SparkSession, listings: DataFrame, repositories: DataFrame, fetcher_factory,
                      out_dir: str, concurrency: int = 8) -> dict[str, DataFrame]:
    """Read the listings, then :func:`crawl` what they call for; return the landing tables under ``out_dir``.

    ``listings`` has crawl_id, repo_id and listing_url (ending in ``page=``).
    """
    out = out_dir.rstrip("/")
    pages = FE.fetch_listing_pages(listings, fetcher_factory, concurrency).checkpoint()
    landed = write_stage(_with_doc_ids(pages, 3 << 40, ["crawl_id", "page"]).select(
        "doc_id", "crawl_id", "repo_id", "page", "fetched_at", "status", "body"), f"{out}/listing_pages")
    to_fetch = C.issues_to_fetch(C.crawl_listing_pages(landed), repositories)
    return {"listing_pages": landed, **crawl(to_fetch, FE.live_tracker(fetcher_factory, concurrency), out)}
