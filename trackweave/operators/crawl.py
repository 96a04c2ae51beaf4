"""Listing crawls, and the work lists derived from them and from landed docs.

A crawl reads a repository's listing pages 1, 2, 3, ... and stops before the first
page that is missing, failed or empty.  The stopping page is found per crawl from page
numbers only (no bodies), then the pages read are joined back and
their items exploded.  Thread pagination uses the same gap logic on page sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave import schemas
from trackweave.constants import THREAD_PAGE_SIZE
from trackweave.functions import json as J
from trackweave.functions.keys import (issue_detail_url, issue_file_name, number_from_comments_url,
                                       profile_url, thread_file_name, user_file_name)
from trackweave.operators.entities import non_pull_requests, not_bot
from trackweave.operators.landing import status_ok


def listing_doc_good(status: F.Column, v: F.Column) -> F.Column:
    """A listing doc is good when its status is missing or 200 and its body is an array of objects."""
    items = J.as_array(v)
    all_objects = F.forall(items, lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull())
    return status_ok(status) & items.isNotNull() & F.coalesce(all_objects, F.lit(False))


def listing_page_states(listing_pages: DataFrame, with_items: bool = False) -> DataFrame:
    """The counted doc of each (crawl_id, page) with its state: 'good', 'empty' or 'failed'.

    Where a page was landed more than once, the latest fetch counts.  Only ``with_items``
    carries the parsed pages through the shuffle, as column ``v``.
    """
    d = listing_pages.withColumn("v", J.parse("body"))
    items = J.as_array(F.col("v"))
    good = listing_doc_good(F.col("status"), F.col("v"))
    state = F.when(~good, F.lit("failed")).when(F.size(items) == 0, F.lit("empty")).otherwise(F.lit("good"))
    d = d.withColumn("state", state).withColumn("n_items", F.when(good, F.size(items)))
    payload = ["doc_id", "repo_id", "status", "state", "n_items"] + ["v"] * with_items
    latest = d.groupBy("crawl_id", "page").agg(F.max_by(F.struct(*payload), F.struct("fetched_at", "doc_id")).alias("w"))
    return latest.select("crawl_id", "page", "w.*")


def _stop_points(pages: DataFrame, key: str, stop_here: F.Column) -> DataFrame:
    """Per ``key``: first absent page number and first page where reading must stop.

    ``pages`` holds one row per (key, page); ``stop_here`` marks pages that end the read.  Each page
    looks for the next one by a join, so the pages of a long thread are never sorted in one task.
    """
    p = pages.where(F.col("page") >= 1).select(key, "page", stop_here.alias("_stops"))
    followed = p.select(key, (F.col("page") - 1).alias("page"), F.lit(True).alias("_next"))
    return p.join(followed, [key, "page"], "left").groupBy(key).agg(
        F.min("page").alias("_first"), F.min(F.when(F.col("_next").isNull(), F.col("page") + 1)).alias("_gap"),
        F.min(F.when(F.col("_stops"), F.col("page"))).alias("first_stop"),
    ).select(key, F.when(F.col("_first") == 1, F.col("_gap")).otherwise(F.lit(1)).alias("first_absent"), "first_stop")


def crawl_resume_points(listing_pages: DataFrame) -> DataFrame:
    """Per crawl: pages and items read, how the read ended and the page to request next."""
    states = listing_page_states(listing_pages)
    stops = _stop_points(states, "crawl_id", F.col("state") != "good")
    crawls = listing_pages.groupBy("crawl_id").agg(F.min("repo_id").alias("repo_id"))
    j = crawls.join(stops, "crawl_id", "left")
    first_absent = F.coalesce(F.col("first_absent"), F.lit(1))
    stop = F.least(first_absent, F.coalesce(F.col("first_stop"), first_absent))
    j = j.withColumn("stop", stop)
    read = (states.join(j.select("crawl_id", "stop"), "crawl_id")
            .where((F.col("page") >= 1) & (F.col("page") < F.col("stop")))
            .groupBy("crawl_id").agg(F.sum("n_items").alias("items")))
    stop_state = states.select("crawl_id", F.col("page").alias("stop"), F.col("state").alias("stop_state"))
    j = j.join(read, "crawl_id", "left").join(stop_state, ["crawl_id", "stop"], "left")
    ended = (F.when(F.col("stop_state") == "empty", F.lit("empty"))
             .when(F.col("stop_state") == "failed", F.lit("failed")).otherwise(F.lit("open")))
    pages_read = (F.col("stop") - 1).cast("int")
    return j.select("crawl_id", "repo_id", pages_read.alias("pages_read"),
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("items_read"), ended.alias("ended"),
                    F.when(ended != "empty", pages_read + 1).cast("int").alias("next_page"))


def crawl_rejects(listing_pages: DataFrame) -> DataFrame:
    """The failed page that ended each crawl which stopped on one."""
    points = (crawl_resume_points(listing_pages).where(F.col("ended") == "failed")
              .select("crawl_id", F.col("next_page").alias("page")))
    states = listing_page_states(listing_pages).select("crawl_id", "page", "doc_id", "status")
    return points.join(states, ["crawl_id", "page"]).select(
        "crawl_id", "page", "doc_id", "status", F.lit("failed").alias("reason"))


def crawl_listing_pages(listing_pages: DataFrame, with_details: bool = False) -> DataFrame:
    """Items of the pages each crawl read, one row per element."""
    states = listing_page_states(listing_pages, with_items=True)
    points = crawl_resume_points(listing_pages).select("crawl_id", (F.col("pages_read") + 1).alias("stop"))
    read = (states.join(points, "crawl_id").where((F.col("page") >= 1) & (F.col("page") < F.col("stop"))))
    items = read.select("crawl_id", "repo_id", "page",
                        F.posexplode(J.as_array(F.col("v"))).alias("position", "e"))
    e = F.col("e")
    o = J.get(e, "$", schemas.LISTING_ITEM_DDL)
    cols = [
        "crawl_id", "repo_id", "page", F.col("position").cast("int").alias("position"),
        o.getField("number").alias("number"), o.getField("id").alias("item_id"),
        o.getField("user").getField("login").alias("user_login"),
        J.has_key(e, "pull_request").alias("is_pull_request"), o.getField("state").alias("state"),
    ]
    if with_details:
        cols += [o.getField("title").alias("title"), J.name_list(e).alias("label_names"),
                 o.getField("created_at").alias("created_at"), o.getField("comments").alias("comments")]
    return items.select(*cols)


def issues_to_fetch(items: DataFrame, repositories: DataFrame) -> DataFrame:
    """Open, non-pull-request, non-bot listing items: the issue details to fetch."""
    chosen = (items.where(~F.col("is_pull_request") & (F.col("state") == "open") & not_bot("user_login"))
              .select("repo_id", "number").where(F.col("number").isNotNull()).distinct())
    repos = repositories.select("repo_id", "owner", "name")
    j = chosen.join(repos, "repo_id", "inner")
    return j.select("repo_id", "number", issue_detail_url("owner", "name", "number").alias("detail_url"),
                    issue_file_name("number").alias("file_name"))


def issue_presence_check(to_fetch: DataFrame, issues: DataFrame) -> DataFrame:
    """For each chosen issue, whether the issue table has it."""
    keys = issues.select("repo_id", "number").distinct().withColumn("_present", F.lit(True))
    j = to_fetch.select("repo_id", "number").join(keys, ["repo_id", "number"], "left")
    return j.select("repo_id", "number", F.coalesce("_present", F.lit(False)).alias("present"))


def threads_to_fetch(snapshot: DataFrame) -> DataFrame:
    """The comment thread of every landed non-pull-request issue, with its file name."""
    kept = non_pull_requests(snapshot)
    url = J.get(F.col("v"), "$.comments_url", "string")
    t = kept.select("repo_id", "number", url.alias("comments_url"))
    t = t.withColumn("thread_number", number_from_comments_url("comments_url"))
    return t.withColumn("file_name", F.when(F.col("thread_number").isNotNull(), thread_file_name("thread_number")))


def thread_pagination(sizes: DataFrame, page_size: int = THREAD_PAGE_SIZE) -> DataFrame:
    """Per thread: pages read while full, comments read, completeness and the next page.

    ``sizes`` has the number of comments ``n`` of every landed (comments_url, page).
    """
    stops = _stop_points(sizes, "comments_url", F.col("n") < page_size)
    urls = sizes.select("comments_url").distinct()
    j = urls.join(stops, "comments_url", "left")
    first_absent = F.coalesce(F.col("first_absent"), F.lit(1))
    complete = F.col("first_stop").isNotNull() & (F.col("first_stop") < first_absent)
    pages_read = F.when(complete, F.col("first_stop")).otherwise(first_absent - 1)
    j = j.withColumn("complete", complete).withColumn("pages_read", pages_read.cast("int"))
    read = (sizes.join(j.select("comments_url", "pages_read"), "comments_url")
            .where((F.col("page") >= 1) & (F.col("page") <= F.col("pages_read")))
            .groupBy("comments_url").agg(F.sum("n").alias("comments_read")))
    j = j.join(read, "comments_url", "left")
    return j.select("comments_url", "pages_read",
                    F.coalesce("comments_read", F.lit(0)).cast("bigint").alias("comments_read"), "complete",
                    F.when(~F.col("complete"), F.col("pages_read") + 1).cast("int").alias("next_page"))


def thread_refetch_plan(threads: DataFrame, pagination: DataFrame,
                        page_size: int = THREAD_PAGE_SIZE) -> DataFrame:
    """The next page to fetch of every issue thread that is not yet complete.

    ``threads`` is the thread list of the issue snapshot (:func:`threads_to_fetch`) and
    ``pagination`` the per-thread state of the landed pages (:func:`thread_pagination`).
    A thread with no landed page asks for page 1 ("not_landed"); a thread whose pages
    stop at a gap or end on a full page asks for the page after those read
    ("incomplete").  Complete threads are left out.  Each row carries the fetch key,
    request URL and the thread's file name.
    """
    t = threads.where(F.col("comments_url").isNotNull())
    p = pagination.select("comments_url", "complete", "next_page")
    j = t.join(p, "comments_url", "left").where(~F.coalesce(F.col("complete"), F.lit(False)))
    landed = F.col("complete").isNotNull()
    page = F.when(landed, F.col("next_page")).otherwise(F.lit(1)).cast("int")
    return j.select(
        "repo_id", "number", "comments_url", page.alias("page"),
        F.when(landed, F.lit("incomplete")).otherwise(F.lit("not_landed")).alias("reason"),
        F.concat_ws("|", "comments_url", page.cast("string")).alias("key"),
        F.concat(F.col("comments_url"), F.lit(f"?per_page={page_size}&page="), page.cast("string")).alias("url"),
        "file_name")


def users_to_fetch(posters: DataFrame, commenters: DataFrame) -> DataFrame:
    """Distinct issue authors and commenters with their profile URL and file name."""
    logins = posters.select("user_login").unionByName(commenters.select("user_login"))
    logins = logins.where(F.col("user_login").isNotNull()).distinct()
    return logins.select("user_login", profile_url("user_login").alias("profile_url"),
                         user_file_name("user_login").alias("file_name"))
