"""Jobs: each reads the landing tables under a folder and returns one result table.

Every function takes ``(spark, root)`` where ``root`` holds ``<table>.parquet``
for the landing tables (issue_docs, comment_docs, user_docs, listing_pages), the
lookups (repositories, gazetteer) and the vector tables (issue_vectors,
search_requests).  They compose the operators in :mod:`trackweave.operators`;
jobs that must persist tables write under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave import schemas
from trackweave.constants import DEFAULT_SUBJECT, VECTOR_DIM
from trackweave.functions import json as J
from trackweave.functions.keys import cast_key as _cast_key
from trackweave.functions.keys import issue_detail_url, issue_file_name, listing_url
from trackweave.functions.keys import key_text as _key_text
from trackweave.functions.keys import number_from_comments_url as _nfc
from trackweave.functions.keys import number_from_file_name as _nff
from trackweave.functions.keys import number_from_html_url as _nfh
from trackweave.functions.keys import profile_url, thread_file_name, user_file_name
from trackweave.functions.text import code_points, utf8_bytes
from trackweave.operators import audit as A
from trackweave.operators import crawl as C
from trackweave.operators import discussion as D
from trackweave.operators import enrich as M
from trackweave.operators import entities as E
from trackweave.operators import history as H
from trackweave.operators import fields, merges, places, subjects, texts
from trackweave.operators import landing as L
from trackweave.operators import ordinals as O
from trackweave.operators import vectors as V
from trackweave.operators import wide as W
from trackweave.plans import tracker as P
from trackweave.session import new_run_dir, work_dir
from trackweave.sources import fetch as FE
from trackweave.sources import files as FS
from trackweave.sources import landing as src
from trackweave.sources import tables


# ---- landing snapshots -------------------------------------------------------

def land_issue_docs(spark: SparkSession, root: str) -> DataFrame:
    """Latest good issue response per (repo_id, file number)."""
    return L.land_issue_docs(src.issue_docs(spark, root))


def land_comment_docs(spark: SparkSession, root: str) -> DataFrame:
    """Latest good thread page per (comments_url, page)."""
    return L.land_comment_docs(src.comment_docs(spark, root))


def land_user_docs(spark: SparkSession, root: str) -> DataFrame:
    """Latest good profile per login."""
    return L.land_user_docs(src.user_docs(spark, root))


def quarantine_error_docs(spark: SparkSession, root: str) -> DataFrame:
    """Unusable issue, comment and user responses with the reason each was rejected."""
    return L.quarantine_error_docs(src.issue_docs(spark, root), src.comment_docs(spark, root),
                                   src.user_docs(spark, root))


def parse_issue_docs(spark: SparkSession, root: str) -> DataFrame:
    """Every issue response read with the declared schema, marked usable or not."""
    return L.parse_issue_docs(src.issue_docs(spark, root))


def explode_comment_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every element of every good thread page, one row each."""
    return L.explode_comment_pages(src.comment_docs(spark, root))


# ---- entity tables -----------------------------------------------------------

def _issue_snapshot(spark, root):
    """Issue snapshot carrying the parsed body, for jobs that read fields of it."""
    return L.issue_snapshot(src.issue_docs(spark, root), content="v")


def _issues(spark, root) -> DataFrame:
    """Flat issues without the model column (enough for every join)."""
    return E.parse_issues(_issue_snapshot(spark, root))


def _comments(spark, root) -> DataFrame:
    return E.comment_table(L.comment_page_snapshot(src.comment_docs(spark, root), parsed=True))


def _profiles(spark, root) -> DataFrame:
    return L.profile_snapshot(src.user_docs(spark, root), parsed=True)


def _users(spark, root) -> DataFrame:
    return E.user_table(_profiles(spark, root), src.gazetteer(spark, root))


def _entities(spark, root) -> tuple[DataFrame, DataFrame, DataFrame]:
    return E.entities(src.issue_docs(spark, root), src.comment_docs(spark, root), src.user_docs(spark, root), src.gazetteer(spark, root))


def _wide(spark, root) -> DataFrame:
    return W.issue_with_comments(*_entities(spark, root))


def title_prompts(spark: SparkSession, root: str, n_words: int = 1) -> DataFrame:
    """Per issue, the model prompt asking for a short summary of its title."""
    return M.title_prompts(_issues(spark, root), src.repositories(spark, root), n_words)


def summarize_titles(spark: SparkSession, root: str, model_factory=M.KeywordTitleModel, model_name: str = "keyword",
                     store_dir: str | None = None, n_words: int = 1) -> DataFrame:
    """Per issue, the title model's reply (the offline keyword stand-in by default).

    Replies are stored under the work folder, or in ``store_dir``, and read again by a rerun.
    """
    store = store_dir or f"{work_dir(spark)}/title_replies"
    return M.summarize_titles(spark, title_prompts(spark, root, n_words), model_factory, store, model_name)


def issue_table(spark: SparkSession, root: str, model_factory=M.KeywordTitleModel) -> DataFrame:
    """Flat issue table with label names and the model's title subject."""
    issues = _issues(spark, root)
    prompts = M.title_prompts(issues, src.repositories(spark, root))
    return E.with_subjects(issues, M.summarize_titles(spark, prompts, model_factory))


def comment_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per comment id with the issue number parsed from its web URL."""
    return _comments(spark, root)


def user_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per profile with display name and gazetteer coordinates."""
    return _users(spark, root)


def issue_with_comments(spark: SparkSession, root: str) -> DataFrame:
    """The wide per-comment table joining issues, comments and both author profiles."""
    return _wide(spark, root)


def issue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per issue: commenter list, comment reactions and the issue's counters."""
    return W.issue_summary(*_entities(spark, root))


def issue_commenter_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Per issue: who commented and how many reactions the comments received."""
    return W.issue_commenter_reactions(*_entities(spark, root))


def commenters_per_issue(spark: SparkSession, root: str) -> DataFrame:
    """Per wide-table issue, one 'name (company)' entry per comment, in comment order."""
    return W.commenters_per_issue(*_entities(spark, root))


def comment_reactions_per_issue(spark: SparkSession, root: str) -> DataFrame:
    """Per wide-table issue, the sum of its comments' reaction totals (0 when all are missing)."""
    return W.comment_reactions_per_issue(*_entities(spark, root))


def issue_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per wide-table issue, the tracker's comment count and the issue's reaction counters, read once."""
    return W.issue_stats(*_entities(spark, root))


def unique_commenter_names(spark: SparkSession, root: str) -> DataFrame:
    """The distinct 'name (company)' entries of the per-issue commenter lists."""
    return W.unique_commenter_names(_wide(spark, root))


def distinct_label_sets(spark: SparkSession, root: str) -> DataFrame:
    """The distinct whole label lists of wide-table issues (order within a list counts)."""
    return W.distinct_label_sets(_wide(spark, root))


def issue_posters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct issue authors, bots included: the first half of the profiles to fetch."""
    return E.issue_posters(_issues(spark, root))


def comment_commenters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commenters, bots included: the second half of the profiles to fetch."""
    return E.comment_commenters(_comments(spark, root))


def geocode_locations(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct profile location with the gazetteer place it matches, or nulls."""
    return E.geocode_locations(_profiles(spark, root), src.gazetteer(spark, root))


def name_company(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's display string 'name (company)', missing parts written as None."""
    return E.name_company_table(_profiles(spark, root))


def open_issues(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot issues (not pull requests) whose state is exactly 'open'."""
    return E.open_issues(_issue_snapshot(spark, root))


def drop_pull_requests(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot issues without the pull_request key, whatever that key's value."""
    return E.drop_pull_requests(_issue_snapshot(spark, root))


def drop_bots(spark: SparkSession, root: str) -> DataFrame:
    """Comments not written by one of the listed bot accounts (exact match; null logins kept)."""
    return E.drop_bots(_comments(spark, root))


def label_names(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot issue, the names of its labels in order ([] when there are none)."""
    return E.label_names(_issue_snapshot(spark, root))


# ---- audits and reports ------------------------------------------------------



def issues_without_comments(spark: SparkSession, root: str) -> DataFrame:
    """Issues with no landed comment, which the wide table's inner join drops."""
    return A.issues_without_comments(_issues(spark, root), _comments(spark, root))


def comments_dropped_from_wide(spark: SparkSession, root: str) -> DataFrame:
    """Every comment absent from the wide table, with the first reason that applies."""
    return A.comments_dropped_from_wide(_comments(spark, root), _issues(spark, root), _users(spark, root))


def top_commenters(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most active commenters of the wide table with issues reached and reactions."""
    return A.top_commenters(_wide(spark, root), k)


def label_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per label: issues carrying it, their wide-table comments and those comments' reactions."""
    issues, comments, users = _entities(spark, root)
    return A.label_activity(issues, W.comment_counts(issues, comments, users))


def bot_activity(spark: SparkSession, root: str) -> DataFrame:
    """Issues and comments of bot-like accounts (listed bots and logins ending in [bot])."""
    return A.bot_activity(_issues(spark, root), _comments(spark, root))


def users_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Profiled users per matched gazetteer place, with one row for users without coordinates."""
    return A.users_by_place(_users(spark, root), src.gazetteer(spark, root))


def edited_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments whose body changed between fetched copies of their thread pages."""
    docs = src.comment_docs(spark, root)
    good = L.classify(docs, L.COMMENT).where(F.col("reason").isNull())
    rows = good.select("doc_id", F.posexplode(J.as_array(F.col("v"))).alias("position", "e"))
    e = F.col("e")
    elements = rows.select("doc_id", "position", J.get(e, "$.id", "bigint").alias("comment_id"),
                           J.get(e, "$.body", "string").alias("body"),
                           J.get(e, "$.updated_at", "timestamp").alias("updated_at"))
    return A.edited_comments(elements)


def stale_landed_issues(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot issues that are now closed or whose latest fetch failed."""
    return A.stale_landed_issues(src.issue_docs(spark, root))


def repo_issue_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: issues, open issues, comments, distinct commenters and wide rows."""
    return A.repo_issue_overview(src.repositories(spark, root), _issues(spark, root), open_issues(spark, root),
                                 _comments(spark, root), _wide(spark, root))


def comment_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Issues whose tracker comment count differs from the comments landed."""
    return A.comment_count_mismatch(_issues(spark, root), _comments(spark, root))


def unloaded_issue_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed issue files whose number never reached the issue table, with the last status."""
    return A.unloaded_issue_files(src.issue_docs(spark, root), _issues(spark, root))


def first_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Per issue, when and by whom it first got a reply from someone other than its author."""
    return A.first_response_times(_issues(spark, root), _comments(spark, root))


def stale_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles whose latest fetch failed or whose location changed between good fetches."""
    return A.stale_profiles(src.user_docs(spark, root))


def comment_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and month: non-bot comments, distinct commenters and issues commented on."""
    return A.comment_activity_by_month(_comments(spark, root))


def approx_distinct_commenters(spark: SparkSession, root: str) -> DataFrame:
    """Per repository, a HyperLogLog estimate of the distinct commenters."""
    return A.approx_distinct_commenters(_comments(spark, root))


# ---- crawl and work lists ----------------------------------------------------

def crawl_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Items of the listing pages each crawl read before its first missing, failed or empty page."""
    return C.crawl_listing_pages(src.listing_pages(spark, root))


def crawl_resume_points(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: pages and items read, how the read ended and the page to request next."""
    return C.crawl_resume_points(src.listing_pages(spark, root))


def issues_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Open, non-pull-request, non-bot listing items whose details must be fetched."""
    return C.issues_to_fetch(crawl_listing_pages(spark, root), src.repositories(spark, root))


def issue_presence_check(spark: SparkSession, root: str) -> DataFrame:
    """For every issue chosen from the listings, whether the issue table has it."""
    return C.issue_presence_check(issues_to_fetch(spark, root), _issues(spark, root))


def threads_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """The comment thread of every landed issue, with its number and file name."""
    return C.threads_to_fetch(_issue_snapshot(spark, root))


def thread_pagination(spark: SparkSession, root: str) -> DataFrame:
    """Per thread: pages read while full, comments read, completeness and the next page."""
    return C.thread_pagination(L.comment_page_sizes(src.comment_docs(spark, root)))


def thread_refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """The next page to fetch of every issue thread not landed or not complete, as fetch keys."""
    return C.thread_refetch_plan(threads_to_fetch(spark, root), thread_pagination(spark, root))


def users_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Distinct issue authors and commenters with profile URL and file name."""
    return C.users_to_fetch(issue_posters(spark, root), comment_commenters(spark, root))


# ---- keys, names and measures --------------------------------------------------

def number_from_html_url(spark: SparkSession, root: str) -> DataFrame:
    """Issue number parsed from every distinct comment web URL, whatever the response's status."""
    pages = src.comment_docs(spark, root).select(J.parse("body").alias("v"))
    urls = pages.select(F.explode(J.as_array(F.col("v"))).alias("e")).select(
        J.get(F.col("e"), "$.html_url", "string").alias("html_url"))
    urls = urls.where(F.col("html_url").isNotNull()).distinct()
    return urls.select("html_url", _nfh("html_url").alias("number"))


def number_from_comments_url(spark: SparkSession, root: str) -> DataFrame:
    """Issue number parsed from every distinct thread API URL."""
    urls = src.comment_docs(spark, root).select("comments_url").distinct()
    return urls.select("comments_url", _nfc("comments_url").alias("number"))


def number_from_file_name(spark: SparkSession, root: str) -> DataFrame:
    """Issue number parsed from every distinct landed file name (all trailing digits)."""
    names = src.issue_docs(spark, root).select("file_name").distinct()
    return names.select("file_name", _nff("file_name").alias("number"))


def cast_issue_key(spark: SparkSession, root: str) -> DataFrame:
    """Text key of every landed file name and its integer reading (null when not a number)."""
    names = src.issue_docs(spark, root).select("file_name").distinct()
    return names.select("file_name", _key_text("file_name").alias("key_text")).withColumn(
        "key", _cast_key("key_text"))


def padded_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Landing file names of each issue, its thread and its author (numbers padded to 5 digits)."""
    i = _issues(spark, root)
    return i.select("repo_id", "number", issue_file_name("number").alias("issue_file"),
                    thread_file_name("number").alias("comment_file"),
                    F.when(F.col("issue_user_login").isNotNull(),
                           user_file_name("issue_user_login")).alias("author_file"))


def request_urls(spark: SparkSession, root: str) -> DataFrame:
    """Detail, thread and first listing-page URLs of each issue."""
    repos = src.repositories(spark, root).select("repo_id", "owner", "name")
    j = _issues(spark, root).select("repo_id", "number").join(repos, "repo_id", "inner")
    detail = issue_detail_url("owner", "name", "number")
    return j.select("repo_id", "number", detail.alias("detail_url"),
                    F.concat(detail, F.lit("/comments")).alias("thread_url"),
                    listing_url("owner", "name").alias("listing_url"))


def issue_text_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Characters (code points) and UTF-8 bytes of each issue's text."""
    i = _issues(spark, root)
    return i.select("repo_id", "number", code_points("issue_text").alias("chars"),
                    utf8_bytes("issue_text").alias("bytes"))


# ---- ordering ----------------------------------------------------------------

def ordered_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Within each repository, each issue's 0-based position in file-name (byte) order."""
    return O.ordered_by_file(L.issue_snapshot(src.issue_docs(spark, root), content=None))


def issue_ordinals(spark: SparkSession, root: str) -> DataFrame:
    """A dense 0-based row number of every issue in (repo_id, number) order."""
    return O.issue_ordinals(_issues(spark, root))


def nth_issue(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """The issue at 0-based position ``n`` of the issue table in key order."""
    return O.nth_issue(_issues(spark, root), n)


# ---- exchange and shape --------------------------------------------------------

def flatten_issue_json(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot issues flattened to one column per leaf path of the declared issue object."""
    kept = E.non_pull_requests(_issue_snapshot(spark, root))
    o = kept.select("repo_id", J.get(F.col("v"), "$", schemas.ISSUE_DDL).alias("o"))
    return o.select("repo_id", *FS.flatten(o, "o"))


def issues_csv_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The issue table written as headed CSV (lists as JSON text) and read back."""
    path = out_dir or new_run_dir(spark, "issues_csv")
    return FS.csv_round_trip(spark, _issues(spark, root), path)


def union_issue_batches(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows and listing rows of issues in one table, by column name."""
    detail = _issues(spark, root).select(
        F.lit("detail").alias("source"), "repo_id", "number", "title", "issue_user_login", "label_names",
        "issue_created_at", "n_comments", "issue_text", "author_association")
    items = C.crawl_listing_pages(src.listing_pages(spark, root), with_details=True)
    listing = items.where(~F.col("is_pull_request")).select(
        F.lit("listing").alias("source"), "repo_id", "number", "title",
        F.col("user_login").alias("issue_user_login"), "label_names",
        F.col("created_at").alias("issue_created_at"), F.col("comments").alias("n_comments"))
    return detail.unionByName(listing, allowMissingColumns=True)


def docs_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response as a file record: source, key, size in bytes, fetch time, status."""
    return FS.manifest({
        "issue": (src.issue_docs(spark, root), F.col("file_name")),
        "comment": (src.comment_docs(spark, root),
                    F.concat(F.col("comments_url"), F.lit("?page="), F.col("page").cast("string"))),
        "user": (src.user_docs(spark, root), F.col("file_name")),
        "listing": (src.listing_pages(spark, root),
                    F.concat(F.col("crawl_id").cast("string"), F.lit("/"), F.col("page").cast("string"))),
    })


def landing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per source: docs, good and rejected docs, distinct keys of good docs, entities.

    Every counted item becomes one (source, metric) row; a single pivoted count
    turns them into the report.
    """
    metrics = ["docs", "good_docs", "keys", "entities"]

    def tag(df, source, metric):
        return df.select(F.lit(source).alias("source"), F.lit(metric).alias("metric"))

    def one(source, docs, good, key_cols, entities):
        return [tag(docs.select("doc_id").distinct(), source, "docs"),
                tag(good.select("doc_id").distinct(), source, "good_docs"),
                tag(good.select(*key_cols).distinct(), source, "keys"),
                tag(entities, source, "entities")]

    idocs, cdocs, udocs = src.issue_docs(spark, root), src.comment_docs(spark, root), src.user_docs(spark, root)
    ldocs = src.listing_pages(spark, root)
    igood = (L.classify(idocs, L.ISSUE).where(F.col("reason").isNull())
             .withColumn("number", _nff("file_name")))
    cgood = L.classify(cdocs, L.COMMENT).where(F.col("reason").isNull())
    ugood = L.classify(udocs, L.USER).where(F.col("reason").isNull())
    lgood = ldocs.where(C.listing_doc_good(F.col("status"), J.parse("body")))
    parts = (one("listing", ldocs, lgood, ["crawl_id", "page"], crawl_listing_pages(spark, root))
             + one("issue", idocs, igood, ["repo_id", "number"], _issues(spark, root))
             + one("comment", cdocs, cgood, ["comments_url", "page"], _comments(spark, root))
             + one("user", udocs, ugood, ["login"], _users(spark, root)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("source").pivot("metric", metrics).count()
    c = {m: F.coalesce(F.col(m), F.lit(0)).cast("bigint") for m in metrics}
    sources = spark.createDataFrame([(s,) for s in ("listing", "issue", "comment", "user")], "source string")
    return sources.join(counts, "source", "left").select("source", c["docs"].alias("docs"), c["good_docs"].alias("good_docs"),
                         (c["docs"] - c["good_docs"]).alias("rejected_docs"), c["keys"].alias("keys"),
                         c["entities"].alias("entities"))


# ---- crawling the tracker ------------------------------------------------------

def crawl_tracker(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Crawl the chosen issues, their threads and all profiles, and land the answers; one row per URL asked.

    The folder's ``recorded_responses`` stand for the tracker.  The landing tables and rejects are
    written under ``out_dir`` (a new work folder by default).
    """
    tracker = FE.recorded_tracker(src.recorded_responses(spark, root))
    return P.crawl(issues_to_fetch(spark, root), tracker, out_dir or new_run_dir(spark, "crawl"))["answers"]


def fetch_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Ask again for every landed issue, first thread page and profile: one raw response per key.

    The folder's ``recorded_responses`` stand for the tracker; keys it doesn't know get null answers.
    """
    threads = threads_to_fetch(spark, root).where("comments_url is not null")
    issues = _issue_snapshot(spark, root).select("file_name", J.get(F.col("v"), "$.url", "string").alias("url")).where("url is not null")
    users = L.profile_snapshot(src.user_docs(spark, root)).select(user_file_name("login").alias("file_name"), profile_url("login").alias("url"))
    parts = [rows.select(F.lit(kind).alias("kind"), "url", "file_name") for kind, rows in
             [("issue", issues), ("comments", threads.withColumnRenamed("comments_url", "url")), ("user", users)]]
    return FE.ask(FE.recorded_tracker(src.recorded_responses(spark, root)), parts[0].union(parts[1]).union(parts[2]).distinct())


# ---- versions ------------------------------------------------------------------

def publish_wide_table(spark: SparkSession, root: str, cut: str = "2026-10-01T00:00:00Z", table_dir: str | None = None) -> DataFrame:
    """Publish the wide table in place of its previous version, and report the comments that differ.

    The previous version is the table as of ``cut``: built from the docs fetched before, and published first.
    """
    path = table_dir or new_run_dir(spark, "wide_table")
    docs = [src.issue_docs(spark, root), src.comment_docs(spark, root), src.user_docs(spark, root)]
    places = src.gazetteer(spark, root)
    earlier = [rows.where(F.col("fetched_at") < F.lit(cut).cast("timestamp")) for rows in docs]
    old, new = (tables.publish(W.issue_with_comments(*E.entities(*some, places)), path) for some in (earlier, docs))
    return H.changed_rows(old, new, "comment_id", ["repo_id", "number"])


def issue_label_history(spark: SparkSession, root: str) -> DataFrame:
    """How each issue's labels changed from one landed fetch to the next, later crawls included."""
    return H.issue_label_history(src.issue_docs(spark, root).unionByName(src.issue_refetches(spark, root)))


def merge_issue_refetches(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge later crawls' answers into the stored issue snapshot and say what became of each issue.

    Both snapshots are written under ``out_dir`` (a new work folder by default), the stored one first.
    """
    path = out_dir or new_run_dir(spark, "issue_documents")
    stored = tables.write_keyed_snapshot(None, L.land_issue_docs(src.issue_docs(spark, root)), merges.KEYS, f"{path}/stored")
    return merges.merge_refetches(stored, L.land_issue_docs(src.issue_refetches(spark, root)), f"{path}/merged")


def stable_entity_ids(spark: SparkSession, root: str, cut: str = "2026-10-01T00:00:00Z", key_dir: str | None = None) -> DataFrame:
    """Number the issues known before ``cut``, then those that all docs add; nobody's id changes."""
    path, docs = key_dir or new_run_dir(spark, "entity_ids"), src.issue_docs(spark, root)
    merges.stable_entity_ids(L.issue_keys(docs.where(F.col("fetched_at") < F.lit(cut).cast("timestamp"))), path)
    return merges.stable_entity_ids(L.issue_keys(docs), path)


# ---- discussions ---------------------------------------------------------------

def issue_participants(spark: SparkSession, root: str) -> DataFrame:
    """Per issue and commenter: comments, reactions received and time span."""
    return W.issue_participants(*_entities(spark, root))


def issues_awaiting_maintainer(spark: SparkSession, root: str) -> DataFrame:
    """Open issues where a maintainer has not had the last word, with how many posts wait and since when."""
    return D.awaiting_maintainer(_issue_snapshot(spark, root), D.comment_posts(L.comment_page_snapshot(src.comment_docs(spark, root), parsed=True)))


def contributor_influence(spark: SparkSession, root: str) -> DataFrame:
    """Score participants by whose issues they answer; answers on one's own issues don't count."""
    people = W.issue_participants(*_entities(spark, root), "issue_user_login")
    pairs = people.select(F.col("issue_user_login").alias("author"), F.col("user_login").alias("answerer"), F.col("comments").alias("n"))
    return D.contributor_influence(pairs.where("author <> answerer"))


def strip_issue_templates(spark: SparkSession, root: str) -> DataFrame:
    """Issue texts without the lines of their repository's issue templates."""
    docs = src.issue_docs(spark, root).unionByName(src.templated_issue_docs(spark, root))
    return texts.strip_template_lines(E.parse_issues(L.issue_snapshot(docs, content="v")), src.issue_templates(spark, root))


def discussion_text_index(spark: SparkSession, root: str, out_dir: str | None = None, encoder_factory=M.HashingEncoder) -> DataFrame:
    """Move the wide table's texts into one searchable collection, each once, and leave a slim table with their ids."""
    path = out_dir or new_run_dir(spark, "discussion_texts")
    return texts.index_texts(tables.write_stage(_wide(spark, root), f"{path}/wide"), path, encoder_factory)[0]


def summarize_discussions(spark: SparkSession, root: str, limit: int = 12_000, out_dir: str | None = None,
                          model_factory=M.KeywordTitleModel) -> DataFrame:
    """Each issue's transcript in parts of ``limit`` characters with the model's replies; summaries are written beside them."""
    path = out_dir or new_run_dir(spark, "discussion_summaries")
    return texts.summarize_discussions(tables.write_stage(_wide(spark, root), f"{path}/wide"), path, model_factory, limit)[0]


def geocode_free_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct profile location with the place named anywhere in it."""
    return places.geocode_free_text(L.profile_locations(src.user_docs(spark, root)), src.place_names(spark, root))


def discovered_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field found in the landed responses, with its types, counts and first and last fetch."""
    return fields.discovered_fields({name: src.read_docs(spark, root, name, ["doc_id", "fetched_at", "body"])
                                     for name in ("issue_docs", "comment_docs", "user_docs")})


# ---- vectors and models --------------------------------------------------------



def text_and_vector_size(spark: SparkSession, root: str) -> DataFrame:
    """Collection rows per vector size, to find vectors of the wrong dimension."""
    return V.text_and_vector_size(src.issue_vectors(spark, root))


def vector_build_entities(spark: SparkSession, root: str) -> DataFrame:
    """Collection entities {id, vector, text, subject} with the issue table's text."""
    return V.build_entities(src.issue_vectors(spark, root), _issues(spark, root))


def vector_insert(spark: SparkSession, root: str, collection_dir: str | None = None) -> DataFrame:
    """Insert every issue vector into a fresh 768-dimension collection; return the collection."""
    path = collection_dir or new_run_dir(spark, "issue_collection")
    vectors = src.issue_vectors(spark, root)
    V.create_collection(spark, path, "id bigint, repo_id bigint, number bigint, subject string, "
                        "inserted_at timestamp, vector array<float>", VECTOR_DIM)
    collection, _rejects = V.insert(spark, path, vectors)
    return collection


def vector_query(spark: SparkSession, root: str, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Collection entities whose subject equals ``subject`` exactly, without ranking."""
    return V.vector_query(src.issue_vectors(spark, root), subject).select(
        "id", "subject", "repo_id", "number", "inserted_at")


def vector_delete(spark: SparkSession, root: str, subject: str = DEFAULT_SUBJECT,
                  out_dir: str | None = None) -> DataFrame:
    """Remove entities of a subject and write the remaining collection as a new snapshot."""
    path = out_dir or new_run_dir(spark, "collection_after_delete")
    remaining = V.vector_delete(src.issue_vectors(spark, root), subject).select(
        "id", "repo_id", "number", "subject", "inserted_at", "vector")
    remaining.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """Per search request, the k most similar entities by cosine similarity."""
    return V.search(spark, src.issue_vectors(spark, root), src.search_requests(spark, root), use_filter=False)


def vector_search_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Vector search among entities whose subject equals the request's filter."""
    return V.search(spark, src.issue_vectors(spark, root), src.search_requests(spark, root), use_filter=True)


def approx_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top-k search: float32 pre-scoring, exact re-scoring of candidates."""
    return V.search(spark, src.issue_vectors(spark, root), src.search_requests(spark, root),
                    use_filter=False, exact=False)


def embed_documents(spark: SparkSession, root: str, encoder_factory=M.HashingEncoder) -> DataFrame:
    """Issue text vectors from the document encoder (the hashing stand-in by default)."""
    return M.embed_documents(_issues(spark, root), encoder_factory)


def embed_queries(spark: SparkSession, root: str, encoder_factory=M.HashingEncoder) -> DataFrame:
    """Search request vectors from the encoder's query entry point (hashing stand-in by default)."""
    return M.embed_queries(src.search_requests(spark, root), encoder_factory)


def issue_vector_index(spark: SparkSession, root: str, collection_dir: str | None = None,
                       encoder_factory=M.HashingEncoder, model_factory=M.KeywordTitleModel) -> DataFrame:
    """One entity per wide-table issue with text: id, text, subject and vector, inserted into a collection."""
    wide_issues = _wide(spark, root).select("repo_id", "number").distinct()
    issues = issue_table(spark, root, model_factory).join(wide_issues, ["repo_id", "number"], "left_semi")
    ents = (issues.where(F.col("issue_text").isNotNull())
            .select("repo_id", F.col("number").alias("id"), F.col("issue_text").alias("text"),
                    F.col("llm_title_subject").alias("subject")))
    ents = M.encode(ents, "text", encoder_factory)
    path = collection_dir or new_run_dir(spark, "issue_text_collection")
    V.create_collection(spark, path, "repo_id bigint, id bigint, text string, subject string, "
                        "vector array<float>", VECTOR_DIM)
    collection, _rejects = V.insert(spark, path, ents)
    return collection


def semantic_issue_search(spark: SparkSession, root: str, encoder_factory=M.HashingEncoder) -> DataFrame:
    """Search issues by text: one encoder turns issues and requests into vectors.

    All issues with a text are searched, with the request's subject filter applied first.  Subjects come
    from the collection; an issue that isn't in it has none.
    """
    v = F.col("v")
    texts = E.non_pull_requests(_issue_snapshot(spark, root)).select(
        "repo_id", "number", J.get(v, "$.id", "bigint").alias("id"), J.get(v, "$.body", "string").alias("issue_text"))
    known = src.issue_vectors(spark, root).groupBy("repo_id", "number").agg(F.max_by(F.struct("subject", "inserted_at"), "inserted_at").alias("e"))
    listed = texts.where("id is not null and issue_text is not null").join(known, ["repo_id", "number"], "left").select("*", "e.*").drop("e")
    entities = M.encode(listed, "issue_text", encoder_factory).drop("issue_text")
    requests = src.search_requests(spark, root).drop("vector")
    encoded = M.encode(requests, "query_text", encoder_factory, queries=True)
    return V.search(spark, entities, encoded, use_filter=True)


def fill_missing_subjects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Subjects predicted from vectors, for issues that have none and for those held out to measure the result."""
    return subjects.fill_missing_subjects(src.issue_vectors(spark, root), out_dir or new_run_dir(spark, "filled_subjects"))[0]


def crawl_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The failed listing page that ended each crawl which stopped on one."""
    return C.crawl_rejects(src.listing_pages(spark, root))


def vector_insert_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Issue vectors that an insert into the 768-dimension collection rejects, with the reason."""
    checked = V.check_inserts(src.issue_vectors(spark, root), VECTOR_DIM)
    return checked.where(F.col("reject_reason").isNotNull()).select(
        "id", "repo_id", "number", "inserted_at", F.size("vector").alias("dim"), "reject_reason")
