"""Checks and activity reports over the entity tables and the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackweave.constants import BOT_LOGINS, BOT_SUFFIX
from trackweave.functions import json as J
from trackweave.functions.keys import number_from_file_name
from trackweave.operators.entities import geocode, not_bot
from trackweave.operators.landing import ISSUE, USER, classify


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def issues_without_comments(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Issues with no comment of the same (repo_id, number); a long thread counts as one key."""
    keys = comments.select("repo_id", "number").where(F.col("number").isNotNull()).distinct()
    return issues.join(keys, ["repo_id", "number"], "left_anti").select("repo_id", "number", "n_comments")


def comments_dropped_from_wide(comments: DataFrame, issues: DataFrame, users: DataFrame) -> DataFrame:
    """Every comment absent from the wide table, with the first reason that applies."""
    profiles = users.select(F.col("user_login").alias("_login")).distinct()
    authored = (issues.select("repo_id", "number", "issue_user_login")
                .join(profiles, F.col("issue_user_login") == F.col("_login"), "left")
                .select("repo_id", "number", "issue_user_login",
                        F.col("_login").isNotNull().alias("_author_profile"),
                        F.lit(True).alias("_issue_found")))
    c = comments.select("comment_id", "repo_id", "number", "comment_user_login")
    c = c.join(authored, ["repo_id", "number"], "left")
    c = (c.join(profiles, F.col("comment_user_login") == F.col("_login"), "left")
         .withColumn("_commenter_profile", F.col("_login").isNotNull()))
    reason = (F.when(~not_bot("comment_user_login"), F.lit("bot"))
              .when(F.col("number").isNull() | F.col("_issue_found").isNull(), F.lit("no_issue"))
              .when(~not_bot("issue_user_login"), F.lit("bot_issue"))
              .when(F.col("issue_user_login").isNull() | ~F.col("_author_profile"), F.lit("no_author_profile"))
              .when(F.col("comment_user_login").isNull() | ~F.col("_commenter_profile"),
                    F.lit("no_commenter_profile")))
    return (c.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("comment_id", "repo_id", "number", "comment_user_login", "reason"))


def top_commenters(wide: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active commenters: comments, issues reached and reactions received."""
    per = wide.groupBy(F.col("comment_user_login").alias("user_login")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("repo_id", "number").alias("issues"),
        _sum0("comment_reactions_total_count").alias("reactions"))
    top = per.orderBy(F.col("comments").desc(), F.col("user_login").asc()).limit(k)
    w = Window.orderBy(F.col("comments").desc(), F.col("user_login").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_login", "comments",
                      "issues", "reactions")


def label_activity(issues: DataFrame, counts: DataFrame) -> DataFrame:
    """Per label name: issues carrying it, their wide-table comments and those comments' reactions.

    ``counts`` has comments and comment_reactions per issue, so labels multiply issues, not comments.
    """
    labels = (issues.select("repo_id", "number", F.explode(F.array_distinct("label_names")).alias("label"))
              .where(F.col("label").isNotNull()))
    return labels.join(counts, ["repo_id", "number"], "left").groupBy("label").agg(
        F.count(F.lit(1)).alias("issues"), _sum0("comments").alias("comments"),
        _sum0("comment_reactions").alias("comment_reactions"))


def is_bot_like(login: F.Column) -> F.Column:
    return login.isin(*BOT_LOGINS) | login.endswith(BOT_SUFFIX)


def bot_activity(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Issues and comments per bot-like login (a listed bot or any login ending in [bot])."""
    i = (issues.select(F.col("issue_user_login").alias("user_login"))
         .where(is_bot_like(F.col("user_login"))).groupBy("user_login").agg(F.count(F.lit(1)).alias("issues")))
    c = (comments.select(F.col("comment_user_login").alias("user_login"))
         .where(is_bot_like(F.col("user_login"))).groupBy("user_login").agg(F.count(F.lit(1)).alias("comments")))
    both = i.join(c, "user_login", "full")
    return both.select("user_login", F.col("user_login").isin(*BOT_LOGINS).alias("listed"),
                       F.coalesce("issues", F.lit(0)).alias("issues"),
                       F.coalesce("comments", F.lit(0)).alias("comments"))


def users_by_place(users: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Profiled users per matched gazetteer place, plus one all-null row for the unmatched."""
    geo = geocode(users.select("user_login", "location"), gazetteer)
    return geo.groupBy(F.col("_place").alias("place"), F.col("_region").alias("region"),
                       F.col("_lat").alias("lat"), F.col("_lon").alias("lon")).agg(
        F.count(F.lit(1)).alias("users"))


def edited_comments(elements: DataFrame) -> DataFrame:
    """Comments whose text differs between landed fetches.

    ``elements`` has comment_id, body and updated_at, one row per fetched copy.
    A null body counts as one more distinct value.
    """
    versions = (F.count_distinct("body") + F.max(F.col("body").isNull().cast("int"))).cast("bigint")
    per = elements.where(F.col("comment_id").isNotNull()).groupBy("comment_id").agg(
        versions.alias("versions"), F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"))
    return per.where(F.col("versions") >= 2)


def stale_profiles(user_docs: DataFrame) -> DataFrame:
    """Profiles whose latest fetch failed, or whose location differs between good fetches.

    One row per login (from the file name; null logins are left out) that has at least
    one good fetch and either flag set.  Copies of a doc count once.  Fetches are
    ordered by (fetched_at, doc_id); a missing location is one more value, so a
    location that appears or disappears counts as a change.
    """
    good = F.col("reason").isNull()
    docs = (classify(user_docs, USER).where(F.col("login").isNotNull())
            .select("login", "doc_id", "fetched_at", good.alias("good"),
                    F.when(good, J.get(F.col("v"), "$.location", "string")).alias("location"))
            .distinct())
    order = F.struct("fetched_at", "doc_id")
    good_order = F.when(F.col("good"), order)
    good_loc = F.when(F.col("good"), F.col("location"))
    per = docs.groupBy("login").agg(
        F.sum(F.col("good").cast("bigint")).alias("good_fetches"),
        F.sum((~F.col("good")).cast("bigint")).alias("failed_fetches"),
        F.max_by(F.struct("good", "fetched_at"), order).alias("last"),
        F.min_by("location", good_order).alias("first_location"),
        F.max_by("location", good_order).alias("last_location"),
        F.min(good_loc).alias("_lo"), F.max(good_loc).alias("_hi"), F.count(good_loc).alias("_n"))
    changed = ((F.col("_lo") != F.col("_hi"))
               | ((F.col("_n") > 0) & (F.col("_n") < F.col("good_fetches"))))
    return (per.where(F.col("good_fetches") > 0)
            .select("login", "good_fetches", "failed_fetches",
                    F.col("last.fetched_at").alias("last_fetched_at"),
                    (~F.col("last.good")).alias("last_fetch_failed"),
                    F.coalesce(changed, F.lit(False)).alias("location_changed"),
                    "first_location", "last_location")
            .where(F.col("last_fetch_failed") | F.col("location_changed")))


def stale_landed_issues(issue_docs: DataFrame) -> DataFrame:
    """Snapshot issues now closed, or whose latest fetch failed."""
    c = (classify(issue_docs, ISSUE).withColumn("number", number_from_file_name("file_name"))
         .where(F.col("number").isNotNull()))
    good = F.col("reason").isNull()
    order = F.struct("fetched_at", "doc_id")
    per = c.groupBy("repo_id", "number").agg(
        F.max_by(F.when(good, F.col("body")), F.when(good, order)).alias("win_body"),
        F.max(good.cast("int")).alias("any_good"),
        F.max_by(F.struct(good.alias("good"), F.col("fetched_at")), order).alias("last"))
    snap = per.where(F.col("any_good") == 1)
    state = J.get(J.parse("win_body"), "$.state", "string")
    reason = (F.when(state == "closed", F.lit("closed"))
              .when(~F.col("last.good"), F.lit("last_fetch_failed")))
    return (snap.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("repo_id", "number", "reason", F.col("last.fetched_at").alias("last_fetched_at")))


def repo_issue_overview(repositories: DataFrame, issues: DataFrame, open_issues: DataFrame,
                        comments: DataFrame, wide: DataFrame) -> DataFrame:
    """Per repository: issues, open issues, comments, distinct commenters and wide rows."""
    def count_by_repo(df, name):
        return df.groupBy("repo_id").agg(F.count(F.lit(1)).alias(name))

    numbered = comments.where(F.col("number").isNotNull())
    c = numbered.groupBy("repo_id").agg(F.count(F.lit(1)).alias("comments"),
                                        F.count_distinct("comment_user_login").alias("commenters"))
    out = repositories.select("repo_id", "full_name")
    for part in (count_by_repo(issues, "issues"), count_by_repo(open_issues, "open_issues"), c,
                 count_by_repo(wide, "wide_rows")):
        out = out.join(part, "repo_id", "left")
    cols = ["issues", "open_issues", "comments", "commenters", "wide_rows"]
    return out.select("repo_id", "full_name", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in cols])


def comment_count_mismatch(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Issues whose tracker comment count differs from the comments landed."""
    landed = comments.where(F.col("number").isNotNull()).groupBy("repo_id", "number").agg(
        F.count(F.lit(1)).alias("landed"))
    j = issues.select("repo_id", "number", "n_comments").join(landed, ["repo_id", "number"], "left")
    j = j.withColumn("landed", F.coalesce("landed", F.lit(0)).cast("bigint"))
    return (j.where(F.col("n_comments").isNull() | (F.col("n_comments") != F.col("landed")))
            .select("repo_id", "number", "n_comments", "landed",
                    (F.col("n_comments") - F.col("landed")).alias("difference")))


def unloaded_issue_files(issue_docs: DataFrame, issues: DataFrame) -> DataFrame:
    """Landed issue files whose (repo_id, file number) has no issue table row."""
    order = F.struct("fetched_at", "doc_id")
    files = issue_docs.groupBy("repo_id", "file_name").agg(
        F.count_distinct("doc_id").alias("docs"), F.max_by("status", order).alias("last_status"))
    files = files.withColumn("number", number_from_file_name("file_name"))
    keys = issues.select("repo_id", "number")
    return files.join(keys, ["repo_id", "number"], "left_anti").select(
        "repo_id", "file_name", "number", "docs", "last_status")


def approx_distinct_commenters(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per repository, an estimate of the distinct commenters (HyperLogLog++, ``rsd`` relative error)."""
    return (comments.where(F.col("comment_user_login").isNotNull())
            .groupBy("repo_id").agg(F.approx_count_distinct("comment_user_login", rsd).alias("commenters")))


def first_response_times(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Per issue, the first comment by someone other than its author or a listed bot.

    The earliest such comment (ties: smaller comment_id) gives first_response_at,
    first_responder and response_hours after the issue's creation; an issue that
    has none keeps nulls, so unanswered issues are listed too.
    """
    authors = issues.select("repo_id", "number", "issue_user_login", "issue_created_at")
    reply = F.struct("comment_created_at", "comment_id", "comment_user_login")
    # One row per issue and commenter meets the issue, however long the thread.
    replies = (comments.where(F.col("comment_user_login").isNotNull() & not_bot("comment_user_login"))
               .where(F.col("comment_created_at").isNotNull())
               .groupBy("repo_id", "number", "comment_user_login").agg(F.min(reply).alias("reply"))
               .join(authors.select("repo_id", "number", "issue_user_login"), ["repo_id", "number"])
               .where(~F.col("comment_user_login").eqNullSafe(F.col("issue_user_login"))))
    first = replies.groupBy("repo_id", "number").agg(F.min("reply").alias("f"))
    out = authors.join(first, ["repo_id", "number"], "left")
    hours = (F.unix_micros(F.col("f.comment_created_at")) - F.unix_micros(F.col("issue_created_at"))) / F.lit(3.6e9)
    return out.select("repo_id", "number", "issue_created_at",
                      F.col("f.comment_created_at").alias("first_response_at"),
                      F.col("f.comment_user_login").alias("first_responder"), hours.alias("response_hours"))


def comment_activity_by_month(comments: DataFrame) -> DataFrame:
    """Per repository and UTC month of creation: non-bot comments, distinct commenters and issues."""
    c = comments.where(not_bot("comment_user_login") & F.col("number").isNotNull())
    month = F.date_format(F.to_utc_timestamp(F.col("comment_created_at"), F.current_timezone()), "yyyy-MM")
    return c.groupBy("repo_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_distinct("comment_user_login").alias("commenters"),
        F.count_distinct("number").alias("issues"))
