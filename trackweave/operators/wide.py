"""The wide per-comment analysis table and its per-issue rollups.

Join order is chosen for the data's shape: the comment side is the large one and
the issue side carries long issue bodies.  Issues are joined to their author's
profile first (small joins), comments to their author's profile next, and the two
are joined last, so the long issue text is attached after the last shuffle of
comment rows instead of being carried through it.  Hot keys (one issue with a
large share of comments, one very active commenter) are inner sort-merge joins
that adaptive execution splits when a partition is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave.constants import REACTION_KEYS
from trackweave.operators.entities import not_bot

PROFILE_FIELDS = ("name", "company", "name_company", "email", "followers", "location",
                  "location_lat", "location_lon")

ISSUE_KEYS = ["repo_id", "number"]
ISSUE_COUNTERS = tuple(f"issue_reactions_{s}" for _, s in REACTION_KEYS)
COMMENT_COUNTERS = tuple(f"comment_reactions_{s}" for _, s in REACTION_KEYS)


def _block(prefix: str) -> list[str]:
    return [f"{prefix}_user_login_{f}" for f in PROFILE_FIELDS]


WIDE_COLUMNS = (
    "repo_id", "comment_id", "number", "title", "issue_text", "label_names",
    "issue_user_login", "author_association", *_block("issue"),
    "issue_created_at", "issue_updated_at", *ISSUE_COUNTERS, "n_comments",
    "comment_text", "comment_user_login", *_block("comment"),
    "comment_created_at", "comment_updated_at", *COMMENT_COUNTERS,
)


def _profiles(users: DataFrame, role: str) -> DataFrame:
    """Non-bot user profiles renamed for one role ('issue' or 'comment')."""
    kept = users.where(not_bot("user_login"))
    return kept.selectExpr(f"user_login AS {role}_user_login",
                           *[f"{f} AS {role}_user_login_{f}" for f in PROFILE_FIELDS])


def _commented(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Non-bot comments with the profile of their commenter."""
    return (comments.where(not_bot("comment_user_login"))
            .join(_profiles(users, "comment"), "comment_user_login", "inner"))


def issue_with_comments(issues: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """One row per non-bot comment on a non-bot issue whose author and commenter have profiles."""
    issue_cols = ["repo_id", "number", "title", "issue_text", "label_names", "issue_user_login",
                  "author_association", "issue_created_at", "issue_updated_at",
                  *ISSUE_COUNTERS, "n_comments"]
    authored = (issues.selectExpr(*issue_cols).where(not_bot("issue_user_login"))
                .join(_profiles(users, "issue"), "issue_user_login", "inner"))
    wide = _commented(comments, users).join(authored, ISSUE_KEYS, "inner")
    return wide.selectExpr(*WIDE_COLUMNS)


def _known_issues(issues: DataFrame, users: DataFrame, *columns: str) -> DataFrame:
    """Keys and ``columns`` of the non-bot issues whose author has a profile."""
    authors = users.where(not_bot("user_login")).select(F.col("user_login").alias("issue_user_login"))
    return (issues.where(not_bot("issue_user_login")).join(authors, "issue_user_login", "left_semi")
            .select(*ISSUE_KEYS, *columns))


def _gathered(comments: DataFrame, users: DataFrame, with_list: bool, with_reactions: bool) -> DataFrame:
    """Comments rolled up per issue in two levels, so that a hot issue is split before it is gathered.

    Level one groups by issue and hour of comment creation: each chunk's entries
    are sorted there, in parallel, and its reactions summed.  Level two orders an
    issue's chunks by hour (the leading sort key) and concatenates them, which
    keeps the order (created_at, login, comment_id) while the final task only
    joins pre-sorted pieces.
    """
    first, second = [], []
    if with_list:
        entry = F.struct("comment_created_at", "comment_user_login", "comment_id", "comment_user_login_name_company")
        first.append(F.sort_array(F.collect_list(entry)).alias("_part"))
        ordered = F.sort_array(F.collect_list(F.struct("_chunk", "_part")))
        pieces = F.flatten(F.transform(ordered, lambda c: c.getField("_part")))
        second.append(F.transform(pieces, lambda e: e.getField("comment_user_login_name_company")).alias("commenters"))
    if with_reactions:
        first.append(F.sum("comment_reactions_total_count").alias("_reactions"))
        second.append(F.coalesce(F.sum("_reactions"), F.lit(0)).cast("bigint").alias("comment_reactions"))
    # Hours since the epoch: independent of the session time zone.
    hour = F.floor(F.unix_micros(F.col("comment_created_at")) / F.lit(3_600_000_000))
    return (_commented(comments, users).withColumn("_chunk", hour)
            .groupBy(*ISSUE_KEYS, "_chunk").agg(*first).groupBy(*ISSUE_KEYS).agg(*second))


def issue_summary(issues: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """One row per issue of the wide table: commenter list, comment reactions, issue counters.

    Like the other rollups it gathers the comments first and joins issues last, one row per
    issue on either side, so the join has no hot key.
    """
    known = _known_issues(issues, users, "n_comments", *ISSUE_COUNTERS)
    return _gathered(comments, users, True, True).join(known, ISSUE_KEYS)


def issue_commenter_reactions(issues: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    return _gathered(comments, users, True, True).join(_known_issues(issues, users), ISSUE_KEYS)


def commenters_per_issue(issues: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    return _gathered(comments, users, True, False).join(_known_issues(issues, users), ISSUE_KEYS)


def comment_reactions_per_issue(issues: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """Sum of comment reactions per issue."""
    return _gathered(comments, users, False, True).join(_known_issues(issues, users), ISSUE_KEYS)


def comment_counts(issues: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """Number of comments in the wide table per issue, and the sum of their reactions."""
    counts = _commented(comments, users).groupBy(*ISSUE_KEYS).agg(
        F.count(F.lit(1)).alias("comments"), F.sum("comment_reactions_total_count").alias("comment_reactions"))
    return counts.join(_known_issues(issues, users), ISSUE_KEYS)


def issue_participants(issues: DataFrame, comments: DataFrame, users: DataFrame, *issue_columns: str) -> DataFrame:
    """One row per issue and commenter of the wide table: comments, reactions received and time span.

    With ``issue_columns`` of the issue.  Comments are summed up before issues are joined, so a long
    thread is one row per commenter by then.
    """
    people = _commented(comments, users).groupBy(*ISSUE_KEYS, F.col("comment_user_login").alias("user_login")).agg(
        F.max("comment_user_login_name_company").alias("name_company"), F.count(F.lit(1)).alias("comments"),
        F.coalesce(F.sum("comment_reactions_total_count"), F.lit(0)).alias("reactions"),
        F.min("comment_created_at").alias("first_comment_at"), F.max("comment_created_at").alias("last_comment_at"))
    return people.join(_known_issues(issues, users, *issue_columns), ISSUE_KEYS)


def issue_stats(issues: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """Counters of the issues that have a comment in the wide table."""
    commented = _commented(comments, users).select(*ISSUE_KEYS).distinct()
    return _known_issues(issues, users, "n_comments", *ISSUE_COUNTERS).join(commented, ISSUE_KEYS, "left_semi")


def unique_commenter_names(wide: DataFrame) -> DataFrame:
    """Distinct entries of the per-issue commenter lists.

    Every wide row contributes exactly one list entry, so the distinct entries
    are the distinct display strings of the wide rows; reading them there avoids
    building and exploding the lists.
    """
    return (wide.select(F.col("comment_user_login_name_company").alias("name_company"))
            .where(F.col("name_company").isNotNull()).distinct())


def distinct_label_sets(wide: DataFrame) -> DataFrame:
    return wide.select("label_names").distinct()
