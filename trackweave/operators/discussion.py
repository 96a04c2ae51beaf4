"""Who waits for an answer in the discussion of issues, and whose answers count.

One thread may hold a large share of all comments, so posts are reduced to summaries that can be
merged (per issue and hour, or per issue and person) before an issue's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackweave import schemas
from trackweave.functions import json as J
from trackweave.functions.keys import number_from_html_url
from trackweave.operators.entities import comment_rows, non_pull_requests, not_bot
from trackweave.session import ensure_checkpoint_dir

ISSUE_KEYS = ["repo_id", "number"]
#: The relations to a repository that make somebody its maintainer.
MAINTAINERS = ("OWNER", "MEMBER", "COLLABORATOR")


def comment_posts(page_snapshot: DataFrame) -> DataFrame:
    """Per comment its issue, author, creation time and whether a maintainer wrote it, without its text."""
    post = F.struct("repo_id", number_from_html_url("o.html_url").alias("number"), F.col("o.user.login").alias("login"),
                    F.col("o.created_at").alias("created_at"), _by_maintainer(F.col("o.author_association")).alias("by_maintainer"))
    latest = F.max_by(post, F.struct("fetched_at", "doc_id", "position"))
    return comment_rows(page_snapshot).groupBy(F.col("o.id").alias("comment_id")).agg(latest.alias("p")).select("comment_id", "p.*")


def _by_maintainer(association: Column) -> Column:
    return F.coalesce(association.isin(*MAINTAINERS), F.lit(False))


def awaiting_maintainer(snapshot: DataFrame, posts: DataFrame) -> DataFrame:
    """Open issues whose last post isn't a maintainer's: the posts since then, and when they began and ended.

    ``snapshot`` is the issue snapshot and ``posts`` comes from :func:`comment_posts`.  Posts by the
    listed bots don't count.  An issue's comments are first summed up by hour of creation: what follows
    the hour's last maintainer.  Of an issue's hours, those since the last one with a maintainer then wait.
    """
    issue = J.get(F.col("v"), "$", schemas.ISSUE_DDL)
    issues = (non_pull_requests(snapshot).select(*ISSUE_KEYS, issue.alias("o")).where("o.state = 'open'")
              .select(*ISSUE_KEYS, F.col("o.user.login").alias("login"), F.col("o.created_at").alias("opened_at"),
                      _by_maintainer(F.col("o.author_association")).alias("opened_by_maintainer"))
              .where(not_bot("login")).drop("login"))
    at = F.struct("created_at", "comment_id")
    hour = F.floor(F.unix_micros("created_at") / F.lit(3_600_000_000))
    hours = (posts.where(not_bot("login") & F.col("number").isNotNull()).groupBy(*ISSUE_KEYS, hour.alias("hour"))
             .agg(F.collect_list(at).alias("posts"), F.max(F.when(F.col("by_maintainer"), at)).alias("answer"))
             .withColumn("open", F.expr("filter(posts, p -> answer IS NULL OR p > answer)"))
             .select(*ISSUE_KEYS, F.struct("hour", F.col("answer").isNotNull().alias("answered"), F.size("open").cast("long").alias("n"),
                                           F.array_min("open").alias("first"), F.array_max("posts").alias("last")).alias("h")))
    threads = hours.groupBy(*ISSUE_KEYS).agg(
        F.max(F.when(F.col("h.answered"), F.struct("h.hour"))).alias("answer"), F.collect_list("h").alias("hours"), F.max("h.last").alias("last"))
    open_hours = F.expr("filter(hours, h -> h.n > 0 AND (answer IS NULL OR struct(h.hour) >= answer))")
    waiting = threads.withColumn("open", open_hours).select(
        *ISSUE_KEYS, F.col("answer").isNotNull().alias("answered"), F.aggregate("open", F.lit(0).cast("long"), lambda n, h: n + h["n"]).alias("n"),
        F.array_min(F.transform("open", lambda h: h["first"])).alias("first"), "last")
    n, answered = F.coalesce("n", F.lit(0)), F.coalesce("answered", F.lit(False)) | F.col("opened_by_maintainer")
    return issues.join(waiting, ISSUE_KEYS, "left").where(~answered | (n > 0)).select(
        *ISSUE_KEYS, (n + F.when(answered, 0).otherwise(1)).cast("long").alias("waiting_posts"),
        F.when(answered, F.col("first.created_at")).otherwise(F.col("opened_at")).alias("waiting_since"),
        F.when(F.col("last").isNotNull(), F.col("last.created_at")).otherwise(F.col("opened_at")).alias("last_post_at"))


def contributor_influence(answers: DataFrame, damping: float = 0.85, error: float = 1e-4, passes: int = 6) -> DataFrame:
    """Score people by whose issues they answer, from rows of ``answers(author, answerer, n)``, n being a number of answers.

    A person passes ``damping`` of the own score on to those who answered, in proportion to their
    answers; what nobody receives is spread evenly.  Up to a factor the scores therefore solve
    ``y = 1 + damping * (what y passes on)``, which holds for everybody without any total over all people,
    and the factor follows at the end.  Passes start at 1 and only raise the scores.  Once no score
    rises by more than ``error`` over ``passes`` passes, each is right within that share of itself.
    """
    ensure_checkpoint_dir(answers.sparkSession)
    links = answers.groupBy("author", "answerer").agg(F.sum("n").alias("n")).checkpoint()
    asked = links.groupBy("author").agg(F.sum("n").alias("all"))
    shares = links.join(asked, "author").select("author", "answerer", (damping * F.col("n") / F.col("all")).alias("share")).checkpoint()
    scores = links.select("answerer").distinct().select("answerer", F.lit(1.0).alias("score"))
    while True:
        raised = scores
        for _ in range(passes):
            known = raised.select(F.col("answerer").alias("author"), "score")
            given = F.sum(F.col("share") * F.coalesce("score", F.lit(1.0)))
            raised = shares.join(known, "author", "left").groupBy("answerer").agg((1 + given).alias("score"))
        raised = raised.join(scores.withColumnRenamed("score", "before"), "answerer").checkpoint()
        rise = raised.agg(F.max(F.col("score") - F.col("before"))).first()[0]
        scores = raised.select("answerer", "score")
        if rise is None or rise <= error:
            break
    received = links.groupBy("answerer").agg(F.sum("n").alias("answers"), F.count(F.lit(1)).alias("people_answered"))
    people = links.select(F.col("author").alias("answerer")).union(links.select("answerer")).distinct()
    scored = people.join(scores, "answerer", "left").join(received, "answerer", "left").select(
        F.col("answerer").alias("user_login"), F.coalesce("score", F.lit(1.0)).alias("score"),
        F.coalesce("answers", F.lit(0)).alias("answers"), F.coalesce("people_answered", F.lit(0)).alias("people_answered")).checkpoint()
    total = scored.agg(F.sum("score")).first()[0] or 1.0
    return scored.withColumn("score", F.col("score") / total)
