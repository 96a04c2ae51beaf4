"""Long texts of issues and comments: template lines, a shared text collection, transcripts for a model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackweave.functions.text import without_outer_space
from trackweave.operators import vectors as V
from trackweave.operators.enrich import encode, reply
from trackweave.operators.ordinals import dense_index, total_before
from trackweave.sources import tables

KEYS = ["repo_id", "number"]
LINE_BREAK = r"\r\n|\n|\r"


def _lines(text: str) -> Column:
    return F.split(F.col(text), LINE_BREAK, -1)


def strip_template_lines(issues: DataFrame, templates: DataFrame) -> DataFrame:
    """Issue texts without the lines that any version of their repository's templates has.

    Lines compare without outer white space.  Blank lines and code fences stay.  The other lines are kept
    as they are, joined by a line feed; a text of template lines only gives '', a missing text null.
    """
    known = (templates.select("repo_id", F.explode(_lines("body")).alias("line"))
             .select("repo_id", without_outer_space("line").alias("_bare")).where("_bare <> '' and not startswith(_bare, '```')")
             .distinct().withColumn("_known", F.lit(True)))
    lines = issues.select("repo_id", "number", F.posexplode_outer(_lines("issue_text")).alias("at", "line"))
    marked = lines.withColumn("_bare", without_outer_space("line")).join(known, ["repo_id", "_bare"], "left")
    left = F.array_sort(F.collect_list(F.when(F.col("_known").isNull(), F.struct("at", "line"))))
    text = F.when(F.count("at") > 0, F.array_join(F.transform(left, lambda row: row.line), "\n"))
    return marked.groupBy("repo_id", "number").agg(text.alias("text"), F.count("_known").alias("removed_lines"))


def index_texts(wide: DataFrame, path: str, encoder_factory) -> tuple[DataFrame, DataFrame]:
    """Move a stored wide table's issue and comment texts into a collection; return (collection, slim table).

    Each distinct text is encoded once and gets an id, with the number of issues and of comments that have
    it.  The slim table has the ids in place of the texts.  Both are written under ``path``.
    """
    spark = wide.sparkSession
    of_issues = wide.select(*KEYS, F.col("issue_text").alias("text")).distinct().select("text", F.lit(1).alias("i"), F.lit(0).alias("c"))
    of_comments = wide.select(F.col("comment_text").alias("text"), F.lit(0).alias("i"), F.lit(1).alias("c"))
    counted = of_issues.union(of_comments).where("text is not null").groupBy("text").agg(F.sum("i").alias("issues"), F.sum("c").alias("comments"))
    texts = tables.write_stage(dense_index(counted.withColumn("digest", F.sha2("text", 256)), ["digest"], "id"), f"{path}/texts")

    V.create_collection(spark, f"{path}/collection", "id bigint, text string, vector array<float>, issues bigint, comments bigint")
    collection, _ = V.insert(spark, f"{path}/collection", encode(texts, "text", encoder_factory))

    slim = wide
    for column in ("issue_text", "comment_text"):
        ids = texts.select(F.col("digest").alias("_digest"), F.col("id").alias(f"{column}_id"))
        slim = slim.withColumn("_digest", F.sha2(column, 256)).drop(column).join(ids, "_digest", "left").drop("_digest")
    return collection, tables.write_stage(slim, f"{path}/slim")


def transcript_parts(posts: DataFrame, order: list[str], limit: int, path: str) -> DataFrame:
    """Join each issue's posts in ``order`` and cut the result every ``limit`` characters: repo_id, number, part, text.

    Only the posts' lengths are put in order.  They tell where each post starts, and so which parts it
    belongs to; no task holds more of a thread than one part.  ``path`` keeps the posts.
    """
    kept = tables.write_stage(posts.withColumn("post", F.monotonically_increasing_id()), path)
    sizes = kept.select(*KEYS, *order, "post", F.char_length("text").cast("bigint").alias("size"))
    placed = kept.select(*KEYS, "post", "text").join(total_before(sizes, KEYS, [*order, "post"], "size", "start").select("post", "start", "size"), "post")
    start, size = F.col("start"), F.col("size")

    def piece(part: Column) -> Column:
        at = F.greatest(part * limit, start)
        text = F.substr("text", (at - start + 1).cast("int"), ((part + 1) * limit - at).cast("int"))
        return F.struct((part + 1).alias("part"), at.alias("at"), text.alias("piece"))

    touched = F.sequence(F.floor(start / limit), F.floor((start + size - 1) / limit))
    pieces = placed.where("size > 0").select(*KEYS, F.inline(F.transform(touched, piece)))
    in_order = F.array_sort(F.collect_list(F.struct("at", "piece")))
    return pieces.groupBy(*KEYS, "part").agg(F.array_join(F.transform(in_order, lambda row: row.piece), "").alias("text"))


def discussion_posts(wide: DataFrame) -> DataFrame:
    """What each issue's author and commenters wrote, with ``comment_place``, ``created_at`` and ``comment_id`` for their order."""
    def said(login: str, *texts: str) -> Column:
        parts = [F.coalesce(login, F.lit("")), F.lit(": "), *[part for text in texts for part in (F.coalesce(text, F.lit("")), F.lit("\n"))]]
        return F.concat(*parts).alias("text")

    # A thread's comments all carry the issue's text.  One of them is chosen by id, so that the others' copies aren't sorted.
    chosen = wide.groupBy(*KEYS).agg(F.min("comment_id").alias("comment_id")).hint("shuffle_hash")
    issues = tables.of_keys(wide.select(*KEYS, "comment_id", "issue_user_login", "title", "issue_text"), chosen).dropDuplicates(KEYS)
    opening = issues.select(*KEYS, F.lit(0).alias("comment_place"), F.lit(None).cast("timestamp").alias("created_at"),
                            F.lit(None).cast("bigint").alias("comment_id"), said("issue_user_login", "title", "issue_text"))
    return opening.union(wide.select(*KEYS, F.lit(1), "comment_created_at", "comment_id", said("comment_user_login", "comment_text")))


def summarize_discussions(wide: DataFrame, path: str, model_factory, limit: int = 12_000) -> tuple[DataFrame, DataFrame]:
    """Summarise every part of each issue's transcript, then the replies until one is left: (parts, summaries).

    Replies of a long thread are joined and cut in the same way as its posts, as often as needed.  Stages
    are written under ``path``, so no part is sent to the model twice.
    """
    def ask(posts: DataFrame, order: list[str], step: str) -> DataFrame:
        parts = transcript_parts(posts, order, limit, f"{path}/{step}_posts")
        prompt = F.concat(F.lit("Summarise this part of an issue's discussion:\n"), "text")
        return tables.write_stage(reply(parts.withColumn("prompt", prompt), "prompt", model_factory).drop("prompt"), f"{path}/{step}")

    first = parts = ask(discussion_posts(wide), ["comment_place", "created_at", "comment_id"], "parts")
    summaries, step, count = [], 0, parts.count()
    while True:
        several = parts.where("part = 2").select(*KEYS)
        summaries.append(parts.join(several, KEYS, "left_anti").select(*KEYS, F.col("reply").alias("summary")))
        left = parts.join(several, KEYS, "left_semi").select(*KEYS, "part", F.concat(F.coalesce("reply", F.lit("")), F.lit("\n")).alias("text"))
        if left.isEmpty():
            return first, tables.write_stage(reduce(DataFrame.union, summaries), f"{path}/summaries")
        step, before = step + 1, left.count()
        parts = ask(left, ["part"], f"condensed_{step}")
        if parts.count() >= before:
            raise ValueError("the model's replies are too long to be condensed; use a larger limit")
