"""Full refresh: every stage from the raw landing tables to the per-issue summary.

Stages run in the order issues, comments, users, then the wide table and the
summary.  Each stage's table is written to the run's folder and read back before
the next stage uses it, so a lost executor costs at most the stage in progress
and the model is never asked twice within a run.  Model replies are kept in a
reply table shared by runs, so a rerun does not call the model again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackweave.operators import enrich as M
from trackweave.operators import entities as E
from trackweave.operators import landing as L
from trackweave.operators import wide as W
from trackweave.session import new_run_dir, work_dir
from trackweave.sources import landing as src
from trackweave.sources.tables import write_stage


def run(spark: SparkSession, root: str, out_dir: str, reply_store: str | None = None,
        model_factory=M.KeywordTitleModel) -> dict[str, DataFrame]:
    """Run all stages; return every written table by name."""
    out = out_dir.rstrip("/")
    t: dict[str, DataFrame] = {}
    idocs, cdocs, udocs = src.issue_docs(spark, root), src.comment_docs(spark, root), src.user_docs(spark, root)

    t["rejects"] = write_stage(L.quarantine_error_docs(idocs, cdocs, udocs), f"{out}/rejects")

    t["issue_snapshot"] = write_stage(L.land_issue_docs(idocs), f"{out}/issue_snapshot")
    issues = E.parse_issues(t["issue_snapshot"])
    prompts = M.title_prompts(issues, src.repositories(spark, root))
    subjects = M.summarize_titles(spark, prompts, model_factory, reply_store)
    t["issue_table"] = write_stage(E.issue_table(t["issue_snapshot"], subjects), f"{out}/issue_table")
    t["issue_posters"] = write_stage(E.issue_posters(t["issue_table"]), f"{out}/issue_posters")

    t["comment_snapshot"] = write_stage(L.land_comment_docs(cdocs), f"{out}/comment_snapshot")
    t["comment_table"] = write_stage(E.comment_table(t["comment_snapshot"]), f"{out}/comment_table")
    t["comment_commenters"] = write_stage(E.comment_commenters(t["comment_table"]), f"{out}/comment_commenters")

    t["user_snapshot"] = write_stage(L.land_user_docs(udocs), f"{out}/user_snapshot")
    t["user_table"] = write_stage(E.user_table(t["user_snapshot"], src.gazetteer(spark, root)),
                                  f"{out}/user_table")

    entities = t["issue_table"], t["comment_table"], t["user_table"]
    t["issue_with_comments"] = write_stage(W.issue_with_comments(*entities), f"{out}/issue_with_comments")
    t["issue_summary"] = write_stage(W.issue_summary(*entities), f"{out}/issue_summary")
    return t


def full_refresh_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run every stage into a fresh folder and return the per-issue summary."""
    out = out_dir or new_run_dir(spark, "full_refresh")
    tables = run(spark, root, out, reply_store=f"{work_dir(spark)}/title_replies")
    return tables["issue_summary"]
