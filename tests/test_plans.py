"""Physical plan checks: skew splitting, no Python in the core path, pruned scans."""

import contextlib
import re

from conftest import data_dir

from trackweave import jobs
from trackweave.operators import landing, texts
from trackweave.sources import landing as src


@contextlib.contextmanager
def confs(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_issue_and_hot_commenter_joins_are_split(spark):
    with confs(spark, **{
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }):
        plan = final_plan(jobs.issue_with_comments(spark, data_dir("sf0.1")))
    joins = [line for line in plan.split("\n") if "SortMergeJoin(skew=true)" in line]
    assert any("number" in j for j in joins), plan
    assert any("comment_user_login" in j for j in joins), plan


def test_hot_issue_is_split_before_it_is_gathered(spark):
    with confs(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(jobs.issue_summary(spark, data_dir("sf0.01"))).split("== Initial Plan ==")[0]
    # Comments are first grouped by issue and hour, in a shuffle of its own ...
    assert re.search(r"hashpartitioning\(repo_id#\d+L?, number#\d+L?, _chunk#\d+L?,", plan), plan
    # ... and meet the issues only above both groupings: the first join on the issue's number
    # (plans read from the top) comes before the aggregates.
    joins = [at.start() for at in re.finditer(r"Join(\(\w+=\w+\))? \[repo_id#\d+L?, number#\d+L?\]", plan)]
    assert len(joins) == 1 and joins[0] < plan.index("Aggregate(key=[repo_id"), plan


def test_core_path_stays_in_the_jvm(spark):
    folder = data_dir("sf0.01")
    for df in (jobs.issue_with_comments(spark, folder), jobs.issue_summary(spark, folder)):
        plan = final_plan(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_pagination_shuffles_no_page_text(spark):
    folder = data_dir("sf0.01")
    for df in (jobs.thread_pagination(spark, folder), jobs.crawl_resume_points(spark, folder)):
        aggregates = [line for line in final_plan(df).split("\n") if "partial_max_by" in line]
        assert aggregates and not any(re.search(r"\b(body|v), ", line.split("output=")[0].split("max_by")[1]) for line in aggregates)


def test_scans_read_only_needed_columns(spark):
    df = jobs.number_from_file_name(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_name:string>" in plan


def test_stale_profiles_prunes_and_combines_before_shuffling(spark):
    plan = final_plan(jobs.stale_profiles(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<doc_id:bigint,login:string,fetched_at:timestamp,status:int,body:string>" in plan
    # Per-login aggregates are combined on the map side, so a hot login is not shuffled row by row.
    assert "partial_max_by" in plan and "partial_sum" in plan, plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert python_node not in plan


def test_a_response_is_parsed_once(spark):
    docs = landing.classify(src.comment_docs(spark, data_dir("sf0.001")), landing.COMMENT).where("reason is null")
    assert final_plan(docs.select("doc_id", "v")).split("Initial Plan")[0].count("parseJson") == 1


def test_copies_of_an_issue_text_are_not_sorted(spark, tmp_dir):
    jobs.issue_with_comments(spark, data_dir("sf0.001")).write.parquet(f"{tmp_dir}/wide")
    wide = spark.read.parquet(f"{tmp_dir}/wide")
    posts = texts.discussion_posts(wide)
    assert posts.where("comment_place = 0").count() == wide.select("repo_id", "number").distinct().count() > 0
    plan = final_plan(posts.where("comment_place = 0"))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
