"""Entity tables, the wide table and its rollups on invented rows, and their laws."""

import os

import pytest
from conftest import data_dir
from fixtures import COMMENT_DOCS, ISSUE_DOCS, USER_DOCS, at, comment, issue, page, profile
from pyspark.sql import functions as F

from trackweave import jobs
from trackweave.constants import BOT_LOGINS
from trackweave.operators import audit as A
from trackweave.operators import entities as E
from trackweave.operators import landing as L
from trackweave.operators import wide as W


@pytest.fixture()
def tables(spark):
    idocs = spark.createDataFrame([
        (1, 1, "issue_detail_00001.json", at(0), 200, issue(1, login="ann", labels=("b", "a"), comments=5)),
        (2, 1, "issue_detail_00002.json", at(0), 200, issue(2, login="GPUtester")),
        (3, 1, "issue_detail_00003.json", at(0), 200, issue(3, login="ghost")),
        (4, 1, "issue_detail_00004.json", at(0), 200, issue(4, login="ann", pr_null=True)),
        (5, 1, "issue_detail_00005.json", at(0), 200, issue(5, login=None)),
        (6, 1, "issue_detail_00006.json", at(0), 200, issue(6, login="ann", labels=None)),
    ], ISSUE_DOCS)
    cdocs = spark.createDataFrame([
        (10, 1, "u/1/comments", 1, at(0), 200, page(
            comment(101, 1, "bob", created="2024-03-02T00:00:00Z", total=2),
            comment(102, 1, "dependabot[bot]"),
            comment(103, 1, "bob", created="2024-03-01T00:00:00Z", total=None),
            comment(104, 1, "nobody"),
            comment(105, 1, None),
            comment(106, 1, "Dependabot[bot]", kind="pull"))),
        (11, 1, "u/2/comments", 1, at(0), 200, page(comment(201, 2, "bob"))),
        (12, 1, "u/3/comments", 1, at(0), 200, page(comment(301, 3, "bob"))),
        (13, 1, "u/9/comments", 1, at(0), 200, page(comment(901, 9, "bob"))),
        (14, 1, "u/1/comments", 1, at(5), 200, page(
            comment(101, 1, "bob", created="2024-03-02T00:00:00Z", total=2, body="edited"),
            comment(102, 1, "dependabot[bot]"),
            comment(103, 1, "bob", created="2024-03-01T00:00:00Z", total=None),
            comment(104, 1, "nobody"),
            comment(105, 1, None),
            comment(106, 1, "Dependabot[bot]", kind="pull"))),
        (15, 1, "u/5/comments", 1, at(0), 200, page(comment(501, 5, "bob"))),
    ], COMMENT_DOCS)
    udocs = spark.createDataFrame([
        (20, "ann", "user_detail_ann.json", at(0), 200, profile("ann", "Ann", None, " Paris ")),
        (21, "bob", "user_detail_bob.json", at(0), 200, profile("bob", None, None, None)),
        (22, "Dependabot[bot]", "user_detail_x.json", at(0), 200, profile("Dependabot[bot]", "D", "Co", "nowhere")),
        (23, "GPUtester", "user_detail_g.json", at(0), 200, profile("GPUtester")),
    ], USER_DOCS)
    gaz = spark.createDataFrame([("paris", 48.9, 2.3, "fr")], "place string, lat double, lon double, region string")
    issues = E.parse_issues(L.land_issue_docs(idocs))
    comments = E.comment_table(L.land_comment_docs(cdocs))
    users = E.user_table(L.land_user_docs(udocs), gaz)
    return issues, comments, users


def test_entities(tables):
    issues, comments, users = tables
    assert sorted(r.number for r in issues.collect()) == [1, 2, 3, 5, 6]
    labels = {r.number: r.label_names for r in issues.collect()}
    assert labels[1] == ["b", "a"] and labels[6] == []
    c = {r.comment_id: r for r in comments.collect()}
    assert c[101].comment_text == "edited" and c[106].number == 1 and c[105].comment_user_login is None
    u = {r.user_login: r for r in users.collect()}
    assert u["ann"].name_company == "Ann (None)" and u["ann"].location_lat == 48.9
    assert u["bob"].name_company == "None (None)" and u["bob"].location_lat is None


def test_wide_table_and_laws(tables):
    issues, comments, users = tables
    wide = W.issue_with_comments(issues, comments, users)
    assert wide.columns == list(W.WIDE_COLUMNS) and len(wide.columns) == 49
    rows = wide.collect()
    assert sorted(r.comment_id for r in rows) == [101, 103, 106]
    assert not any(r.comment_user_login in BOT_LOGINS or r.issue_user_login in BOT_LOGINS for r in rows)
    dropped = A.comments_dropped_from_wide(comments, issues, users)
    reasons = {r.comment_id: r.reason for r in dropped.collect()}
    assert reasons == {102: "bot", 104: "no_commenter_profile", 105: "no_commenter_profile", 201: "bot_issue",
                       301: "no_author_profile", 901: "no_issue", 501: "no_author_profile"}
    assert comments.count() == wide.count() + dropped.count()

    summary = W.issue_summary(issues, comments, users).collect()
    assert len(summary) == 1
    s = summary[0]
    # 103 and 106 share a creation time; 'Dependabot[bot]' sorts before 'bob' byte-wise.
    assert s.commenters == ["D (Co)", "None (None)", "None (None)"]
    assert s.comment_reactions == 3 + 0 and s.n_comments == 5


def test_summary_law_on_tables(spark):
    folder = data_dir("sf0.01")
    wide = jobs.issue_with_comments(spark, folder)
    summary = jobs.issue_summary(spark, folder)
    per_issue = wide.groupBy("repo_id", "number").agg(F.count(F.lit(1)).alias("n"))
    j = summary.join(per_issue, ["repo_id", "number"], "full")
    assert j.where(F.col("n").isNull() | (F.size("commenters") != F.col("n"))).count() == 0
    comments = jobs.comment_table(spark, folder)
    dropped = jobs.comments_dropped_from_wide(spark, folder)
    assert comments.count() == wide.count() + dropped.count()
    assert wide.where(F.col("comment_user_login").isin(*BOT_LOGINS) | F.col("issue_user_login").isin(*BOT_LOGINS)).count() == 0


@pytest.mark.skipif(not os.environ.get("TEST_DATA_DIR"), reason="needs TEST_DATA_DIR")
def test_rollups_agree_with_summary(spark):
    folder = data_dir("odd")
    summary = jobs.issue_summary(spark, folder)
    cr = jobs.issue_commenter_reactions(spark, folder)
    a = summary.select("repo_id", "number", "commenters", "comment_reactions")
    assert a.exceptAll(cr).count() == 0 and cr.exceptAll(a).count() == 0
    names = jobs.unique_commenter_names(spark, folder)
    exploded = summary.select(F.explode("commenters").alias("name_company")).distinct()
    assert names.exceptAll(exploded).count() == 0 and exploded.exceptAll(names).count() == 0


def test_stale_profiles_flags(spark):
    u = spark.createDataFrame([
        # ann: location appears on the second good fetch, and a copy of the first doc
        (1, "ann", "user_detail_ann.json", at(0), 200, profile("ann")),
        (1, "ann", "user_detail_ann.json", at(0), 200, profile("ann")),
        (2, "ann", "user_detail_ann.json", at(5), 200, profile("ann", location="Oslo")),
        # bob: same location twice, then a failed fetch
        (3, "bob", "user_detail_bob.json", at(0), 200, profile("bob", location="Lima")),
        (4, "bob", "user_detail_bob.json", at(1), 200, profile("bob", location="Lima")),
        (5, "bob", "user_detail_bob.json", at(9), 404, '{"message": "Not Found"}'),
        # cy: unchanged, nothing to report; dee: never fetched well, nothing to report
        (6, "cy", "user_detail_cy.json", at(0), 200, profile("cy", location="Rome")),
        (7, "cy", "user_detail_cy.json", at(3), 200, profile("cy", location="Rome")),
        (8, "dee", "user_detail_dee.json", at(0), 500, "oops"),
        # eve: location changes and changes back
        (9, "eve", "user_detail_eve.json", at(0), 200, profile("eve", location="Kyiv")),
        (10, "eve", "user_detail_eve.json", at(1), 200, profile("eve", location="Riga")),
        (11, "eve", "user_detail_eve.json", at(2), 200, profile("eve", location="Kyiv")),
    ], USER_DOCS)
    got = {r.login: (r.good_fetches, r.failed_fetches, r.last_fetch_failed, r.location_changed,
                     r.first_location, r.last_location) for r in A.stale_profiles(u).collect()}
    assert got == {
        "ann": (2, 0, False, True, None, "Oslo"),
        "bob": (2, 1, True, False, "Lima", "Lima"),
        "eve": (3, 0, False, True, "Kyiv", "Kyiv"),
    }
