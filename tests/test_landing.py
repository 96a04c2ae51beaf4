"""Landing snapshots and rejects on invented docs: winners, reasons and their laws."""

from fixtures import COMMENT_DOCS, ERROR_BODY, ISSUE_DOCS, USER_DOCS, at, comment, issue, page, profile
from pyspark.sql import functions as F

from trackweave.operators import landing as L


def issue_docs(spark, rows):
    return spark.createDataFrame(rows, ISSUE_DOCS)


def base_rows():
    return [
        (1, 1, "issue_detail_00007.json", at(0), 200, issue(7, title="old")),
        (2, 1, "issue_detail_00007.json", at(10), 200, issue(7, title="new")),
        # a later failed fetch never replaces the good one
        (3, 1, "issue_detail_00007.json", at(20), 403, ERROR_BODY),
        # an error object under a null status
        (4, 1, "issue_detail_00008.json", at(5), None, ERROR_BODY),
        # truncated text
        (5, 1, "issue_detail_00009.json", at(5), 200, issue(9)[:40]),
        # empty body
        (6, 1, "issue_detail_00010.json", at(5), 200, ""),
        # six-digit number, exact repeat row
        (7, 2, "issue_detail_123456.json", at(1), None, issue(123456)),
        (7, 2, "issue_detail_123456.json", at(1), None, issue(123456)),
        # tie on fetched_at: larger doc_id wins
        (8, 3, "issue_detail_00011.json", at(3), 200, issue(11, title="a")),
        (9, 3, "issue_detail_00011.json", at(3), 200, issue(11, title="b")),
        # a string number is not an integer
        (10, 3, "issue_detail_00012.json", at(3), 200, '{"number": "12"}'),
        # a JSON array is the wrong shape for an issue
        (11, 3, "issue_detail_00013.json", at(3), 200, "[]"),
    ]


def test_issue_snapshot_winners(spark):
    snap = L.land_issue_docs(issue_docs(spark, base_rows()))
    got = {(r.repo_id, r.number): r.doc_id for r in snap.collect()}
    assert got == {(1, 7): 2, (2, 123456): 7, (3, 11): 9}


def test_failed_docs_change_nothing_and_order_does_not_matter(spark):
    rows = base_rows()
    extra = [(100, 1, "issue_detail_00007.json", at(99), 502, "oops"),
             (101, 2, "issue_detail_123456.json", at(99), None, ERROR_BODY)]
    a = L.land_issue_docs(issue_docs(spark, rows)).collect()
    b = L.land_issue_docs(issue_docs(spark, list(reversed(rows)) + extra).repartition(5)).collect()
    assert sorted(a) == sorted(b)


def test_quarantine_reasons_and_law(spark):
    docs = issue_docs(spark, base_rows())
    rej = {r.doc_id: r.reason for r in L.rejected(docs, L.ISSUE).collect()}
    assert rej == {3: "status", 4: "error_body", 5: "invalid_json", 6: "empty", 10: "wrong_shape",
                   11: "wrong_shape"}
    good = L.classify(docs, L.ISSUE).where(F.col("reason").isNull()).select("doc_id").distinct().count()
    assert good + len(rej) == docs.select("doc_id").distinct().count()


def test_comment_and_user_reasons(spark):
    c = spark.createDataFrame([
        (1, 1, "u/1/comments", 1, at(0), 200, page(comment(5, 1))),
        (2, 1, "u/1/comments", 1, at(1), None, ERROR_BODY),
        (3, 1, "u/1/comments", 2, at(1), 200, "[]"),
        (4, 1, "u/1/comments", 3, at(1), 200, '{"id": 1}'),
        (5, 1, "u/1/comments", 4, at(1), 200, "  \n"),
    ], COMMENT_DOCS)
    assert {r.doc_id: r.reason for r in L.rejected(c, L.COMMENT).collect()} == {
        2: "error_body", 4: "wrong_shape", 5: "empty"}
    assert sorted(r.page for r in L.land_comment_docs(c).collect()) == [1, 2]
    u = spark.createDataFrame([
        (1, "ann", "user_detail_ann.json", at(0), 200, profile("ann")),
        (2, "ann", "user_detail_ann.json", at(5), 404, '{"message": "Not Found"}'),
        (3, "bob", "user_detail_bob.json", at(0), None, '{"message": "Not Found"}'),
        (4, "cy", "user_detail_cy.json", at(0), None, '{"login": null}'),
    ], USER_DOCS)
    assert {r.doc_id: r.reason for r in L.rejected(u, L.USER).collect()} == {
        2: "status", 3: "error_body", 4: "wrong_shape"}
    assert [(r.login, r.doc_id) for r in L.land_user_docs(u).collect()] == [("ann", 1)]


def test_parse_issue_docs_marks_pull_requests_even_with_null(spark):
    rows = [(1, 1, "issue_detail_00001.json", at(0), 200, issue(1, pr_null=True)),
            (2, 1, "issue_detail_00002.json", at(0), 200, issue(2, pr=True)),
            (3, 1, "issue_detail_00003.json", at(0), 200, issue(3, labels=None, title="pull_request")),
            (4, 1, "issue_detail_00004.json", at(0), 200, ERROR_BODY)]
    got = {r.doc_id: (r.ok, r.has_pull_request, r.n_labels) for r in L.parse_issue_docs(issue_docs(spark, rows)).collect()}
    assert got == {1: (True, True, 1), 2: (True, True, 1), 3: (True, False, 0), 4: (False, None, None)}


def test_explode_comment_pages_positions(spark):
    c = spark.createDataFrame([
        (1, 1, "u/1/comments", 1, at(0), 200, page(comment(5, 1), comment(6, 1, login=None))),
        (2, 1, "u/1/comments", 1, at(0), 200, ERROR_BODY),
        (3, 1, "u/2/comments", 1, at(0), 200, "[]"),
    ], COMMENT_DOCS)
    got = sorted((r.doc_id, r.position, r.comment_id, r.user_login) for r in L.explode_comment_pages(c).collect())
    assert got == [(1, 0, 5, "bob"), (1, 1, 6, None)]


def test_json_followed_by_text_is_invalid_and_repeated_keys_are_fine(spark):
    from pyspark.sql import functions as F

    from trackweave.functions import json as J

    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    bodies = ['{"a":1}', '{"a":1} trailing', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1,"a":2}', "[1]", "{", " "]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(F.to_json(J.parse("body")).alias("v")).collect()
    assert [r.v for r in rows] == ['{"a":1}', None, None, None, '{"a":2}', "[1]", None, None]
