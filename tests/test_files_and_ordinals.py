"""CSV round trips, flattening, manifests and dense row numbers."""

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from trackweave import jobs
from trackweave.operators import ordinals as O
from trackweave.sources import files as FS


def test_csv_round_trip_is_lossless(spark, tmp_dir):
    t = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    rows = [
        (1, 'quote " and, comma', "line1\r\nline2\rline3\nend", ["a", "é", 'x"y'], t),
        (2, "", None, [], None),
        (3, "  spaced  ", "  ", ["日本"], t),
        (4, None, "\\N-ish", None, t),
    ]
    df = spark.createDataFrame(rows, "id bigint, title string, body string, label_names array<string>, ts timestamp")
    back = FS.csv_round_trip(spark, df, f"{tmp_dir}/csv")
    want = FS.lists_as_json(df)
    assert sorted(back.collect()) == sorted(want.collect())
    assert [r.label_names_json for r in back.orderBy("id").collect()] == ['["a","é","x\\"y"]', "[]", '["日本"]', None]


def test_issue_csv_export_matches_issue_rows(spark):
    folder = data_dir("odd")
    back = jobs.issues_csv_export(spark, folder)
    want = FS.lists_as_json(jobs._issues(spark, folder))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_dense_index_is_global_and_gapless(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"), F.lit(1).alias("g"))
    out = O.dense_index(df.repartition(13), ["g", "k"], partitions=7)
    got = {r.k: r.row_index for r in out.collect()}
    assert got == {k: k for k in range(5000)}


def test_ordered_by_file_uses_byte_order(spark):
    snap = spark.createDataFrame([(1, 100001, "issue_detail_100001.json"), (1, 10002, "issue_detail_10002.json"),
                                  (1, 5, "issue_detail_00005.json"), (2, 7, "issue_detail_00007.json")],
                                 "repo_id bigint, number bigint, file_name string")
    got = sorted((r.repo_id, r.number, r.ordinal) for r in O.ordered_by_file(snap).collect())
    assert got == [(1, 5, 0), (1, 10002, 2), (1, 100001, 1), (2, 7, 0)]


def test_nth_issue(spark):
    df = spark.createDataFrame([(1, i, f"t{i}") for i in range(6)], "repo_id bigint, number bigint, title string")
    assert [r.number for r in O.nth_issue(df, 4).collect()] == [4]
    assert O.nth_issue(df, 6).count() == 0 and O.nth_issue(df, -1).count() == 0


def test_flatten_issue_json_columns(spark):
    df = jobs.flatten_issue_json(spark, data_dir("sf0.01"))
    assert df.columns[:3] == ["repo_id", "url", "repository_url"]
    assert "reactions_plus1" in df.columns and "user_login" in df.columns and "user_user_view_type" in df.columns
    assert len(df.columns) == 51


def test_csv_keeps_a_text_that_looks_like_the_null_marker(spark, tmp_dir):
    from trackweave.sources.files import csv_round_trip

    rows = [("\\N", 1), (None, 2), ("", 3), ("\\\\N", 4), ("a\\", 5)]
    back = csv_round_trip(spark, spark.createDataFrame(rows, "t string, i int"), f"{tmp_dir}/csv")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_dense_index_numbers_rows_with_payload(spark):
    from pyspark.sql import functions as F

    from trackweave.operators.ordinals import dense_index

    rows = spark.range(400_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("payload"))
    out = dense_index(rows, ["k"]).agg(F.min("row_index"), F.max("row_index"), F.countDistinct("row_index")).first()
    assert tuple(out) == (0, 399_999, 400_000)
