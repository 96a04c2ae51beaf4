"""Key parsing and text formats on invented values, including malformed ones."""

from pyspark.sql import functions as F

from trackweave.functions import json as J
from trackweave.functions import keys as K
from trackweave.functions import text as T


def one_col(spark, values, ddl="x string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_number_from_html_url(spark):
    urls = ["https://tracker.example/o/r/issues/12#issuecomment-5", "https://tracker.example/o/r/pull/7#x",
            "https://tracker.example/o/r", "https://tracker.example/o/r/issues/abc#c",
            "https://tracker.example/o/r/issues/99999999999999999999#c", None,
            "https://tracker.example/o/r/issues/123456"]
    got = [r[0] for r in one_col(spark, urls).select(K.number_from_html_url("x")).collect()]
    assert got == [12, 7, None, None, None, None, 123456]


def test_number_from_comments_url(spark):
    urls = ["https://api.tracker.example/repos/o/r/issues/42/comments", "comments", "a/b/x1/comments", None,
            "https://api.tracker.example/repos/o/r/issues/0042/comments"]
    got = [r[0] for r in one_col(spark, urls).select(K.number_from_comments_url("x")).collect()]
    assert got == [42, None, None, None, 42]


def test_number_from_file_name_reads_all_trailing_digits(spark):
    names = ["issue_detail_00042.json", "issue_detail_1234567.json", "issue_detail_x.json", "notes.json",
             "issue_detail_12a.json", "issue_detail_99999999999999999999.json"]
    got = [r[0] for r in one_col(spark, names).select(K.number_from_file_name("x")).collect()]
    assert got == [42, 1234567, None, None, None, None]


def test_cast_key(spark):
    names = ["issue_detail_ 0042 .json", "issue_detail_-5.json", "issue_detail_abc.json", "plain.json",
             "issue_detail_.json", "issue_detail_+7.json", "issue_detail_99999999999999999999.json"]
    df = one_col(spark, names).select(K.key_text("x").alias("t"))
    got = [(r[0], r[1]) for r in df.select("t", K.cast_key("t")).collect()]
    assert got == [(" 0042 ", 42), ("-5", -5), ("abc", None), ("plain", None), ("", None), ("+7", 7),
                   ("99999999999999999999", None)]


def test_padded_file_names_never_truncate(spark):
    df = spark.createDataFrame([(123,), (1234567,), (0,)], "n bigint")
    got = [r[0] for r in df.select(K.issue_file_name("n")).collect()]
    assert got == ["issue_detail_00123.json", "issue_detail_1234567.json", "issue_detail_00000.json"]


def test_name_company_writes_missing_parts_as_none(spark):
    df = spark.createDataFrame([(None, None), ("Ann", None), ("", "Co"), (None, "@org")], "n string, c string")
    got = [r[0] for r in df.select(T.name_company("n", "c")).collect()]
    assert got == ["None (None)", "Ann (None)", " (Co)", "None (@org)"]


def test_place_key_trims_and_lowers(spark):
    df = one_col(spark, ["  Foo ", "FOO", "Foo, Bar", "\tfoo\n", None])
    got = [r[0] for r in df.select(T.place_key("x")).collect()]
    assert got == ["foo", "foo", "foo, bar", "foo", None]


def test_title_prompt(spark):
    df = spark.createDataFrame([(" Crash on start ", "core"), (None, "core")], "t string, r string")
    got = [r[0] for r in df.select(T.title_prompt("t", "r", 3)).collect()]
    assert got == ["Give me a three word summary of the following GitHub core issue title:  Crash on start ", None]


def test_text_measures_count_code_points_and_bytes(spark):
    df = one_col(spark, ["a\r\nb", "é😀", "", None])
    got = [(r[0], r[1]) for r in df.select(T.code_points("x"), T.utf8_bytes("x")).collect()]
    assert got == [(4, 4), (2, 6), (0, 0), (None, None)]
    assert df.select(F.lit(1)).count() == 4


def test_only_whole_json_texts_parse(spark):
    whole = ['{"a":1}', " [1,2]\n", "null", '"x"']
    broken = ['{"number":1}] junk', "[] ] x", "1 2", '{"a":1},{"b":2}', '{"a":1} x', '{"a":1}]', "1],1]", "", " ", "[", None]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(whole + broken)], "i int, body string")
    assert [r.ok for r in rows.select("i", J.parse("body").isNotNull().alias("ok")).orderBy("i").collect()] == [True] * len(whole) + [False] * len(broken)
