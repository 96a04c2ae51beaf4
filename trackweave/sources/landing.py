"""Reading the landing tables and lookup tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackweave import schemas

LANDING_TABLES = ("listing_pages", "issue_docs", "comment_docs", "user_docs")
LOOKUP_TABLES = ("repositories", "gazetteer")
VECTOR_TABLES = ("issue_vectors", "search_requests")


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``; optionally project columns.

    Tables with a declared schema are read with it, which skips schema inference
    (a job that opens file footers) and fails early on an unexpected layout.
    """
    reader = spark.read
    if name in schemas.TABLE_DDL:
        reader = reader.schema(schemas.TABLE_DDL[name])
    df = reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if columns:
        df = df.select(*columns)
    return df


def read_docs(spark: SparkSession, root: str, name: str, columns) -> DataFrame:
    """A landing table.  JSON bodies may repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, root, name, columns)


def issue_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_docs(spark, root, "issue_docs", schemas.ISSUE_DOCS_COLUMNS)


def comment_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_docs(spark, root, "comment_docs", schemas.COMMENT_DOCS_COLUMNS)


def user_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_docs(spark, root, "user_docs", schemas.USER_DOCS_COLUMNS)


def listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_docs(spark, root, "listing_pages", schemas.LISTING_PAGES_COLUMNS)


def repositories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repositories")


def gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gazetteer", ("place", "lat", "lon", "region"))


def issue_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "issue_vectors")


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_requests")


def recorded_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recorded_responses")


def issue_refetches(spark: SparkSession, root: str) -> DataFrame:
    return read_docs(spark, root, "issue_refetches", schemas.ISSUE_DOCS_COLUMNS)


def templated_issue_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_docs(spark, root, "templated_issue_docs", schemas.ISSUE_DOCS_COLUMNS)


def issue_templates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "issue_templates")


def place_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "place_names")
