"""Existing folders of tracker JSON files (one document per file) read as landed docs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_files(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """One row per file: path, file_name, fetched_at (modification time), status (null), body.

    Each file is read whole as text, so objects, arrays, error bodies and broken
    files all arrive as they are and the landing rules classify them.
    """
    df = spark.read.option("pathGlobFilter", glob).text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("fetched_at"),
                     F.lit(None).cast("int").alias("status"), F.col("value").alias("body"))


def issue_docs_from_folder(spark: SparkSession, path: str, repo_id: int) -> DataFrame:
    """A folder of ``issue_detail_<n>.json`` files in the shape of the issue landing table.

    ``doc_id`` is a 64-bit hash of the file's path, so it is stable across reads.
    """
    files = read_json_files(spark, path, "issue_detail_*.json")
    return files.select(F.xxhash64("path").alias("doc_id"), F.lit(repo_id).cast("bigint").alias("repo_id"),
                        "file_name", "fetched_at", "status", "body")


def file_manifest(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """The files of a folder as data: path, file name, length in bytes, modification time.

    File contents are not read.
    """
    df = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return df.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"), "length",
                     F.col("modificationTime").alias("modified_at"))


def comment_docs_from_folder(spark: SparkSession, path: str, repo_id: int, repo_api_url: str) -> DataFrame:
    """A folder of ``issue_comment_<n>.json`` files (one page array each) as comment landing rows.

    The thread URL is rebuilt from the repository's API URL and the file's number;
    each file is page 1 of its thread.
    """
    files = read_json_files(spark, path, "issue_comment_*.json")
    number = F.regexp_extract("file_name", r"([0-9]+)\.json$", 1).cast("bigint")
    url = F.concat(F.lit(repo_api_url.rstrip("/") + "/issues/"), number.cast("string"), F.lit("/comments"))
    return files.select(F.xxhash64("path").alias("doc_id"), F.lit(repo_id).cast("bigint").alias("repo_id"),
                        url.alias("comments_url"), F.lit(1).alias("page"), "fetched_at", "status", "body")


def user_docs_from_folder(spark: SparkSession, path: str) -> DataFrame:
    """A folder of ``user_detail_<login>.json`` files as profile landing rows."""
    files = read_json_files(spark, path, "user_detail_*.json")
    login = F.regexp_extract("file_name", r"^user_detail_(.*)\.json$", 1)
    return files.select(F.xxhash64("path").alias("doc_id"), login.alias("login"), "file_name", "fetched_at",
                        "status", "body")
