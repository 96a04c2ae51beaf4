"""Parquet tables written by the jobs: stage outputs and append-only version logs.

A *published* table is replaced as a whole: its versions lie in folders of their own, and a small
list of them, to which a finished version is added by one file, tells readers which is current.

A stage table is written once into a folder of its run.  A *log* table keeps
versions side by side as ``v=<n>`` partitions; a version is written by exactly one
batch or run, so a retried batch rewrites only its own version, and readers see
committed versions only.  The current state of a keyed log is, per key, the row of
the largest version.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Write a stage table to a new folder and return it read back (cuts the lineage)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_version(df: DataFrame, log_dir: str, version: int) -> None:
    """Write ``df`` as version ``version`` of the log at ``log_dir``.

    The version folder belongs to one batch; a retry of that batch replaces it.
    """
    df.write.mode("overwrite").parquet(f"{log_dir}/v={version}")


def read_log(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """All committed versions of a log, with column ``v``; empty when none exist yet."""
    try:
        return spark.read.schema(f"{schema}, v bigint").parquet(log_dir)
    except Exception as exc:  # the folder does not exist before the first version
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], f"{schema}, v bigint")
        raise


def current(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the rows of the largest version that holds the key."""
    top = log.groupBy(*keys).agg(F.max("v").alias("_top"))
    return log.join(top, keys).where(F.col("v") == F.col("_top")).drop("_top")


def current_one(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the single row of the largest version (keys are unique within a version)."""
    w = Window.partitionBy(*keys).orderBy(F.col("v").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def of_keys(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose values in the columns of ``wanted`` occur there; null equals null.

    Applied to a log before :func:`current_one`, so that only these keys are ranked.
    """
    other = wanted.toDF(*[f"_wanted_{c}" for c in wanted.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_wanted_{c}")) for c in wanted.columns]
    return rows.join(other, reduce(and_, same), "left_semi")


def write_keyed_snapshot(old: DataFrame | None, new: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Write a new snapshot where the keys of ``new`` replace theirs and all other keys stay.

    The result goes to a new ``path`` as JSON lines (one document per key), never
    over the snapshot being read; the previous snapshot is left as it is.
    """
    merged = new if old is None else old.join(new.select(*keys), keys, "left_anti").unionByName(new)
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    merged.write.mode("errorifexists").options(**exact).json(path)
    return new.sparkSession.read.schema(merged.schema).options(**exact).json(path)


PUBLISHED_SCHEMA = "version bigint, folder string"


def published_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """``version, folder`` of every version of a published table, none if there is none yet."""
    try:
        return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{table_dir}/versions")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], PUBLISHED_SCHEMA)
        raise


def read_published(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame | None:
    """The current version of a published table, or an earlier one; None where there is no such version."""
    versions = published_versions(spark, table_dir)
    found = (versions if version is None else versions.where(F.col("version") == version)).orderBy(F.desc("version"), "folder").first()
    return spark.read.parquet(f"{table_dir}/{found.folder}") if found else None


def stage_version(df: DataFrame, table_dir: str) -> str:
    """Write the next version's rows to a folder of their own, which no reader looks at yet."""
    folder = f"data/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{table_dir}/{folder}")
    return folder


def switch_version(spark: SparkSession, table_dir: str, folder: str) -> int:
    """Make a staged version the current one and return its number.

    Readers find the version before until the new entry is there, and the new one from then on.
    Earlier versions stay, for readers that still use them.  One job at a time may publish a table.
    """
    number = (published_versions(spark, table_dir).agg(F.max("version")).first()[0] or 0) + 1
    spark.createDataFrame([(number, folder)], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_dir}/versions")
    return number


def publish(df: DataFrame, table_dir: str) -> DataFrame:
    """Replace a published table by the rows of ``df`` and return them read back."""
    folder = stage_version(df, table_dir)
    switch_version(df.sparkSession, table_dir, folder)
    return df.sparkSession.read.parquet(f"{table_dir}/{folder}")
