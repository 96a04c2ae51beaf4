"""What the corpus operators share: reading texts, tokenizer files and worker set-up."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.session import new_run_dir, ship_package

#: Documents sent to a Python worker at once.  Texts may be long, so fewer than Spark's default.
ROWS_PER_BATCH = 1000
#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers and bound the size of their batches."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def whole_text(text: str = "text") -> Column:
    """The text of a row; null counts as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join ``rows`` to the one row that ``groups`` has for each value of ``key``, ``size`` being its number of rows.

    A key with over a thousandth of all rows would be one task's burden.  There are fewer than a
    thousand of them, so these groups go to the rows instead.
    """
    large = F.col(size) > rows.count() / 1000
    few = groups.where(large)
    rest = rows.join(F.broadcast(few.select(key)), key, "left_anti").join(groups.where(~large), key)
    return rest.unionByName(rows.join(F.broadcast(few), key))


def keyed_rows(documents: DataFrame) -> DataFrame:
    """``row, doc``: every row with a key of its own.

    That is its ``doc_id`` where every row has one and none is repeated.  Otherwise the rows are numbered,
    and written to the shared work folder so that the numbers stay the same.
    """
    rows, ids = documents.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return documents.select(F.col("doc_id").alias("row"), F.struct("*").alias("doc"))
    folder = new_run_dir(documents.sparkSession, "numbered")
    documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer file's content, read once where the job starts and sent to the workers.

    ``folder`` defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenizer_model(name: str, folder: str | None = None) -> bytes:
    """The same for a tokenizer file that isn't text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def in_groups(texts: list[str | None], characters: int = 4_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in groups of about so many characters at most; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text or "") > characters:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group


class BoundedCache(dict):
    """Remembers ``compute(key)``; emptied when full, so a worker's memory stays bounded."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value
