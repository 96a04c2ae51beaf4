"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those that it keeps, with
the same columns; the last one returns packed pieces.  ``run`` writes every stage's documents to
the shared work folder and reads them again, so a lost executor never costs more than a stage.

No stage fails on nulls, repeated rows or an empty table.  A null text counts as empty; the quality
rules drop it.  Where ids are missing or repeated, rows are told apart by their place in the table,
so of repeated rows, and of copies without an id, one stays as well.  Extra columns are kept up to the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.llm import exact_duplicates, near_duplicates, packing, quality_rules, secrets
from trackweave.llm.common import documents, keyed_rows, tokenizer_json
from trackweave.llm.jobs import END_ID, WORD_TOKENIZER
from trackweave.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trees = quality_rules.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.keep_good(docs, trees)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies: the one with the most characters, then the smallest id."""
    rows = keyed_rows(docs)
    groups = exact_duplicates.duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return without(rows, groups.where("doc_id <> keep_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    rows = keyed_rows(docs)
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return without(rows, groups.where("doc_id <> component_id"))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of keyed rows but for those whose key is in ``dropped(doc_id)``."""
    return rows.join(dropped.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secrets.mask_secrets(secrets.find_secrets(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    ids = packing.encode_words(F.col("text"), tokenizer_json(WORD_TOKENIZER), END_ID)
    return packing.pack(docs.select("doc_id", ids.alias("ids")))


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    folder, docs = new_run_dir(spark, "corpus"), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
