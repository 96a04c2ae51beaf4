"""One job per corpus operator, each a function of (spark, folder) over the folder's documents."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackweave.llm import (byte_pairs, co_training, exact_duplicates, importance, katz, near_duplicates, packing, quality_rules, secrets,
                            sentence_pieces, word_pieces)
from trackweave.llm.common import documents, prepare_workers, tokenizer_json, tokenizer_model, whole_text

BYTE_TOKENIZER, WORD_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"
#: The id that ends a document in a packed sequence.
END_ID = 1


def id_digest(ids: Column) -> Column:
    """SHA-256 of decimal ids, joined by commas."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-pair ids and decoded again, as counts and digests."""
    prepare_workers(spark)
    tokenizer = tokenizer_json(BYTE_TOKENIZER)
    ids = documents(spark, folder).select("doc_id", byte_pairs.encode(whole_text(), tokenizer).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      id_digest(F.col("ids")).alias("ids_sha256"),
                      F.sha2(byte_pairs.decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good, by a co-trained classifier; it learns from ``labels``."""
    rows = documents(spark, folder)
    return co_training.score(rows, co_training.learn(rows, spark.read.parquet(f"{folder}/labels.parquet")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents by a model of word pairs that learns from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    rows = documents(spark, folder).select("doc_id", "text", held_out.alias("held_out"))
    scores, tokens = katz.score_texts(rows)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of greedy word pieces of every document; null text counts as empty."""
    prepare_workers(spark)
    counts = word_pieces.count_pieces(whole_text(), tokenizer_json(BYTE_TOKENIZER))
    return documents(spark, folder).select("doc_id", counts.alias("n_tokens"))


@F.arrow_udf(T.LongType())
def crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of binary values."""
    return pa.array([zlib.crc32(value.as_buffer()) for value in ids], pa.int64())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of at most 2,048 tokens, one row per piece."""
    prepare_workers(spark)
    ids = packing.encode_words(F.col("text"), tokenizer_json(WORD_TOKENIZER), END_ID)
    pieces = packing.pack(documents(spark, folder).select("doc_id", ids.alias("ids")))
    return pieces.select("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts of the basic kinds, and all spans."""
    spans = F.col("secret_spans")
    basic = ["assign", "access", "hex"]

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secrets.find_secrets(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", *map(count, basic), F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        listed(spans).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of near-duplicates it is in."""
    found = near_duplicates.near_duplicate_groups(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it.

    The trees learn from the folder's ``labels``.
    """
    rows = documents(spark, folder)
    trees = quality_rules.learn(rows, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_rules.judge(rows, trees).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                   "base_failed", "kept", "quality_score")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document which of its exact copies stays, and whether it is that one."""
    rows = documents(spark, folder)
    groups = exact_duplicates.duplicate_groups(rows)
    digest = F.sha2(exact_duplicates.without_space(whole_text()), 256)
    keep = F.coalesce("keep_id", "doc_id")
    return rows.select("doc_id", digest.alias("text_sha256")).join(groups, "doc_id", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn and ranked by how much their words are like those of ``benchmark``."""
    return importance.draw(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to sentence pieces and decoded again, as counts and digests.

    ``source_bytes`` is where the last piece ends in the source: all of its bytes belong to a piece.
    """
    prepare_workers(spark)
    model = tokenizer_model(PIECE_TOKENIZER)
    pieces = documents(spark, folder).select("doc_id", sentence_pieces.encode(whole_text(), model).alias("p"))
    return pieces.select("doc_id", F.size("p.ids").cast("long").alias("n_tokens"), id_digest(F.col("p.ids")).alias("ids_sha256"),
                         F.sha2(sentence_pieces.decode(F.col("p.ids"), model), 256).alias("decoded_sha256"),
                         F.element_at("p.borders", -1).cast("long").alias("source_bytes"))
