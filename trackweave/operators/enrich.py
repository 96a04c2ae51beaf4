"""Model enrichment: title subjects from a language model, text vectors from an encoder.

The models are supplied by the caller and run inside Python workers on batches of
rows.  A title model is called once per distinct prompt, and its replies can be
kept in a reply table so that a rerun does not call it again.  An encoder is
built once per Python worker and reused for every batch that worker receives.
Credentials belong in the workers' environment, never in a column.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from trackweave.constants import VECTOR_DIM
from trackweave.session import ship_package
from trackweave.functions.text import title_prompt

TitleModel = Callable[[list[str]], list[str]]

_TOKEN = re.compile(r"[^\W_]+", re.UNICODE)


def tokens(text: str) -> list[str]:
    """Lower-cased runs of letters and digits."""
    return _TOKEN.findall(text.lower())


class KeywordTitleModel:
    """Offline stand-in for a chat model: replies with the title's longest word(s).

    It reads the title after the prompt's ``issue title: `` marker and returns the
    longest distinct lower-cased word (three for a "three word" prompt), ties in
    alphabetical order.  It is lexical and deterministic; it does not reproduce a
    language model's replies.
    """

    marker = " issue title: "

    def __call__(self, prompts: list[str]) -> list[str]:
        out = []
        for p in prompts:
            if p is None:
                out.append(None)
                continue
            title = p.split(self.marker, 1)[1] if self.marker in p else p
            n = 3 if "three word" in p.split(self.marker, 1)[0] else 1
            words = sorted(set(tokens(title)), key=lambda w: (-len(w), w))[:n]
            out.append(" ".join(words) if words else "")
        return out


class HashingEncoder:
    """Offline stand-in text encoder: hashed bag of words, unit length.

    Each word is counted in bucket ``int(md5(word)[:8], 16) % dim`` and the counts
    are scaled to unit length; a text without words gives the zero vector.  Query
    and document texts use the same map, so their vectors are comparable.
    """

    def __init__(self, dim: int = VECTOR_DIM):
        self.dim = dim

    def _encode(self, texts) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for i, t in enumerate(texts):
            if t is None:
                continue
            for w in tokens(t):
                out[i, int(hashlib.md5(w.encode("utf-8")).hexdigest()[:8], 16) % self.dim] += 1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        np.divide(out, norms, out=out, where=norms > 0)
        return out.astype(np.float32)

    def encode_documents(self, texts) -> np.ndarray:
        return self._encode(texts)

    def encode_queries(self, texts) -> np.ndarray:
        return self._encode(texts)


#: Texts encoded by one call of an encoder.
ENCODED_ROWS = 500

_WORKER_MODELS: dict = {}
# Models that a Python worker keeps loaded.
LOADED = 4


def _worker_model(factory, step: str):
    """The model of one step of a job, built once per Python worker process."""
    if step not in _WORKER_MODELS:
        while len(_WORKER_MODELS) >= LOADED:
            _WORKER_MODELS.pop(next(iter(_WORKER_MODELS)))
        _WORKER_MODELS[step] = factory()
    return _WORKER_MODELS[step]


def title_prompts(issues: DataFrame, repositories: DataFrame, n_words: int = 1) -> DataFrame:
    """Per issue, the prompt asking for a short summary of its title."""
    repos = repositories.select("repo_id", F.col("name").alias("_repo_name"))
    joined = issues.select("repo_id", "number", "title").join(repos, "repo_id", "left")
    return joined.select("repo_id", "number", title_prompt("title", "_repo_name", n_words).alias("prompt"))


def ask_model(prompts: DataFrame, model_factory: Callable[[], TitleModel],
              max_concurrency: int | None = None) -> DataFrame:
    """Reply of the model to each distinct non-null prompt: (prompt, reply).

    ``max_concurrency`` caps the number of tasks calling the model at once.
    """
    ship_package(prompts.sparkSession)
    step = uuid.uuid4().hex
    distinct = prompts.select("prompt").where(F.col("prompt").isNotNull()).distinct()
    if max_concurrency:
        distinct = distinct.repartition(max_concurrency)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _worker_model(model_factory, step)
        for pdf in batches:
            replies = model(pdf["prompt"].tolist())
            yield pd.DataFrame({"prompt": pdf["prompt"], "reply": replies})

    return distinct.mapInPandas(call, "prompt string, reply string")


REPLIES = "prompt string, reply string, model string"


def read_replies(spark: SparkSession, store_dir: str, model_name: str) -> DataFrame:
    """One stored reply of a model per prompt; none if the store doesn't exist yet."""
    try:
        stored = spark.read.schema(REPLIES).parquet(store_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "prompt string, reply string")
    return stored.where(F.col("model") == model_name).groupBy("prompt").agg(F.min("reply").alias("reply"))


def stored_replies(spark: SparkSession, prompts: DataFrame, model_factory, store_dir: str | None,
                   model_name: str = "default") -> DataFrame:
    """Replies for all prompts, calling the model only for prompts not yet in ``store_dir``.

    New replies are appended to the store, a Parquet table of prompt, reply and the name of the
    model, so a rerun reads them instead of calling the model again.
    """
    if store_dir is None:
        return ask_model(prompts, model_factory)
    old = read_replies(spark, store_dir, model_name)
    missing = prompts.select("prompt").distinct().join(old.select("prompt"), "prompt", "left_anti")
    fresh = ask_model(missing, model_factory).withColumn("model", F.lit(model_name))
    fresh.write.mode("append").parquet(store_dir)
    return read_replies(spark, store_dir, model_name)


def summarize_titles(spark: SparkSession, prompts: DataFrame, model_factory=KeywordTitleModel,
                     store_dir: str | None = None, model_name: str = "default") -> DataFrame:
    """Attach the model's reply to every issue prompt: repo_id, number, prompt, llm_title_subject."""
    replies = stored_replies(spark, prompts, model_factory, store_dir, model_name)
    return (prompts.join(replies, "prompt", "left")
            .select("repo_id", "number", "prompt", F.col("reply").alias("llm_title_subject")))


def encode(df: DataFrame, text_col: str, encoder_factory=HashingEncoder, queries: bool = False,
           out_col: str = "vector") -> DataFrame:
    """Add ``out_col`` = the encoder's vector of ``text_col`` (rows with null text dropped).

    A worker holds the vectors of :data:`ENCODED_ROWS` texts at a time, however many rows Spark hands it at once.
    """
    ship_package(df.sparkSession)
    step = uuid.uuid4().hex
    kept = df.where(F.col(text_col).isNotNull())

    def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _worker_model(encoder_factory, step)
        fn = model.encode_queries if queries else model.encode_documents
        for batch in batches:
            for start in range(0, batch.num_rows, ENCODED_ROWS):
                rows = batch.slice(start, ENCODED_ROWS)
                vectors = np.asarray(fn(rows[text_col].to_pylist()), dtype=np.float32)
                ends = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
                yield rows.append_column(out_col, pa.ListArray.from_arrays(ends, vectors.ravel()))

    return kept.mapInArrow(_vectors, StructType([*kept.schema.fields, StructField(out_col, ArrayType(FloatType()))]))


def reply(df: DataFrame, prompt_col: str, model_factory: Callable[[], TitleModel], out_col: str = "reply") -> DataFrame:
    """Add ``out_col`` = the model's reply to ``prompt_col``, asked row by row; for prompts too long and varied to be joined on."""
    ship_package(df.sparkSession)
    step = uuid.uuid4().hex

    @F.pandas_udf("string")
    def _replies(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _worker_model(model_factory, step)
        for prompts in batches:
            yield pd.Series(model(prompts.tolist()), dtype=object)

    return df.withColumn(out_col, _replies(F.col(prompt_col)))


def embed_documents(issues: DataFrame, encoder_factory=HashingEncoder) -> DataFrame:
    return encode(issues.select("repo_id", "number", "issue_text"), "issue_text",
                  encoder_factory).select("repo_id", "number", "vector")


def embed_queries(requests: DataFrame, encoder_factory=HashingEncoder) -> DataFrame:
    return encode(requests.select("query_id", "query_text"), "query_text", encoder_factory,
                  queries=True).select("query_id", "vector")
