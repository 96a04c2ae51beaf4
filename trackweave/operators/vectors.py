"""The issue vector collection: build, insert, query, delete and similarity search.

A collection is a Parquet table of entities with a ``vector ARRAY<FLOAT>`` column
whose dimension is stored in the column metadata.  Inserts append; deletes write
the remaining entities as a new snapshot.

Search is exact cosine similarity by brute force, distributed over the entity
table.  Requests are sent to every task in blocks of bounded size (a broadcast
value, checked against ``max_block_bytes``); each task scores its entities against
the block tile by tile, one matrix product each per Arrow batch, and passes on only the best ``k``
candidates per request and batch, so that it holds those of one tile at a time.  A final window over
those few candidates per request, cut to the largest ``k`` before they are shuffled, gives the ranks.
Entities are never shuffled and no other (request, entity) pair is materialised as a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackweave.constants import VECTOR_DIM
from trackweave.session import ship_package

#: Requests scored by one matrix product; with batches of 10,000 entities the scores take 20 MB.
REQUEST_TILE = 256
HIT_COLUMNS = ("query_id", "rank", "id", "score", "subject", "repo_id", "number")


def vector_field_metadata(dim: int) -> dict:
    return {"vector_dim": dim}


def with_dimension(df: DataFrame, dim: int) -> DataFrame:
    """Record the collection's dimension in the metadata of the vector column."""
    return df.withMetadata("vector", vector_field_metadata(dim))


def stored_dimension(df: DataFrame) -> int | None:
    meta = df.schema["vector"].metadata
    return meta.get("vector_dim")


def norm(vector) -> F.Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x))


def usable(df: DataFrame, dim: int = VECTOR_DIM) -> F.Column:
    """Vector present, of exactly ``dim`` values, with a non-zero norm."""
    v = F.col("vector")
    return v.isNotNull() & (F.size(v) == dim) & (norm(v) > 0)


def text_and_vector_size(vectors: DataFrame) -> DataFrame:
    """Number of collection rows per vector size (null size for a null vector)."""
    return vectors.groupBy(F.size("vector").alias("dim")).agg(F.count(F.lit(1)).alias("vectors")).select(
        F.when(F.col("dim") >= 0, F.col("dim")).cast("int").alias("dim"), "vectors")


def build_entities(vectors: DataFrame, issues: DataFrame) -> DataFrame:
    """Collection entities {id, vector, text, subject}: one per row of the vectors table."""
    text = issues.select("repo_id", "number", F.col("issue_text").alias("text"))
    return vectors.join(text, ["repo_id", "number"], "left").select("id", "vector", "text", "subject")


def create_collection(spark: SparkSession, path: str, schema_ddl: str, dim: int = VECTOR_DIM) -> DataFrame:
    """Write an empty collection with the dimension stored in the vector field."""
    empty = with_dimension(spark.createDataFrame([], schema_ddl), dim)
    empty.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def check_inserts(entities: DataFrame, dim: int) -> DataFrame:
    """Add ``reject_reason``: 'missing_vector', 'wrong_dimension' or null for an accepted insert."""
    v = F.col("vector")
    return entities.withColumn(
        "reject_reason",
        F.when(v.isNull(), F.lit("missing_vector")).when(F.size(v) != dim, F.lit("wrong_dimension")))


def insert(spark: SparkSession, path: str, entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append accepted entities to the collection at ``path``; return (collection, rejects).

    The dimension is read from the stored collection; repeated ids are appended
    as separate entities.
    """
    current = spark.read.parquet(path)
    dim = stored_dimension(current)
    if dim is None:
        raise ValueError(f"collection at {path} has no stored dimension")
    checked = check_inserts(entities, dim)
    accepted = checked.where(F.col("reject_reason").isNull()).select(*current.columns)
    with_dimension(accepted, dim).write.mode("append").parquet(path)
    rejects = checked.where(F.col("reject_reason").isNotNull())
    return spark.read.parquet(path), rejects


def vector_query(collection: DataFrame, subject: str) -> DataFrame:
    """Entities whose subject equals ``subject`` exactly (null never matches)."""
    return collection.where(F.col("subject") == F.lit(subject))


def vector_delete(collection: DataFrame, subject: str) -> DataFrame:
    """The entities that remain after removing those whose subject equals ``subject``."""
    return collection.where(~F.coalesce(F.col("subject") == F.lit(subject), F.lit(False)))


def round6(x: np.ndarray) -> np.ndarray:
    """Round to 6 decimals half away from zero on the shortest decimal form, as Spark's round does.

    Only values within a hair of a rounding boundary can differ from numpy's
    rounding; those few are redone with exact decimal arithmetic.
    """
    r = np.round(x, 6)
    frac = np.abs(x * 1e6) % 1.0
    near = np.nonzero(np.abs(frac - 0.5) < 1e-6)[0]
    for i in near:
        r[i] = float(Decimal(repr(float(x[i]))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))
    return r


def _topk_rows(scores_r, ids, ins, k):
    """Indices of the best ``k`` rows by (rounded score desc, id asc, inserted_at asc)."""
    n = scores_r.shape[0]
    if k >= n:
        cand = np.arange(n)
    else:
        kth = np.partition(scores_r, n - k)[n - k]
        cand = np.nonzero(scores_r >= kth)[0]
    order = np.lexsort((ins[cand], ids[cand], -scores_r[cand]))
    return cand[order[:k]]


def _search_partition(block: dict, exact: bool, oversample: int):
    q_ids = block["query_id"]
    q_k = block["k"]
    q_filter = block["subject_filter"]
    qm = block["vectors"]  # unit rows, float64

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            e = np.stack(pdf["vector"].to_numpy()).astype(np.float64)
            e /= np.linalg.norm(e, axis=1)[:, None]
            ids = pdf["id"].to_numpy(dtype=np.int64)
            ins = pdf["inserted_at"].astype("int64").to_numpy()
            subj = pdf["subject"].to_numpy(dtype=object)
            e32 = None if exact else e.astype(np.float32)
            allowed = {f: np.arange(len(ids)) if f is None else np.nonzero(subj == f)[0] for f in set(q_filter)}
            for start in range(0, len(q_ids), REQUEST_TILE):
                tile = qm[start:start + REQUEST_TILE]
                scores = e @ tile.T if exact else (e32 @ tile.astype(np.float32).T).astype(np.float64)
                tops, top_scores = [], []
                for j, vector in enumerate(tile, start):
                    idx, k = allowed[q_filter[j]], int(q_k[j])
                    s = scores[idx, j - start]
                    if not exact:
                        idx = idx[_topk_rows(s, ids[idx], ins[idx], k * oversample + 8)]
                        s = e[idx] @ vector
                    tops.append(idx[_topk_rows(round6(s), ids[idx], ins[idx], k)])
                    top_scores.append(e[tops[-1]] @ vector)
                found = [len(top) for top in tops]
                hits = pdf[["id", "inserted_at", "subject", "repo_id", "number"]].iloc[np.concatenate(tops)]
                requests = slice(start, start + REQUEST_TILE)
                yield hits.assign(query_id=np.repeat(q_ids[requests], found), k=np.repeat(q_k[requests], found),
                                  score=np.concatenate(top_scores))

    return run


CANDIDATE_SCHEMA = ("query_id bigint, k bigint, id bigint, score double, inserted_at timestamp, "
                    "subject string, repo_id bigint, number bigint")


def _request_blocks(requests: DataFrame, max_block_bytes: int, dim: int):
    """Usable requests in blocks whose vectors stay under ``max_block_bytes``.

    The requests are streamed to the driver one partition at a time, so the
    driver holds at most one block (plus one partition) at once.
    """
    rows_per_block = max(1, max_block_bytes // (dim * 8 + 64))
    buf = []

    def emit(rows):
        vecs = np.asarray([r["vector"] for r in rows], dtype=np.float64)
        vecs /= np.linalg.norm(vecs, axis=1)[:, None]
        return {
            "query_id": np.asarray([r["query_id"] for r in rows], dtype=np.int64),
            "k": np.asarray([r["k"] for r in rows], dtype=np.int64),
            "subject_filter": [r["subject_filter"] for r in rows],
            "vectors": vecs,
        }

    for row in requests.toLocalIterator():
        buf.append(row)
        if len(buf) >= rows_per_block:
            yield emit(buf)
            buf = []
    if buf:
        yield emit(buf)


def search(spark: SparkSession, collection: DataFrame, requests: DataFrame, *, use_filter: bool,
           dim: int = VECTOR_DIM, exact: bool = True, oversample: int = 4,
           max_block_bytes: int = 64 << 20) -> DataFrame:
    """Top-k entities per request by cosine similarity.

    ``requests`` has query_id, k, vector and, when ``use_filter``, subject_filter
    (a null filter means all entities).  Hits are ranked by the score rounded to
    6 decimals (descending), then smaller id, then earlier inserted_at.
    """
    ship_package(spark)
    ents = collection.where(usable(collection, dim)).select(
        "id", "vector", "inserted_at", "subject", "repo_id", "number")
    reqs = requests.where(usable(requests, dim) & (F.col("k") > 0))
    filt = F.col("subject_filter") if use_filter else F.lit(None).cast("string")
    reqs = reqs.select("query_id", "k", filt.alias("subject_filter"), "vector")

    parts, largest_k = [], 0
    for block in _request_blocks(reqs, max_block_bytes, dim):
        largest_k = max(largest_k, int(block["k"].max()))
        fn = _search_partition(block, exact, oversample)
        parts.append(ents.mapInPandas(fn, CANDIDATE_SCHEMA))
    if not parts:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double, "
                                         "subject string, repo_id bigint, number bigint")
    cands = parts[0]
    for p in parts[1:]:
        cands = cands.unionByName(p)
    w = Window.partitionBy("query_id").orderBy(F.round("score", 6).desc(), F.col("id").asc(),
                                               F.col("inserted_at").asc())
    ranked = cands.withColumn("rank", F.row_number().over(w))
    # With a fixed limit beside each request's own, Spark drops the candidates beyond it before the shuffle.
    return ranked.where((F.col("rank") <= F.lit(largest_k)) & (F.col("rank") <= F.col("k"))).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "id", "score", "subject", "repo_id", "number")
