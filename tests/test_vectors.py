"""Vector collection operators; search checked against a numpy brute force."""

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from trackweave import jobs, schemas
from trackweave.operators import vectors as V
from trackweave.sources import landing as src

COLL = "id bigint, repo_id bigint, number bigint, subject string, vector array<float>, inserted_at timestamp"
REQ = "query_id bigint, k int, subject_filter string, vector array<float>"


def brute_force(ents: pd.DataFrame, reqs: pd.DataFrame, dim: int, use_filter: bool):
    out = []
    ok = ents["vector"].apply(lambda v: v is not None and len(v) == dim and np.linalg.norm(np.asarray(v, float)) > 0)
    e = ents[ok].reset_index(drop=True)
    m = np.stack(e["vector"].to_numpy()).astype(float) if len(e) else np.zeros((0, dim))
    for _, r in reqs.iterrows():
        v = r["vector"]
        if v is None or len(v) != dim or r["k"] <= 0:
            continue
        q = np.asarray(v, float)
        if np.linalg.norm(q) == 0:
            continue
        cand = e
        mm = m
        flt = r.get("subject_filter") if use_filter else None
        if flt is not None and not (isinstance(flt, float) and np.isnan(flt)):
            mask = (e["subject"] == flt).to_numpy()
            cand, mm = e[mask], m[mask]
        s = mm @ q / (np.linalg.norm(mm, axis=1) * np.linalg.norm(q))
        rows = sorted(zip([round(x + 0.0, 6) for x in s], cand["id"], cand["inserted_at"], s),
                      key=lambda t: (-t[0], t[1], t[2]))[: r["k"]]
        out += [(int(r["query_id"]), i + 1, int(t[1]), float(t[3])) for i, t in enumerate(rows)]
    return sorted(out)


def hits(df):
    return sorted((r.query_id, r.rank, r.id, r.score) for r in df.collect())


def close(a, b):
    assert [x[:3] for x in a] == [x[:3] for x in b]
    assert all(abs(x[3] - y[3]) < 1e-9 for x, y in zip(a, b))


def invented(spark, dim=4):
    t = dt.datetime(2026, 8, 1)
    rows = [(1, 1, 1, "history", [1.0, 0, 0, 0], t), (2, 1, 2, "History", [1.0, 0, 0, 0], t),
            (2, 1, 2, "history", [0.9, 0.1, 0, 0], t + dt.timedelta(1)),  # repeated id, another entity
            (3, 1, 3, None, [0, 1.0, 0, 0], t), (4, 1, 4, "x", [0.0, 0, 0, 0], t),  # zero vector: unusable
            (5, 1, 5, "x", [1.0, 0, 0], t), (6, 1, 6, "x", None, t), (7, 1, 7, "history", [1.0, 0, 0, 0], t)]
    reqs = [(10, 2, None, [1.0, 0, 0, 0]), (11, 3, "history", [1.0, 0.01, 0, 0]), (12, 0, None, [1.0, 0, 0, 0]),
            (13, 5, "nothing", [1.0, 0, 0, 0]), (14, 2, None, None), (15, 9, None, [0.0, 1.0, 0, 0])]
    def fl(v):
        return None if v is None else [float(x) for x in v]

    rows = [r[:4] + (fl(r[4]),) + r[5:] for r in rows]
    reqs = [r[:3] + (fl(r[3]),) for r in reqs]
    return spark.createDataFrame(rows, COLL), spark.createDataFrame(reqs, REQ)


@pytest.mark.parametrize("use_filter", [False, True])
def test_search_invented_ties_and_filters(spark, use_filter):
    ents, reqs = invented(spark)
    got = hits(V.search(spark, ents, reqs, use_filter=use_filter, dim=4))
    want = brute_force(ents.toPandas(), reqs.toPandas(), 4, use_filter)
    close(got, want)
    # Ties on score go to the smaller id.
    assert [h[2] for h in got if h[0] == 10] == [1, 2]


@pytest.mark.parametrize("use_filter", [False, True])
def test_search_on_tables_matches_brute_force(spark, use_filter):
    folder = data_dir("sf0.01")
    ents, reqs = src.issue_vectors(spark, folder), src.search_requests(spark, folder)
    got = hits(V.search(spark, ents, reqs, use_filter=use_filter))
    want = brute_force(ents.toPandas(), reqs.toPandas(), 768, use_filter)
    close(got, want)


def test_search_with_small_request_blocks(spark):
    folder = data_dir("sf0.01")
    ents, reqs = src.issue_vectors(spark, folder), src.search_requests(spark, folder)
    whole = hits(V.search(spark, ents, reqs, use_filter=True))
    blocks = hits(V.search(spark, ents, reqs, use_filter=True, max_block_bytes=1))
    assert whole == blocks


def test_a_task_holds_the_hits_of_one_tile_of_requests(spark, monkeypatch):
    monkeypatch.setattr(V, "REQUEST_TILE", 2)
    ents, reqs = invented(spark)
    block = {"query_id": np.arange(5), "k": np.array([1, 2, 3, 1, 1]), "subject_filter": [None, "history", None, "nothing", None],
             "vectors": np.eye(4)[[0, 1, 2, 3, 0]]}
    batch = ents.where(V.usable(ents, 4)).toPandas()
    passed_on = [list(hits["query_id"]) for hits in V._search_partition(block, True, 4)(iter([batch, batch]))]
    assert passed_on == 2 * [[0, 1, 1], [2, 2, 2], [4]]
    # Spark keeps the best of a task's hits before it shuffles them.
    plan = V.search(spark, ents, reqs, use_filter=True, dim=4)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan.split("Exchange")[-1], plan


def test_approximate_search_recall_and_exact_scores(spark):
    folder = data_dir("sf0.01")
    ents, reqs = src.issue_vectors(spark, folder), src.search_requests(spark, folder)
    exact = hits(V.search(spark, ents, reqs, use_filter=False))
    approx = hits(V.search(spark, ents, reqs, use_filter=False, exact=False))
    exact_ids = {(q, i) for q, _, i, _ in exact}
    found = {(q, i) for q, _, i, _ in approx}
    assert len(exact_ids & found) >= 0.9 * len(exact_ids)
    scores = {(q, i): s for q, _, i, s in exact}
    for q, _, i, s in approx:
        if (q, i) in scores:
            assert abs(s - scores[(q, i)]) <= 1e-6 * max(1.0, abs(s))


def test_insert_query_delete(spark, tmp_dir):
    ents, _ = invented(spark)
    path = f"{tmp_dir}/coll"
    V.create_collection(spark, path, COLL, dim=4)
    coll, rejects = V.insert(spark, path, ents)
    assert V.stored_dimension(spark.read.parquet(path)) == 4
    assert sorted(r.id for r in coll.collect()) == [1, 2, 2, 3, 4, 7]
    assert {r.id: r.reject_reason for r in rejects.collect()} == {5: "wrong_dimension", 6: "missing_vector"}
    assert sorted(r.id for r in V.vector_query(coll, "history").collect()) == [1, 2, 7]
    left = V.vector_delete(coll, "history")
    assert sorted(r.id for r in left.collect()) == [2, 3, 4]
    empty = V.vector_delete(V.vector_delete(left, "History"), "x").where(F.col("subject").isNotNull())
    assert empty.count() == 0 and empty.columns == coll.columns


def test_vector_sizes(spark):
    ents, _ = invented(spark)
    got = {r.dim: r.vectors for r in V.text_and_vector_size(ents).collect()}
    assert got == {4: 6, 3: 1, None: 1}


def test_text_search_finds_issues_outside_the_collection(spark, tmp_dir):
    """Issues, subjects and requests are made up for the test."""
    body = lambda n, text: json.dumps({"number": n, "id": 9000 + n, "body": text})
    texts = {1: "the scheduler loses workers", 2: "parquet files with odd footers", 3: "colours of the dashboard", 4: None}
    docs = [(n, 1, f"issue_detail_0000{n}.json", dt.datetime(2026, 8, 1), 200, body(n, text)) for n, text in texts.items()]
    spark.createDataFrame(docs, schemas.TABLE_DDL["issue_docs"]).write.parquet(f"{tmp_dir}/issue_docs.parquet")
    spark.createDataFrame([(9003, 1, 3, "plots", [1.0], dt.datetime(2026, 8, 2))], schemas.TABLE_DDL["issue_vectors"]).write.parquet(f"{tmp_dir}/issue_vectors.parquet")
    asked = [(1, "odd parquet footers", None, 1), (2, "dashboard colours", "plots", 2), (3, "parquet", "plots", 0)]
    spark.createDataFrame([(i, dt.datetime(2026, 8, 3), text, subject, k, None) for i, text, subject, k in asked],
                          schemas.TABLE_DDL["search_requests"]).write.parquet(f"{tmp_dir}/search_requests.parquet")
    found = {(r.query_id, r.rank): (r.id, r.subject) for r in jobs.semantic_issue_search(spark, tmp_dir).collect()}
    assert found == {(1, 1): (9002, None), (2, 1): (9003, "plots")}
