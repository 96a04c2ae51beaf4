"""Model steps: stored replies are reused, encoders give fixed-size finite vectors."""

import numpy as np
from conftest import data_dir

from trackweave import jobs
from trackweave.operators import enrich as M


class RefusingModel:
    """A model that must not be called: all replies are already stored."""

    def __call__(self, prompts):
        raise AssertionError("model called again")


def test_replies_are_stored_and_reused(spark, tmp_dir):
    prompts = jobs.title_prompts(spark, data_dir("sf0.01"))
    store = f"{tmp_dir}/replies"
    first = M.summarize_titles(spark, prompts, M.KeywordTitleModel, store)
    again = M.summarize_titles(spark, prompts, RefusingModel, store)
    assert sorted(first.collect()) == sorted(again.collect())
    n_prompts = prompts.select("prompt").where("prompt is not null").distinct().count()
    assert spark.read.parquet(store).count() == n_prompts


def test_keyword_model_stand_in():
    model = M.KeywordTitleModel()
    out = model(["Give me a one word summary of the following GitHub r issue title: Fix parser crash",
                 "Give me a three word summary of the following GitHub r issue title: a bb ccc dd", None])
    assert out == ["parser", "ccc bb dd", None]


def test_embeddings_have_768_finite_values(spark):
    df = jobs.embed_documents(spark, data_dir("sf0.01"))
    vecs = [np.asarray(r.vector) for r in df.collect()]
    assert vecs and all(v.shape == (768,) and np.isfinite(v).all() for v in vecs)
    q = jobs.embed_queries(spark, data_dir("sf0.01")).collect()
    assert all(len(r.vector) == 768 for r in q)


def _encoder(value):
    """A factory of encoders that give every text the same vector."""
    class Constant:
        def encode_documents(self, texts):
            return [[float(value)] * 3 for _ in texts]

    return Constant


def test_two_encoders_of_one_factory_stay_apart(spark):
    texts = spark.createDataFrame([("a",)], "t string")
    assert [M.encode(texts, "t", _encoder(v)).first().vector[0] for v in (1, 2)] == [1.0, 2.0]


def test_a_prompt_stored_twice_gives_one_reply(spark, tmp_dir):
    store = f"{tmp_dir}/replies"
    spark.createDataFrame([("p", "r", "default")] * 2, M.REPLIES).write.parquet(store)
    prompts = spark.createDataFrame([(1, 1, "p")], "repo_id long, number long, prompt string")
    assert M.summarize_titles(spark, prompts, store_dir=store).count() == 1


def test_texts_are_encoded_in_small_parts(spark):
    class SmallPartsEncoder(M.HashingEncoder):
        """An encoder that must not be handed a whole batch of rows."""

        def encode_documents(self, texts):
            assert len(texts) <= 1000
            return super().encode_documents(texts)

    rows = spark.range(2500, numPartitions=1).selectExpr("id", "if(id % 5 = 0, null, concat('word', id)) AS text")
    found = {r.id: r.vector for r in M.encode(rows, "text", SmallPartsEncoder).collect()}
    assert sorted(found) == [i for i in range(2500) if i % 5]
    for i in (1, 1249, 2499):
        assert np.array_equal(found[i], M.HashingEncoder().encode_documents([f"word{i}"])[0])
