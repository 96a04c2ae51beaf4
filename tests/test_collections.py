"""The collection of discussion texts, transcripts in parts, and subjects learned from vectors."""

import random
from collections import defaultdict

import numpy as np
import pytest
from compare import spark_rows
from conftest import data_dir

from trackweave import jobs
from trackweave.operators import ordinals, texts
from trackweave.operators.enrich import KeywordTitleModel
from trackweave.operators.subjects import fill_missing_subjects

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


@SCALES
def test_texts_put_back_by_id_give_the_wide_table(spark, tmp_dir, scale):
    got = jobs.discussion_text_index(spark, data_dir(scale), tmp_dir).collect()
    wide = spark.read.parquet(f"{tmp_dir}/wide")
    text_of = {r.id: r.text for r in got} | {None: None}
    assert len(text_of) == len({r.text for r in got}) + 1 == len(got) + 1
    assert all(len(r.vector) == 768 and np.isfinite(r.vector).all() for r in got)
    slim = spark.read.parquet(f"{tmp_dir}/slim")
    assert set(slim.columns) == set(wide.columns) - {"issue_text", "comment_text"} | {"issue_text_id", "comment_text_id"}
    back = sorted((r.comment_id, text_of[r.issue_text_id], text_of[r.comment_text_id]) for r in slim.collect())
    rows = wide.collect()
    assert back == sorted((r.comment_id, r.issue_text, r.comment_text) for r in rows)
    issues, comments = defaultdict(set), defaultdict(int)
    for r in rows:
        issues[r.issue_text].add((r.repo_id, r.number))
        comments[r.comment_text] += 1
    assert all((r.issues, r.comments) == (len(issues[r.text]), comments[r.text]) for r in got)


@SCALES
@pytest.mark.parametrize("limit", [12_000, 97])
def test_parts_joined_are_the_transcript(spark, tmp_dir, scale, limit):
    parts = jobs.summarize_discussions(spark, data_dir(scale), limit, tmp_dir)
    posts = defaultdict(dict)
    for r in spark.read.parquet(f"{tmp_dir}/wide").collect():
        issue = posts[r.repo_id, r.number]
        issue[()] = f"{r.issue_user_login or ''}: {r.title or ''}\n{r.issue_text or ''}\n"
        issue[r.comment_created_at is not None, r.comment_created_at, r.comment_id] = f"{r.comment_user_login or ''}: {r.comment_text or ''}\n"
    want = []
    for key, said in posts.items():
        text = "".join(said[place] for place in sorted(said))
        want += [(*key, i // limit + 1, text[i:i + limit]) for i in range(0, len(text), limit)]
    assert spark_rows(parts.drop("reply")) == sorted(want, key=repr)
    assert parts.where("reply is null").isEmpty()
    summaries = spark.read.parquet(f"{tmp_dir}/summaries").collect()
    assert sorted((r.repo_id, r.number) for r in summaries) == sorted(posts) and all(r.summary for r in summaries)


def test_replies_that_never_get_shorter_are_an_error(spark, tmp_dir):
    wide = spark.createDataFrame([(1, 1, "ann", "t", "x" * 500, 5, None, "bob", "hi")], "repo_id long, number long, issue_user_login string, title string, "
                                 "issue_text string, comment_id long, comment_created_at timestamp, comment_user_login string, comment_text string")
    with pytest.raises(ValueError, match="too long"):
        texts.summarize_discussions(wide, tmp_dir, lambda: lambda prompts: prompts, limit=50)
    assert texts.summarize_discussions(wide, f"{tmp_dir}/short", KeywordTitleModel, limit=600)[1].count() == 1


def test_totals_before_each_row_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordinals, "TOTAL_BLOCK", 7)
    pick = random.Random(2)
    rows = [(pick.choice([1, 1, 1, 2, 3]), i, pick.randint(0, 9)) for i in range(300)]
    got = ordinals.total_before(spark.createDataFrame(rows, "k long, i long, n long"), ["k"], ["i"], "n", "before")
    assert all(r.before == sum(n for k, i, n in rows if k == r.k and i < r.i) for r in got.collect()) and got.count() == 300


@SCALES
def test_held_out_subjects_are_found_and_missing_ones_filled(spark, tmp_dir, scale):
    found = jobs.fill_missing_subjects(spark, data_dir(scale), tmp_dir).collect()
    rows = jobs.src.issue_vectors(spark, data_dir(scale)).collect()
    own = defaultdict(set)
    for r in rows:
        own[r.id] |= {r.subject.lower()} if r.subject is not None else set()
    usable = {r.id for r in rows if r.vector and len(r.vector) == 768 and None not in r.vector and np.isfinite(r.vector).all() and any(r.vector)}
    assert sorted(r.id for r in found) == sorted(i for i in usable if not own[i] or i % 5 == 0)
    assert all(r.held_out == bool(own[r.id]) for r in found)
    learned = set().union(*(own[i] for i in usable if i % 5))
    measured = [r.predicted_subject in own[r.id] for r in found if r.held_out and own[r.id] & learned]
    assert {r.predicted_subject for r in found} <= learned and np.mean(measured) >= 0.95
    filled = spark.read.parquet(f"{tmp_dir}/collection").collect()
    assert len(filled) == len(rows) and not [r for r in filled if r.subject is None and r.id in usable]


def test_nothing_to_learn_from_gives_no_rows(spark, tmp_dir):
    rows = [(5, "Bug", [1.0, 0.0]), (7, None, [1.0, 0.0]), (8, "io", [0.0, 0.0]), (9, "io", [float("nan"), 1.0]), (11, "io", None)]
    table = spark.createDataFrame(rows, "id long, subject string, vector array<float>").selectExpr("*", "timestamp '2026-01-01' AS inserted_at")
    assert fill_missing_subjects(table, f"{tmp_dir}/none", dim=2)[0].isEmpty()
    more = table.union(spark.createDataFrame([(12, "BUG", [3.0, 0.1])], "id long, subject string, vector array<float>").selectExpr("*", "timestamp '2026-01-01'"))
    predictions, filled = fill_missing_subjects(more, f"{tmp_dir}/some", dim=2)
    assert sorted(map(tuple, predictions.collect())) == [(5, True, "bug"), (7, False, "bug")]
    assert {r.id: r.subject for r in filled.collect()} == {5: "Bug", 7: "bug", 8: "io", 9: "io", 11: "io", 12: "BUG"}
