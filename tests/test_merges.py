"""Merging later crawls into the stored snapshot, and ids that issues keep."""

import fixtures as fx
import pytest
from compare import spark_rows
from conftest import data_dir

from trackweave import jobs
from trackweave.operators import landing as L
from trackweave.operators import merges
from trackweave.sources import landing as src


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merging_refetches_equals_landing_all_docs_at_once(spark, tmp_dir, scale):
    folder = data_dir(scale)
    merged = jobs.merge_issue_refetches(spark, folder, tmp_dir)
    both = src.issue_docs(spark, folder).unionByName(src.issue_refetches(spark, folder))
    assert spark_rows(merged.drop("change")) == spark_rows(L.land_issue_docs(both))
    stored = {(r.repo_id, r.number): r.doc_id for r in jobs.land_issue_docs(spark, folder).collect()}
    for row in merged.collect():
        before = stored.get((row.repo_id, row.number))
        assert row.change == ("added" if before is None else "kept" if before == row.doc_id else "replaced")
    again = merges.merge_refetches(merged, L.land_issue_docs(src.issue_refetches(spark, folder)), f"{tmp_dir}/again")
    assert {r.change for r in again.collect()} == {"kept"}
    assert spark_rows(again.drop("change")) == spark_rows(merged.drop("change"))


def test_older_and_failed_answers_change_nothing(spark, tmp_dir):
    def docs(*rows):
        return L.land_issue_docs(spark.createDataFrame([(i, 1, f"issue_detail_{n:05}.json", fx.at(t), status, body) for i, n, t, status, body in rows], fx.ISSUE_DOCS))

    stored = docs((1, 1, 10, 200, fx.issue(1)), (2, 2, 10, 200, fx.issue(2)), (3, 3, 10, 200, fx.issue(3)))
    later = docs((4, 1, 5, 200, fx.issue(1, title="older")), (5, 2, 20, 500, fx.ERROR_BODY), (6, 3, 10, 200, fx.issue(3, title="same time, later id")),
                 (7, 4, 1, None, fx.issue(4)))
    got = merges.merge_refetches(stored, later, f"{tmp_dir}/merged")
    assert sorted((r.number, r.doc_id, r.change) for r in got.collect()) == [(1, 1, "kept"), (2, 2, "kept"), (3, 6, "replaced"), (4, 7, "added")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ids_stay_without_gaps_over_runs(spark, tmp_dir, scale):
    folder, cut = data_dir(scale), "2026-10-01T00:00:00Z"
    got = {(r.repo_id, r.number): r.entity_id for r in jobs.stable_entity_ids(spark, folder, cut, tmp_dir).collect()}
    early = sorted(map(tuple, L.issue_keys(src.issue_docs(spark, folder).where(f"fetched_at < timestamp '{cut}'")).collect()))
    everything = sorted((r.repo_id, r.number) for r in jobs.drop_pull_requests(spark, folder).collect())
    assert got == {key: i for i, key in enumerate([*early, *(key for key in everything if key not in set(early))])}


def test_new_issues_continue_after_the_last_id_and_gone_ones_keep_theirs(spark, tmp_dir):
    def run(*keys):
        return sorted(map(tuple, merges.stable_entity_ids(spark.createDataFrame(list(keys), "repo_id long, number long"), f"{tmp_dir}/keys").collect()))

    assert run((2, 5), (2, 4)) == [(2, 4, 0), (2, 5, 1)]
    want = [(1, 9, 2), (2, 4, 0), (2, 5, 1), (3, 1, 3)]
    assert run((3, 1), (2, 5), (1, 9), (1, 9)) == want
    assert run((3, 1), (1, 9)) == want
