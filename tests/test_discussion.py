"""Influence against a direct solution of its equations, and laws of the participants."""

import random

import numpy as np
from conftest import data_dir
from pyspark.sql import functions as F

from trackweave import jobs
from trackweave.operators import discussion as D


def solved(pairs):
    """The scores by solving the whole system of equations at once."""
    people = sorted({person for pair in pairs for person in pair})
    place, n = {person: i for i, person in enumerate(people)}, len(people)
    passed = np.zeros((n, n))
    for author, answerer in pairs:
        passed[place[answerer], place[author]] += 1
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(people, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def test_influence_equals_the_solution_of_its_equations(spark):
    pick = random.Random(3)
    people = [f"p{i}" for i in range(60)]
    pairs = [pair for pair in zip(pick.choices(people[:40], k=500), pick.choices(people[20:], cum_weights=range(1, 41), k=500)) if pair[0] != pair[1]]
    pairs += [("p58", "p59"), ("p59", "p58")] * 30
    found = D.contributor_influence(spark.createDataFrame([(*pair, 1) for pair in pairs], "author string, answerer string, n long")).collect()
    want = solved(pairs)
    assert {r.user_login for r in found} == set(want)
    assert all(abs(r.score / want[r.user_login] - 1) < 1e-3 for r in found) and abs(sum(r.score for r in found) - 1) < 1e-9
    for row in found:
        asked = [author for author, answerer in pairs if answerer == row.user_login]
        assert (row.answers, row.people_answered) == (len(asked), len(set(asked)))


def test_without_answers_nobody_has_influence(spark):
    assert D.contributor_influence(spark.createDataFrame([], "author string, answerer string, n long")).count() == 0


def test_participants_add_up_to_the_issue_summary(spark):
    people = jobs.issue_participants(spark, data_dir("sf0.01")).groupBy("repo_id", "number").agg(F.sum("comments").alias("n"), F.sum("reactions").alias("r"))
    summary = jobs.issue_summary(spark, data_dir("sf0.01"))
    both = people.join(summary, ["repo_id", "number"], "full")
    assert both.where(~(F.col("n").eqNullSafe(F.size("commenters")) & F.col("r").eqNullSafe(F.col("comment_reactions")))).count() == 0
