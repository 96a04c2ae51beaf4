"""Published versions, comparisons of versions and label changes."""

import random

from compare import diff
from pyspark.sql import functions as F
from trackweave.operators import history as H
from trackweave.sources import tables


def test_readers_find_the_version_before_until_the_switch(spark, tmp_dir):
    old, new = spark.range(3), spark.range(5)
    assert tables.read_published(spark, tmp_dir) is None
    tables.publish(old, tmp_dir)
    folder = tables.stage_version(new, tmp_dir)  # a run that stops here has published nothing
    assert tables.read_published(spark, tmp_dir).count() == 3
    assert tables.switch_version(spark, tmp_dir, folder) == 2
    assert tables.read_published(spark, tmp_dir).count() == 5
    assert tables.read_published(spark, tmp_dir, version=1).count() == 3


def test_changed_rows_tell_null_from_values_and_compare_lists_in_order(spark):
    schema = "id long, shown string, labels array<string>, n long"
    old = [(1, "a", ["x", "y"], 1), (2, "a", ["x", "y"], 1), (3, None, None, None), (4, "a", [], 0), (5, "gone", None, 5)]
    new = [(1, "a", ["x", "y"], 1), (2, "a", ["y", "x"], 1), (3, None, [], None), (4, "a", [], None), (6, "fresh", None, 5)]
    found = H.changed_rows(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "id", ["shown"])
    assert sorted(map(tuple, found.collect())) == [(2, "a", "changed"), (3, None, "changed"), (4, "a", "changed"), (5, "gone", "removed"),
                                                   (6, "fresh", "added")]


def test_the_row_before_is_found_across_days_and_ties(spark):
    pick = random.Random(1)
    rows = [(key, f"2026-0{pick.randint(1, 3)}-1{pick.randint(0, 3)} 0{pick.randint(0, 2)}:00:00", i, i) for i in range(400) for key in [pick.choice([7, 7, 7, 8, 9])]]
    table = spark.createDataFrame(rows, "k int, at string, id long, v long").withColumn("at", F.to_timestamp("at"))
    got = {r.id: r.before for r in H.with_previous(table, ["k"], "at", ["id"], "v", "before").collect()}
    want = {}
    for key in (7, 8, 9):
        own = [row[2] for row in sorted((row for row in rows if row[0] == key), key=lambda row: (row[1], row[2]))]
        want |= dict(zip(own, [None, *own]))
    assert got == want
