"""Template lines, places named in free text and undeclared fields, each against a plain version."""

import json
import re
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from compare import spark_rows
from conftest import data_dir

from trackweave import jobs
from trackweave.operators import entities as E
from trackweave.operators import landing as L
from trackweave.operators.fields import discovered_fields
from trackweave.operators.places import geocode_free_text
from trackweave.operators.texts import strip_template_lines
from trackweave.sources import landing as src

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def plain_strip(text, template_bodies):
    known = {line.strip() for body in template_bodies if body is not None for line in re.split("\r\n|\n|\r", body)}
    known = {line for line in known if line and not line.startswith("```")}
    lines = [] if text is None else re.split("\r\n|\n|\r", text)
    kept = [line for line in lines if line.strip() not in known]
    return None if text is None else "\n".join(kept), len(lines) - len(kept)


@SCALES
def test_template_lines_equal_a_plain_version(spark, scale):
    folder, templates = data_dir(scale), defaultdict(list)
    for row in src.issue_templates(spark, folder).collect():
        templates[row.repo_id].append(row.body)
    docs = src.issue_docs(spark, folder).unionByName(src.templated_issue_docs(spark, folder))
    issues = E.parse_issues(L.issue_snapshot(docs, content="v")).select("repo_id", "number", "issue_text").collect()
    got = spark_rows(jobs.strip_issue_templates(spark, folder))
    assert got == sorted(((r.repo_id, r.number, *plain_strip(r.issue_text, templates[r.repo_id])) for r in issues), key=repr)
    assert any(row[3] for row in got)


def test_odd_lines(spark):
    template = "### What\r\n Steps \n```python\n\n  \rEnd"
    texts = ["### What\n\n Steps \rmine\r\n```python\r### what\nEnd\n", "End", "", None, "a\r\n\r\nb", " " * 50_000 + "x"]
    issues = spark.createDataFrame([(repo, i, text) for repo in (1, 2) for i, text in enumerate(texts)], "repo_id long, number long, issue_text string")
    got = strip_template_lines(issues, spark.createDataFrame([(1, template), (1, None), (3, "mine")], "repo_id long, body string"))
    want = [(1, 0, "\nmine\n```python\n### what\n", 3), (1, 1, "", 1), (1, 2, "", 0), (1, 3, None, 0), (1, 4, "a\n\nb", 0), (1, 5, texts[5], 0)]
    want += [(2, i, *plain_strip(text, [])) for i, text in enumerate(texts)]
    assert sorted(map(tuple, got.collect())) == want
    again = strip_template_lines(got.withColumnRenamed("text", "issue_text"), spark.createDataFrame([(1, template)], "repo_id long, body string"))
    assert {r.removed_lines for r in again.collect()} == {0}


def split_words(text):
    return "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in (text or "").lower()).split()


def plain_place(location, places):
    def named(text, where=f" {' '.join(split_words(location))} "):
        return bool(split_words(text)) and f" {' '.join(split_words(text))} " in where

    fits = [p for p in places if named(p.name)]
    best = max(fits, key=lambda p: (len(split_words(p.name)), named(p.region), -1 if p.population is None else p.population, -p.place_id), default=None)
    return (location, *((best.place_id, best.name, best.region, best.lat, best.lon) if best else [None] * 5))


@SCALES
def test_places_equal_a_plain_scan_of_all_names(spark, scale):
    folder = data_dir(scale)
    places = src.place_names(spark, folder).collect()
    locations = {r.location for r in L.profile_locations(src.user_docs(spark, folder)).collect()} - {None}
    got = sorted(map(tuple, jobs.geocode_free_text(spark, folder).collect()))
    assert got == sorted(plain_place(location, places) for location in locations)
    assert any(row[1] is not None for row in got)


def test_places_by_longest_name_region_population_and_id(spark):
    places = spark.createDataFrame(
        [(1, "York", "England", 1.0, 1.0, 5), (2, "New York", "USA", 2.0, 2.0, None), (3, "York", "Maine", 3.0, 3.0, None), (4, "York", None, 4.0, 4.0, 9),
         (5, "york", "", 5.0, 5.0, 9), (6, "--", "Maine", 6.0, 6.0, 99), (7, None, "Maine", 7.0, 7.0, 99), (8, "Bar", "Saint Foo", 8.0, 8.0, 0)],
        "place_id long, name string, region string, lat double, lon double, population long")
    texts = ["near NEW-york, england", "York", "york (Maine)", "Yorkshire", "", "--", "Maine", "York or Bar", "Bar york saint/foo", "bar", None, "York"]
    got = {r.location: r.place_id for r in geocode_free_text(spark.createDataFrame([(t,) for t in texts], "location string"), places).collect()}
    assert got == {"near NEW-york, england": 2, "York": 4, "york (Maine)": 3, "Yorkshire": None, "": None, "--": None, "Maine": None,
                   "York or Bar": 4, "Bar york saint/foo": 8, "bar": 8}
    assert geocode_free_text(spark.createDataFrame([("York",)], "location string"), places.limit(0)).first().place_id is None


def walk(value, path=()):
    yield ".".join(path), {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    for key, item in value.items() if isinstance(value, dict) else [("[]", item) for item in value] if isinstance(value, list) else []:
        yield from walk(item, (*path, key))


@SCALES
def test_fields_equal_a_plain_walk(spark, scale):
    want = []
    for name in ("issue_docs", "comment_docs", "user_docs"):
        found = defaultdict(list)
        docs = {row["doc_id"]: row for row in pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()}
        for row in docs.values():
            try:
                body = json.loads(row["body"])
            except (TypeError, ValueError):
                continue
            for field in walk(body):
                found[field].append((row["doc_id"], row["fetched_at"].replace(tzinfo=None).isoformat()))
        want += [(name, *field, len({i for i, _ in at}), len(at), min(t for _, t in at), max(t for _, t in at)) for field, at in found.items()]
    assert spark_rows(jobs.discovered_fields(spark, data_dir(scale))) == sorted(want, key=repr)


def test_odd_fields(spark):
    bodies = ['{"a.b": [1, [true, null]], "": {"\\ud800": 1e999}}', "[1] junk", "", None, '"text"', "9" * 500, "[" * 300 + "]" * 300]
    rows = [(i, None, body) for i, body in enumerate(bodies)] + [(4, None, bodies[4])]
    docs = spark.createDataFrame(rows, "doc_id long, fetched_at timestamp, body string").selectExpr("doc_id", "timestamp '2026-01-01' AS fetched_at", "body")
    got = {(r.path, r.type): (r.docs, r.occurrences) for r in discovered_fields({"x": docs}).collect()}
    assert got["", "object"] == (1, 2) and got["", "string"] == (1, 1) and got["", "number"] == (1, 1) and got["", "array"] == (1, 1)
    assert got["a.b.[].[]", "null"] == (1, 1) and got[".?", "number"] == (1, 1) and got[".".join(["[]"] * 299), "array"] == (1, 1)
