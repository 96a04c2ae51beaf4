"""Which fields the landed responses hold, whether a schema declares them or not."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave.functions import json as J
from trackweave.operators.landing import distinct_docs
from trackweave.session import ship_package

TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
FIELD_COUNTS = "path string, type string, docs bigint, occurrences bigint, first bigint, last bigint"


def fields_of(body: str) -> Counter:
    """How often each (path, type) occurs in a JSON text.

    A path joins the keys from the top by '.', with [] for the elements of an array; the text's own is ''.
    """
    found, left = Counter(), [(None, json.loads(body, parse_int=float))]
    while left:
        path, value = left.pop()
        found[path or "", TYPES[type(value)]] += 1
        inside = value.items() if isinstance(value, dict) else (("[]", item) for item in value) if isinstance(value, list) else ()
        left += [(key if path is None else f"{path}.{key}", item) for key, item in inside]
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum up the fields of each batch of (body, at), so that far fewer rows than values are shuffled."""
    for batch in batches:
        sums: dict[tuple[str, str], list[int]] = {}
        for body, at in zip(batch["body"], batch["at"]):
            for field, times in fields_of(body).items():
                docs, occurrences, first, last = sums.get(field, (0, 0, at, at))
                sums[field] = [docs + 1, occurrences + times, min(first, at), max(last, at)]
        rows = [(path.encode("utf-8", "replace").decode(), kind, *counts) for (path, kind), counts in sums.items()]
        yield pd.DataFrame(rows, columns=["path", "type", "docs", "occurrences", "first", "last"])


def discovered_fields(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source, path and type of value: documents, occurrences, and first and last fetch.

    All bodies that are valid JSON count, error messages included, and repeated documents once.
    """
    def counted(name: str, docs: DataFrame) -> DataFrame:
        ship_package(docs.sparkSession)
        valid = distinct_docs(docs.select("doc_id", "fetched_at", "body")).where(J.parse("body").isNotNull())
        fields = valid.select("body", F.unix_micros("fetched_at").alias("at")).mapInPandas(_count_fields, FIELD_COUNTS)
        return fields.groupBy(F.lit(name).alias("source"), "path", "type").agg(
            F.sum("docs").alias("docs"), F.sum("occurrences").alias("occurrences"),
            F.timestamp_micros(F.min("first")).alias("first_fetched_at"), F.timestamp_micros(F.max("last")).alias("last_fetched_at"))

    first, *rest = [counted(name, docs) for name, docs in sources.items()]
    for more in rest:
        first = first.union(more)
    return first
