"""Subjects of issues, learned from the vectors of a collection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave.constants import VECTOR_DIM
from trackweave.operators import vectors as V
from trackweave.sources import tables

#: Subjects that can be learned, the most frequent first.  Their mean vectors, 3 KB each, go to every task.
MOST_SUBJECTS = 5_000


def learn_subjects(labelled: DataFrame, most_subjects: int = MOST_SUBJECTS) -> pd.DataFrame:
    """The mean direction of the vectors of each subject: subject, direction."""
    length = V.norm(F.col("vector"))
    unit = array_to_vector(F.transform("vector", lambda x: x.cast("double") / length))
    means = labelled.select("subject", unit.alias("unit")).groupBy("subject").agg(F.count("unit").alias("n"), Summarizer.mean(F.col("unit")).alias("mean"))
    top = means.orderBy(F.desc("n"), "subject").limit(most_subjects)
    return top.select("subject", vector_to_array("mean", "float32").alias("direction")).toPandas().sort_values("subject")


def nearest_subjects(vectors: DataFrame, learned: pd.DataFrame) -> DataFrame:
    """Per ``id``, the learned subject whose mean direction is most similar to one of its vectors."""
    schema = "id bigint, subject string, similarity double"
    if learned.empty:
        return vectors.sparkSession.createDataFrame([], schema).select("id", "subject")
    names, directions = learned["subject"].to_numpy(), np.stack(learned["direction"]).astype("float32")
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-30)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["vector"]).astype("float64")
                found = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype("float32") @ directions.T
                yield pd.DataFrame({"id": batch["id"], "subject": names[found.argmax(axis=1)], "similarity": found.max(axis=1)})

    scored = vectors.select("id", "vector").mapInPandas(score, schema)
    return scored.groupBy("id").agg(F.max_by("subject", F.struct("similarity", "subject")).alias("subject"))


def fill_missing_subjects(collection: DataFrame, path: str, dim: int = VECTOR_DIM) -> tuple[DataFrame, DataFrame]:
    """Learn subjects from a collection and fill in those that are missing: (predictions, filled collection).

    Subjects are told apart in lower case.  Ids divisible by 5 that have a subject are held out: they are
    predicted to measure the result, but not learned from.  A row without a subject gets that of another
    row of its id, or else the predicted one; rows without a usable vector and all other rows stay as they are.
    Both tables are written under ``path``.
    """
    finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))  # NaN is larger
    usable = collection.where(V.usable(collection, dim) & finite).withColumn("subject", F.lower("subject"))
    learned = learn_subjects(usable.where("subject is not null and id % 5 <> 0"))
    known = collection.where("subject is not null").groupBy("id").agg(F.max_by("subject", F.struct("inserted_at", "subject")).alias("_known"))
    asked = usable.join(known, "id", "left").where("_known is null or id % 5 = 0").select("id", "vector")
    found = nearest_subjects(asked, learned).join(known, "id", "left").select(
        "id", F.col("_known").isNotNull().alias("held_out"), F.col("subject").alias("predicted_subject"))
    predictions = tables.write_stage(found, f"{path}/predictions")
    filled = collection.join(known, "id", "left").join(predictions.select("id", "predicted_subject"), "id", "left").withColumn(
        "subject", F.coalesce("subject", "_known", "predicted_subject")).select(*collection.columns)
    return predictions, tables.write_stage(V.with_dimension(filled, dim), f"{path}/collection")
