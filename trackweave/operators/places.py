"""Finding the place that a free text names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackweave.functions.text import words


def _phrase(text: str) -> Column:
    return F.array_join(words(text), " ")


def _runs(found: Column, longest: int) -> Column:
    """All runs of 1 to ``longest`` neighbouring words, each once."""
    def from_word(_, at):
        sizes = F.sequence(F.lit(1), F.least(F.lit(longest), F.size(found) - at))
        return F.transform(sizes, lambda size: F.array_join(F.slice(found, at + 1, size), " "))

    return F.array_distinct(F.flatten(F.transform(found, from_word)))


def geocode_free_text(locations: DataFrame, places: DataFrame) -> DataFrame:
    """Per distinct ``location``, the place whose name has most words among those named in it, or nulls.

    Among names of equal length, a place whose region is named too goes first, then the larger
    population, then the smaller id.  Places are looked up by runs of words.  Of namesakes only the
    best one is kept, over all and for each region, so a common name doesn't multiply the locations.
    """
    listed = places.select(
        _phrase("name").alias("_name"), _phrase("region").alias("_region"), F.size(words("name")).alias("_size"),
        F.struct("population", -F.col("place_id")).alias("order"), F.struct("place_id", "name", "region", "lat", "lon").alias("place"),
    ).where("_name <> ''")
    anywhere, in_region = listed.withColumn("_region", F.lit("")), listed.where("_region <> ''")
    best = anywhere.union(in_region).groupBy("_name", "_region").agg(F.max_by(F.struct("order", "place"), "order").alias("best"))
    names = listed.select(F.col("_name").alias("run"), F.col("_size").alias("name_size"), F.lit(False).alias("is_region")).distinct()
    regions = in_region.select(F.col("_region").alias("run"), F.lit(None).cast("int").alias("name_size"), F.lit(True).alias("is_region")).distinct()
    longest = places.agg(F.max(F.greatest(F.size(words("name")), F.size(words("region"))))).first()[0] or 1

    texts = locations.select("location").where("location is not null").distinct()
    runs = texts.select("location", F.explode(_runs(words("location"), max(longest, 1))).alias("run"))
    named = runs.join(names.union(regions), "run").groupBy("location").agg(
        F.max("name_size").alias("longest"),
        F.collect_set(F.when(~F.col("is_region"), F.struct("run", "name_size"))).alias("names"),
        F.collect_set(F.when(F.col("is_region"), F.col("run"))).alias("regions"))
    tried = (named.select("location", "longest", "regions", F.explode("names").alias("n")).where("n.name_size = longest")
             .select("location", F.col("n.run").alias("_name"), F.explode(F.concat(F.array(F.lit("")), "regions")).alias("_region")))
    winners = tried.join(best, ["_name", "_region"]).groupBy("location").agg(
        F.max_by("best.place", F.struct(F.col("_region") != "", "best.order")).alias("place"))
    return texts.join(winners, "location", "left").select("location", "place.*")
