"""Dense row numbers over a whole table without a single-partition window.

Rows are range-partitioned on the ordering keys and sorted within each partition,
so a row's position inside its partition is its local rank.  The size of every
partition (one small row per partition, a bound set by the partition count) gives
each partition's starting offset; adding the two gives the global 0-based index.
Only the per-partition counts are combined in one place.  The partitioned rows are
checkpointed first, as partitions computed twice need not hold the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackweave.session import ensure_checkpoint_dir


def dense_index(df: DataFrame, order_cols: list, name: str = "row_index",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0..n-1 in the order of ``order_cols`` (which must be unique per row)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).checkpoint()
    # Within a partition, monotonically_increasing_id is (partition << 33) + position.
    local = (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", local)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_pos")).cast("bigint")).drop("_pid", "_pos", "_off")


def issue_ordinals(issues: DataFrame) -> DataFrame:
    return dense_index(issues.select("repo_id", "number"), ["repo_id", "number"])


def ordered_by_file(snapshot: DataFrame) -> DataFrame:
    """Within each repository, the 0-based position of each issue in file-name order.

    A global index over (repo_id, file_name) minus the repository's smallest index;
    a repository holding a large share of issues is spread over many partitions.
    """
    rows = snapshot.select("repo_id", "number", "file_name")
    indexed = dense_index(rows, ["repo_id", "file_name", "number"], "_g")
    first = indexed.groupBy("repo_id").agg(F.min("_g").alias("_first"))
    return indexed.join(first, "repo_id").select(
        "repo_id", "number", "file_name", (F.col("_g") - F.col("_first")).alias("ordinal"))


def nth_row(df: DataFrame, order_cols: list, n: int) -> DataFrame:
    """The row at 0-based position ``n`` in the order of ``order_cols``; empty when out of range."""
    if n < 0:
        return df.limit(0)
    return df.orderBy(*order_cols).offset(n).limit(1)


def nth_issue(issues: DataFrame, n: int = 4) -> DataFrame:
    return nth_row(issues.select("repo_id", "number", "title"), ["repo_id", "number"], n)


#: Rows whose running totals are made by one task.
TOTAL_BLOCK = 10_000


def total_before(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before, within equal ``keys`` in the (unique) ``order``.

    Totals are made within blocks of neighbouring rows and added up over the blocks, so the rows of one
    key need not fit in one task.  Keys must not be null.
    """
    indexed = dense_index(df, [*keys, *order], "_index").withColumn("_block", F.floor(F.col("_index") / TOTAL_BLOCK))
    place = [*keys, "_block"]

    def before(total: str, window) -> F.Column:
        return F.coalesce(F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    sums = indexed.groupBy(*place).agg(F.sum(value).alias("_sum"))
    earlier = sums.select(*place, before("_sum", Window.partitionBy(*keys).orderBy("_block")).alias("_earlier"))
    within = indexed.withColumn("_within", before(value, Window.partitionBy(*place).orderBy("_index")))
    return within.join(earlier, place).withColumn(name, F.col("_earlier") + F.col("_within")).drop("_index", "_block", "_within", "_earlier")
