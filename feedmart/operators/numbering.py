"""Consecutive row numbers over a total order, computed in parallel.

A global ``row_number()`` window runs in one task. Instead the rows are range-partitioned on the
order, sorted within each range and tagged with their range and local position; that tagged data
is checkpointed to the shared checkpoint folder so the tags cannot change if a task is retried.
The per-range row counts (one row per range, a proven bound) give each range its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.session import ensure_checkpoint_dir


#: Rows that a task sorts or groups at a time, about: whole product rows then take some 200 MB.
ROWS_PER_TASK = 50_000


def tasks_for(rows: int, spark: SparkSession) -> int:
    """Tasks over which to spread rows: ``spark.sql.shuffle.partitions``, or more when each would get over
    ROWS_PER_TASK, so that a task's memory doesn't grow with the table."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def spread(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df`` with its ``rows`` repartitioned by ``keys``, if they are too many for the usual number of tasks."""
    tasks = tasks_for(rows, df.sparkSession)
    return df.repartition(tasks, *keys) if tasks > tasks_for(0, df.sparkSession) else df


def _sort_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: list[str | Column], out: str = "row_number",
                num_ranges: int | None = None) -> DataFrame:
    """Add ``out``: 1..N in ``order`` (ascending, NULLs last for column names).

    ``order`` must be a total order (unique per row) for the numbers to be reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = _sort_cols(order)
    tagged = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_local").alias("_base"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", "_base",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_range")
            .withColumn(out, F.col("_offset") + F.col("_local") - F.col("_base") + 1)
            .drop("_range", "_local", "_base", "_offset"))


def number_within_groups(df: DataFrame, groups: list[str], order: list[str | Column],
                         out: str = "position", num_ranges: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row within its group in ``order``.

    Works when one group holds most rows: the group is spread over several ranges, and its start
    comes from a grouped minimum (partial aggregation) joined back on the group key.
    """
    numbered = number_rows(df, [*groups, *order], "_g", num_ranges)
    renamed = {g: f"_grp{i}" for i, g in enumerate(groups)}
    starts = numbered.groupBy(*[F.col(g).alias(r) for g, r in renamed.items()]).agg(
        F.min("_g").alias("_start"))
    cond = [numbered[g].eqNullSafe(starts[r]) for g, r in renamed.items()]
    joined = numbered.join(starts, cond).drop(*renamed.values())
    return joined.withColumn(out, (F.col("_g") - F.col("_start") + 1).cast("int")).drop("_g", "_start")
