"""Numbering rows 1..n in a total order without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguestat.session import shared_dir


def with_ordinal(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    A window without PARTITION BY would pull every row into one task.
    Instead rows are range-partitioned on the order keys, numbered inside
    their range, and shifted by the sizes of the ranges before them (one
    row per range, so the offsets are tiny and broadcast).  The ranged rows
    are checkpointed so both passes see the same split.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range: ordering them in a single task is cheap.
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_range", "_local", "_offset"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null; the right side's keys are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def running_total(df: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the earlier rows of the same group.

    Rows are range-partitioned on (group, order), so a group holding a large
    share of the rows is spread over several ranges.  Each range sums its
    own part, and a small table of per-(range, group) totals gives every
    part the sum of the same group in the ranges before it.  The ranged rows
    are checkpointed so both passes see the same split.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *group, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    earlier = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    totals = ranged.groupBy("_range", *group).agg(F.sum(value).alias("_part_total"))
    # At most one row per range a group touches.
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *group, F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset"))
    joined = null_safe_join(local, offsets, ["_range", *group])
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop("_range", "_local", "_offset")


def previous_value(df: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name`` = ``value`` of the previous row of the same group in order.

    Like ``running_total``, rows are range-partitioned on (group, order)
    so one large group spans several ranges; a range's first row of a
    group takes the last value of that group in the nearest earlier range,
    from a small table with one row per (range, group).
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *group, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    local_order = Window.partitionBy("_range", *group).orderBy(*order)
    local = ranged.withColumn("_local_prev", F.lag(value).over(local_order)) \
        .withColumn("_first", F.row_number().over(local_order) == 1)
    last_key = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    segments = ranged.groupBy("_range", *group).agg(F.max(last_key).alias("_last"))
    # At most one row per range a group touches.
    carried = segments.select(
        "_range", *group,
        F.lag(F.col("_last._v")).over(Window.partitionBy(*group).orderBy("_range")).alias("_carried"))
    joined = null_safe_join(local, carried, ["_range", *group], "left")
    filled = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_local_prev"))
    return joined.withColumn(name, filled).drop("_range", "_local_prev", "_first", "_carried")
