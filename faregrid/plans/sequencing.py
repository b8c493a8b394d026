"""Numbering and running counts without funnelling a group through one task.

A ``row_number`` window over a whole table, or over one hot key, runs in a
single task. Here rows are sorted with a range-partitioned shuffle instead:
each partition counts its own rows, and a small table of per-partition totals
(at most one row per group and partition) turns local counts into counts
over the whole group. A hot group is spread over many partitions by its
order columns, so no task holds more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.session import checkpoint_root


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_count(df: DataFrame, order: list, group: list | None = None,
                  flag: Column | None = None, name: str = "seq") -> DataFrame:
    """Add ``name``: rows of the group up to and including this one (in
    ``order``) for which ``flag`` holds; with no flag, the row number.

    ``order`` (names or sort Columns) must make rows unique within a group,
    so the result is deterministic. The sorted rows are checkpointed to the
    shared checkpoint folder, so partition ids stay fixed across task retries.
    """
    group = list(group or [])
    keys = [*[F.col(g) for g in group], *[_as_col(o) for o in order]]
    flag = F.lit(1) if flag is None else F.when(flag, 1).otherwise(0)
    checkpoint_root(df.sparkSession)
    staged = (df.withColumn("_flag", flag)
              .repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = Window.partitionBy(*group, "_pid").orderBy("_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_local", F.sum("_flag").over(local))
    blocks = staged.groupBy(*group, "_pid").agg(F.sum("_flag").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    blocks = blocks.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
                           F.col("_pid").alias("_bpid"), "_before")
    cond = F.col("_pid") == F.col("_bpid")
    for i, g in enumerate(group):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    joined = staged.join(blocks, cond).drop("_bpid", *[f"_g{i}" for i in range(len(group))])
    return (joined.withColumn(name, (F.col("_before") + F.col("_local")).cast("long"))
            .drop("_flag", "_pid", "_idx", "_local", "_before"))


def sequence_rows(df: DataFrame, order: list, group: list | None = None,
                  name: str = "seq") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` within each ``group``."""
    return running_count(df, order, group, None, name)


REQUEST_ORDER = ["ts", "request_id"]


def request_position() -> Column:
    """Position of a request in processing order: by time, then id."""
    return F.struct(*[F.col(c) for c in REQUEST_ORDER])


def first_eligible(requests: DataFrame, key: list, eligible: Column,
                   name: str = "_first") -> DataFrame:
    """Add ``name``: the position (ts, request_id) of the earliest eligible
    request of each key, null when the key has none.

    This is the common shape of "the first request wins, later ones see the
    changed state": a grouped ``min`` (partially aggregated before the
    shuffle, so a hot key ships one row per map task) joined back by key.
    """
    firsts = (requests.filter(eligible)
              .groupBy(*key).agg(F.min(request_position()).alias(name)))
    return requests.join(firsts, key, "left")


def running_last(df: DataFrame, order: list, group: list, value: Column,
                 name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the group up to and
    including this row (in ``order``); an as-of lookup without funnelling a
    hot group through one task.

    Same plan as ``running_count``: each range partition carries its own
    last value forward, and a small table of per-partition last values
    supplies what earlier partitions left off with.
    """
    group = list(group)
    keys = [*[F.col(g) for g in group], *[_as_col(o) for o in order]]
    checkpoint_root(df.sparkSession)
    staged = (df.withColumn("_value", value)
              .repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = Window.partitionBy(*group, "_pid").orderBy("_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_local", F.last("_value", ignorenulls=True).over(local))
    blocks = staged.groupBy(*group, "_pid").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_idx"))).alias("_end"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_carry", F.last("_end", ignorenulls=True).over(before))
    blocks = blocks.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
                           F.col("_pid").alias("_bpid"), "_carry")
    cond = F.col("_pid") == F.col("_bpid")
    for i, g in enumerate(group):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    joined = staged.join(blocks, cond).drop("_bpid", *[f"_g{i}" for i in range(len(group))])
    return (joined.withColumn(name, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_value", "_pid", "_idx", "_local", "_carry"))
