"""Distributed numbering: consecutive keys, running offsets and row positions.

A global ``row_number()`` over an unpartitioned window moves every row into one
task. These helpers instead deal the rows into balanced ranges of the ordering,
count each range (one small row per range), turn the counts into offsets and
number the rows of each range independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railspark.session import materialize, shared_dir

# Upper bound for a broadcast side given only a row count check.
BROADCAST_MAX_ROWS = 2_000_000
#: Rows that a task sorts or groups at a time, give or take, however large the table.
TASK_ROWS = 500_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """As many partitions as ``rows`` need, at least those of the session."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows.

    Beyond the bound the frame is returned unchanged and Spark plans a
    shuffled join instead.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def running_offsets(
    df: DataFrame,
    order_col: str | list[str],
    start: int,
    size: Column | None = None,
    out_col: str = "first_id",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = start + 1 + sum of ``size`` over all rows before this one.

    ``order_col`` (one column or several) must be unique. With ``size`` left out
    every row takes one id, so the result is start + 1, start + 2, ... in order.
    """
    return running_offsets_many(df, order_col, [(out_col, start, size)], buckets)


def running_offsets_many(
    df: DataFrame,
    order_col: str | list[str],
    specs: list[tuple[str, int, Column | None]],
    buckets: int | None = None,
) -> DataFrame:
    """Several running offsets over one ordering, in one pass.

    Each spec ``(out_col, start, size)`` adds ``out_col`` = start + 1 + the sum
    of ``size`` (1 when None) over the rows before this one. Rows are dealt into
    balanced ranges of the ordering and written once with their range's number,
    so that a task run again cannot move a row to another range. Each range is
    summed (one small row per range), the sums become range offsets, and rows
    are numbered within their range.
    """
    spark = df.sparkSession
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = df
    for i, (_, _, size) in enumerate(specs):
        sized = sized.withColumn(f"_s{i}", (size if size is not None else F.lit(1)).cast("bigint"))
    ranged = sized.repartitionByRange(max(1, n), *order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, "ranges")
    totals = ranged.groupBy("_range").agg(*[F.sum(f"_s{i}").alias(f"_t{i}") for i in range(len(specs))])
    upto = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    offsets = totals.select(
        "_range", *[(F.sum(f"_t{i}").over(upto) - F.col(f"_t{i}")).alias(f"_o{i}") for i in range(len(specs))]
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    if n > int(spark.conf.get("spark.sql.shuffle.partitions")):  # else several ranges would be sorted in one task
        ranged = ranged.repartition(n, "_range")
    out = ranged.join(F.broadcast(offsets), "_range")  # one row per range
    for i, (col, start, _) in enumerate(specs):
        before = F.sum(f"_s{i}").over(within) - F.col(f"_s{i}")
        out = out.withColumn(col, F.lit(start) + F.col(f"_o{i}") + before + F.lit(1))
    drop = ["_range"] + [f"_s{i}" for i in range(len(specs))] + [f"_o{i}" for i in range(len(specs))]
    return out.drop(*drop)


def with_positions(sorted_df: DataFrame, out_col: str = "row_pos") -> DataFrame:
    """Number the rows of an ordered frame 1, 2, ... in that order.

    The sorted rows are checkpointed to the shared folder first, so the
    partition a row sits in, and its place there, cannot change if a task is
    run again. Each partition is then counted and offset by the rows before it.
    """
    shared_dir(sorted_df.sparkSession)
    cp = sorted_df.checkpoint(eager=True)
    pid = F.spark_partition_id()
    tagged = cp.withColumn("_p", pid).withColumn(
        "_m", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    )
    counts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_p",
        (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_off"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_p")
        .withColumn(out_col, F.col("_off") + F.col("_m") + F.lit(1))
        .drop("_p", "_m", "_off")
    )


def max_key(df: DataFrame, col: str) -> int:
    """Largest value of ``col``, 0 for an empty table (one number to the driver)."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0
