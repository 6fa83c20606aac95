"""Report positions computed without pulling a whole table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.checkpoints import checkpoint_root

_PART = "_qf_part"
_ROW = "_qf_row"
_OFFSET = "_qf_offset"


def assign_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following ``order``, which must be a total order.

    A window without PARTITION BY would sort every row in one task.  Instead the
    rows are range-partitioned and sorted by ``order`` (Spark samples the keys so
    ranges are balanced), each row takes its index inside its partition, and the
    per-partition row counts, one row per partition and so bounded by the
    partition count, are turned into offsets with a broadcast join.

    The sorted rows are checkpointed to the session's checkpoint directory so
    that the counts and the indices come from the same materialised partitions.
    The result keeps the sorted partitioning, so it is already in ``order``.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_qf_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_qf_n").over(before), F.lit(0)).alias(_OFFSET))
    local_index = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + local_index + F.lit(1)).cast("long"))
        .drop(_PART, _ROW, _OFFSET)
    )


def small_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Positions through one global window, for results whose size is bounded by a
    fixed value set (regions, categories, tiers) or by a limit, never by the data."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
