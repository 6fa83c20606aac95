"""Ranks and running totals within groups, without one task per group.

A window partitioned by a hot key (one region, the house account) sorts all of
that key's rows in a single task.  These helpers range-partition on
(group, order) instead, so one group may span many balanced partitions; the
result inside each partition is completed with the totals of the group's rows
in earlier partitions.  Equal (group, order) keys always land in the same range
partition, so ties never straddle a boundary.  Only the first group of a
partition can have rows in earlier partitions, so the offsets that are
broadcast back number at most one per partition, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.checkpoints import checkpoint_root
from quotaflow.functions.keys import null_safe_on

_PART = "_qf_part"


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = null_safe_on(left, renamed, cols, [f"_r_{c}" for c in cols])
    joined = left.join(F.broadcast(renamed), cond, "left")
    return joined.drop(*[f"_r_{c}" for c in cols])


def _ranged(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    keys = [F.col(g).asc_nulls_last() for g in group] + list(order)
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*keys).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)


def _add_nullable(a: Column, b: Column) -> Column:
    """a + b where NULL means nothing added yet (so NULL + NULL stays NULL)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def grouped_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """SQL RANK() within ``group`` by ``order``: 1 + rows of the group strictly before."""
    ranged = _ranged(df, group, order)
    local = Window.partitionBy(_PART, *group).orderBy(*order)
    counts = ranged.groupBy(_PART, *group).agg(F.count(F.lit(1)).alias("_qf_n"))
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, *group, F.coalesce(F.sum("_qf_n").over(earlier), F.lit(0)).alias("_qf_off")
    ).filter(F.col("_qf_off") > 0)
    with_local = ranged.withColumn("_qf_local", F.rank().over(local))
    out = _null_safe_join(with_local, offsets, [_PART, *group])
    return out.withColumn(name, (F.coalesce(F.col("_qf_off"), F.lit(0)) + F.col("_qf_local")).cast("long")).drop(
        _PART, "_qf_local", "_qf_off"
    )


def grouped_running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    sums: dict[str, str],
    line: str = "line",
) -> DataFrame:
    """Running sums within ``group`` in ``order``, ties included (a RANGE frame), and a
    ``line`` equal to RANK().  ``sums`` maps each output column to the summed input.

    NULL adds nothing, NaN makes the total NaN from there on, and the total is NULL
    while nothing non-null has been added, exactly as SQL SUM over a window."""
    ranged = _ranged(df, group, order)
    frame = Window.partitionBy(_PART, *group).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_qf_local", F.rank().over(Window.partitionBy(_PART, *group).orderBy(*order)))
    for out_col, in_col in sums.items():
        local = local.withColumn(f"_qf_s_{out_col}", F.sum(in_col).over(frame))
    part_aggs = [F.count(F.lit(1)).alias("_qf_n")] + [F.sum(in_col).alias(f"_qf_p_{o}") for o, in_col in sums.items()]
    parts = ranged.groupBy(_PART, *group).agg(*part_aggs)
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        _PART,
        *group,
        F.coalesce(F.sum("_qf_n").over(earlier), F.lit(0)).alias("_qf_off"),
        *[F.sum(f"_qf_p_{o}").over(earlier).alias(f"_qf_o_{o}") for o in sums],
    ).filter(F.col("_qf_off") > 0)
    out = _null_safe_join(local, offsets, [_PART, *group])
    out = out.withColumn(line, (F.coalesce(F.col("_qf_off"), F.lit(0)) + F.col("_qf_local")).cast("long"))
    for o in sums:
        out = out.withColumn(o, _add_nullable(F.col(f"_qf_o_{o}"), F.col(f"_qf_s_{o}")))
    drop = [_PART, "_qf_local", "_qf_off"] + [f"_qf_s_{o}" for o in sums] + [f"_qf_o_{o}" for o in sums]
    return out.drop(*drop)
