"""Running totals in a global order, per group, without a single-partition window.

Ranking metrics need, for every distinct score of a run, the label counts of all
scores at or above it. A ``Window.partitionBy(run).orderBy(score)`` would put each
run, which may hold a third of all rows, into one task. Instead the table is
range-partitioned on ``(group, order)``; running sums are taken inside each
partition, and each partition's offset per group comes from a small table of
partition totals (at most ``partitions + groups`` rows, hence broadcast). The
partitioned table is written once, so that sums and totals share its partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.session import shuffle_partitions, written


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    suffix: str = "_cum",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows of the same group up
    to and including this row in ``order``.

    Rows must be unique in ``group`` + ``order`` (as a table of distinct scores is).
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    grp = list(group)
    keys = [*(F.col(g).asc_nulls_last() for g in grp), *order]
    tagged = written(df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()), "running_totals")
    local_w = (
        Window.partitionBy("_part", *grp).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged
    for v in values:
        local = local.withColumn(f"_local_{v}", F.sum(v).over(local_w))
    totals = tagged.groupBy("_part", *grp).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    ow = (Window.partitionBy(*grp) if grp else Window.partitionBy()).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "_part", *grp, *[F.coalesce(F.sum(f"_tot_{v}").over(ow), F.lit(0)).alias(f"_off_{v}") for v in values]
    )
    out = null_safe_join(local, F.broadcast(offsets), ["_part", *grp])
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.col(f"_off_{v}") + F.col(f"_local_{v}"))
    drop = ["_part"] + [f"_local_{v}" for v in values] + [f"_off_{v}" for v in values]
    return out.drop(*drop)
