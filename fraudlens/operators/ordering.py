"""Positions in a global order, without sending the table through one task.

Rolling features, the exact holdout split and the ranking metrics all need a row's
position in one order over the whole table (or over a whole group). A plain
``Window.orderBy`` would move every row into a single partition. Instead:

1. Range-partition on the full sort key (Spark samples the key once and fixes the
   partition bounds for the query), then sort inside each partition. Because the
   key includes the tie-breaker, one heavy value (a tenth of the rows sharing one
   ``Time``) is split across partitions by the tie-breaker rather than landing in one.
2. Number the rows of each partition by their order there
   (``monotonically_increasing_id`` keeps the in-partition index in its low bits).
3. Count rows per (partition, group); running totals over that small table give each
   partition's offset. The table has at most ``partitions + groups`` rows, so it is
   broadcast.

The position is the offset plus the in-partition index. Rows and counts both come
from the numbered table written once: planned twice, the range partitioning would draw
two samples of the key and could cut the table at different places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.running import null_safe_join
from fraudlens.session import shuffle_partitions, written

_LOW_BITS = (1 << 33) - 1


def _names(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def positions(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    pos_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``pos_col``: the zero-based position of each row within its group.

    ``order`` are sort expressions (``F.col(..).asc_nulls_last()`` and the like) that
    end with a tie-breaker; rows equal in every order key must be interchangeable.
    ``group`` columns, when given, restart the numbering per group value.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    keys = [*(F.col(g).asc_nulls_last() for g in group), *order]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )
    tagged = written(tagged, "positions")
    grp = list(group)
    counts = tagged.groupBy("_part", *grp).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_start"))
    w = Window.partitionBy(*grp).orderBy("_part") if grp else Window.orderBy("_part")
    offsets = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    joined = null_safe_join(tagged, F.broadcast(offsets), ["_part", *grp])
    return joined.withColumn(pos_col, (F.col("_before") + F.col("_idx") - F.col("_start")).cast("long")).drop(
        "_part", "_idx", "_start", "_before"
    )


def time_order_key(time: str = "Time", tie: str = "tx_id") -> list[Column]:
    """The one global time order: ascending ``Time`` with missing last, ties by key."""
    return [F.col(time).asc_nulls_last(), F.col(tie).asc()]


def overlapping_blocks(df: DataFrame, pos_col: str, block_rows: int, overlap: int) -> DataFrame:
    """Cut a positioned table into blocks of ``block_rows`` consecutive positions.

    The last ``overlap`` rows of each block are copied into the next one (marked by
    ``_copy = 1``), so a trailing frame of up to ``overlap + 1`` rows can be evaluated
    inside a block. Requires ``block_rows > overlap``.
    """
    if block_rows <= overlap:
        raise ValueError("block_rows must exceed the overlap")
    b = F.lit(block_rows)
    tail = F.pmod(F.col(pos_col), b) >= F.lit(block_rows - overlap)
    copies = F.when(tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (
        df.withColumn("_copy", F.explode(copies))
        .withColumn("_block", F.floor(F.col(pos_col) / b).cast("long") + F.col("_copy"))
    )
