"""The 14 derived features of a transaction, in batch and for a single row.

All rolling frames trail, include the current row and run over the whole table in
one global time order (ascending ``Time``, missing last, ties by ``tx_id``). They
count rows, not seconds. A frame is *full* when it holds its ``n`` rows; sums, means
and deviations also need every value in the frame to be present.

Batch features are computed over overlapping blocks of positions (see
``operators.ordering``): every window is ``partitionBy(block).orderBy(pos)``, so
the work spreads over as many tasks as there are blocks, and all frames share one
sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.columns import amount_log, finite_or_null, hour_of_day, is_night
from fraudlens.operators.ordering import overlapping_blocks, positions, time_order_key
from fraudlens.schema import (
    COUNT_WINDOWS,
    DERIVED,
    FIELDS,
    LONGEST_WINDOW,
    SHORT_WINDOW,
    SUM_WINDOWS,
    V_COLS,
)
from fraudlens.session import shuffle_partitions

# Rows per block of the rolling computation, at least and at most. Each block is one window
# partition, so this bounds the rows a task sorts at once; the overlap adds 299 rows per block.
LEAST_BLOCK_ROWS = 4_096
MOST_BLOCK_ROWS = 200_000


def conform(df: DataFrame, keep: tuple[str, ...] = ("tx_id", "Class")) -> DataFrame:
    """The declared schema: ``tx_id``, the 30 fields as finite doubles or NULL, ``Class``."""
    cols = []
    if "tx_id" in keep:
        cols.append(F.col("tx_id").cast("long").alias("tx_id"))
    cols += [finite_or_null(f).alias(f) for f in FIELDS]
    if "Class" in keep:
        cols.append(F.col("Class").cast("int").alias("Class"))
    return df.select(*cols)


def row_features(df: DataFrame) -> DataFrame:
    """Add ``hour``, ``is_night`` and ``amount_log``, which need only the row itself."""
    return (
        df.withColumn("hour", hour_of_day("Time"))
        .withColumn("is_night", is_night("hour"))
        .withColumn("amount_log", amount_log("Amount"))
    )


def time_positions(
    df: DataFrame, pos_col: str = "pos", num_partitions: int | None = None, first: Sequence[Column] = ()
) -> DataFrame:
    """Add each row's zero-based position in the global time order, after any keys ``first``."""
    return positions(df, [*first, *time_order_key()], pos_col=pos_col, num_partitions=num_partitions)


def _frame(n: int) -> Window:
    return Window.partitionBy("_block").orderBy("_pos").rowsBetween(-(n - 1), 0)


def block_size(rows: int, tasks: int) -> int:
    """Rows per block that give each task about two blocks, within the limits above."""
    return min(MOST_BLOCK_ROWS, max(LEAST_BLOCK_ROWS, rows // (2 * tasks)))


def _full_stat(stat, col: str, n: int) -> Column:
    """``stat`` over the last ``n`` rows when all ``n`` values are present, else NULL."""
    w = _frame(n)
    return F.when(F.count(col).over(w) == F.lit(n), stat(col).over(w))


def rolling_features(
    df: DataFrame,
    block_rows: int | None = None,
    num_partitions: int | None = None,
    with_v_deviation: bool = True,
    first: Sequence[Column] = (),
) -> DataFrame:
    """Add the 11 order-dependent features to a conformed table.

    The input needs ``tx_id``, ``Time``, ``Amount`` and, for ``v_std_5``, ``V1``..``V28``.
    Extra columns pass through. Sort keys ``first`` come before the time order.
    """
    positioned = time_positions(df, "_pos", num_partitions, first)
    if block_rows is None:
        block_rows = block_size(positioned.count(), num_partitions or shuffle_partitions(df.sparkSession))
    blocks = overlapping_blocks(positioned, "_pos", block_rows, LONGEST_WINDOW - 1)
    ordered = Window.partitionBy("_block").orderBy("_pos")
    pos = F.col("_pos")

    out = blocks.withColumn(
        "delta_t", F.coalesce(F.col("Time") - F.lag("Time", 1).over(ordered), F.lit(0.0))
    )
    for name, n in COUNT_WINDOWS.items():
        present = F.count("Amount").over(_frame(n)).cast("double")
        out = out.withColumn(name, F.when(pos >= F.lit(n - 1), present).otherwise(F.lit(0.0)))
    for name, n in SUM_WINDOWS.items():
        out = out.withColumn(name, F.coalesce(_full_stat(F.sum, "Amount", n), F.lit(0.0)))
    out = out.withColumn("amt_mean_5", F.coalesce(_full_stat(F.avg, "Amount", SHORT_WINDOW), F.col("Amount")))
    out = out.withColumn("amt_std_5", F.coalesce(_full_stat(F.stddev_samp, "Amount", SHORT_WINDOW), F.lit(0.0)))
    out = out.withColumn("amt_dev", F.col("Amount") - F.col("amt_mean_5"))
    out = out.withColumn("amt_zscore", F.col("amt_dev") / (F.col("amt_std_5") + F.lit(1e-6)))
    if with_v_deviation:
        devs = [_full_stat(F.stddev_samp, v, SHORT_WINDOW) for v in V_COLS]
        total = sum((F.coalesce(d, F.lit(0.0)) for d in devs), F.lit(0.0))
        defined = sum((F.when(d.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for d in devs), F.lit(0))
        out = out.withColumn(
            "v_std_5", F.when(defined > 0, total / defined.cast("double")).otherwise(F.lit(0.0))
        )
    return out.where(F.col("_copy") == 0).drop("_copy", "_block", "_pos")


def build_features(df: DataFrame, block_rows: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """The feature table from a conformed labelled table.

    Columns: ``tx_id``, ``V1``..``V28``, ``Class`` and the 14 derived features. ``Time``
    and ``Amount`` are dropped once the features are derived, as every trainer expects.
    """
    feats = rolling_features(row_features(df), block_rows=block_rows, num_partitions=num_partitions)
    return feats.select("tx_id", *V_COLS, "Class", *DERIVED)


def single_row_features(df: DataFrame) -> DataFrame:
    """The 14 features of each row taken alone, as online scoring builds them.

    A table of one row has no history: ``delta_t`` and every count, sum and deviation
    are 0, and the rolling mean falls back to the row's own amount. Stateless, so it
    runs unchanged on a stream.
    """
    zero = F.lit(0.0)
    out = row_features(df)
    return (
        out.withColumn("delta_t", zero)
        .withColumn("tx_count_30s", zero)
        .withColumn("tx_count_1min", zero)
        .withColumn("tx_count_5min", zero)
        .withColumn("amt_sum_1min", zero)
        .withColumn("amt_sum_5min", zero)
        .withColumn("amt_mean_5", F.col("Amount"))
        .withColumn("amt_std_5", zero)
        .withColumn("amt_dev", F.col("Amount") - F.col("amt_mean_5"))
        .withColumn("amt_zscore", F.col("amt_dev") / (zero + F.lit(1e-6)))
        .withColumn("v_std_5", zero)
    )
