"""Model preparation: the exact stratified split, scalers and feature vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import any_null
from fraudlens.operators.ordering import positions
from fraudlens.schema import MODEL_INPUTS


def class_quotas(class_sizes: dict[int, int], fraction_fifths: int = 1) -> dict[int, int]:
    """Holdout slots per class for a holdout of ``fraction_fifths``/5 of all units.

    The holdout has ``ceil(f·n)`` units. Each class gets ``floor(f·n_c)``; the slots
    left go one each to the classes with the largest fractional part of ``f·n_c``,
    ties to the smaller class. Integer arithmetic keeps it exact.
    """
    k = fraction_fifths
    n = sum(class_sizes.values())
    holdout = -(-k * n // 5)
    base = {c: k * m // 5 for c, m in class_sizes.items()}
    left = holdout - sum(base.values())
    by_fraction = sorted(class_sizes, key=lambda c: (-(k * class_sizes[c] % 5), class_sizes[c], c))
    for c in by_fraction[:left]:
        base[c] += 1
    return base


def split_rank_key(seed: int, key: str = "tx_id") -> Column:
    """The repeatable rank key of a unit: md5 hex of ``'<seed>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def stratified_split(units: DataFrame, seed: int = 42, key: str = "tx_id", label: str = "Class") -> DataFrame:
    """Add ``is_holdout`` to a table of distinct units: an exact 20% holdout that keeps
    each class's share.

    Units are ranked within their class by ``md5('<seed>:<key>')`` then key, and the
    first ``quota`` of each class are held out. Class sizes (one small row per
    class) are the only values that reach the driver; ranks come from the
    distributed position operator, so the result does not depend on row order or
    partitioning.
    """
    sizes = {r[label]: r["n"] for r in units.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(sizes)
    ranked = positions(
        units.withColumn("_rank_key", split_rank_key(seed, key)),
        [F.col("_rank_key").asc(), F.col(key).asc()],
        group=[label],
        pos_col="_rank",
    )
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    return ranked.withColumn("is_holdout", F.col("_rank") < F.element_at(quota, F.col(label))).drop(
        "_rank_key", "_rank"
    )


def fit_scaler(df: DataFrame, cols: list[str], fit_filter: Column | None = None) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column over its non-null values.

    One aggregation; only ``2 × len(cols)`` numbers reach the driver.
    """
    src = df.where(fit_filter) if fit_filter is not None else df
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = src.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def scaled(col: str, mean: float | None, std: float | None) -> Column:
    """``(x − mean) / std``; 0 for a constant column; NULL when ``x`` is NULL."""
    x = F.col(col).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    out = df
    for c, (m, s) in stats.items():
        out = out.withColumn(c, scaled(c, m, s))
    return out


def complete_rows(df: DataFrame, cols: list[str] = MODEL_INPUTS) -> DataFrame:
    """Rows with every model input present."""
    return df.where(~any_null(cols))


def feature_arrays(cols: list[str] = MODEL_INPUTS) -> tuple[Column, Column]:
    """The inputs as ``array<double>`` in the documented order, and as ``array<float>``."""
    doubles = F.array(*[F.col(c).cast("double") for c in cols])
    floats = F.array(*[F.col(c).cast("float") for c in cols])
    return doubles, floats
