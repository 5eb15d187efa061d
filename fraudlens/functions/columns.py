"""Row-wise column expressions, all built from Spark's own functions.

Everything here is a ``Column`` that Catalyst can fold, push down and compile with
whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.schema import FIELDS

INF = float("inf")


def finite_or_null(c: Column | str) -> Column:
    """The value as a double, with NaN and both infinities turned into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(INF)), F.lit(None).cast("double")).otherwise(d)


def conformed_fields(prefix: str = "") -> list[Column]:
    """The 30 fields as finite doubles or NULL, in canonical order."""
    return [finite_or_null(F.col(prefix + f)).alias(f) for f in FIELDS]


def hour_of_day(time: Column | str = "Time") -> Column:
    """Hour from seconds: floor(Time / 3600) mod 24, never negative, no time zone."""
    t = F.col(time) if isinstance(time, str) else time
    return F.pmod(F.floor(t / F.lit(3600.0)), F.lit(24)).cast("double")


def is_night(hour: Column | str = "hour") -> Column:
    """1 for hours 0 to 5 inclusive, else 0 (also 0 when the hour is unknown)."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.when(h.between(0, 5), F.lit(1)).otherwise(F.lit(0)).cast("int")


def amount_log(amount: Column | str = "Amount") -> Column:
    """ln(1 + Amount) with negative amounts taken as 0; NULL stays NULL."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.log1p(F.when(a < 0, F.lit(0.0)).otherwise(a))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def threshold_label(score: Column, threshold: Column | float, inclusive: Column | bool = False) -> Column:
    """1 when score exceeds the threshold (or reaches it when inclusive), else 0.

    NULL when the score or the threshold is NULL.
    """
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    inc = inclusive if isinstance(inclusive, Column) else F.lit(inclusive)
    hit = F.when(inc, score >= t).otherwise(score > t)
    return F.when(score.isNull() | t.isNull(), F.lit(None).cast("int")).otherwise(hit.cast("int"))


def fixed_scorer(v14: Column | str = "V14", amount_log_col: Column | str = "amount_log") -> Column:
    """The closed-form check scorer: a logistic function of V14 and the log amount.

    It stands in for a trained model wherever the steps around a model (validation,
    features, labelling, storage, metrics) must be checked exactly.
    """
    v = F.col(v14) if isinstance(v14, str) else v14
    a = F.col(amount_log_col) if isinstance(amount_log_col, str) else amount_log_col
    return sigmoid(F.lit(-8.0) - F.lit(1.5) * v + F.lit(1.25) * a)


def uuid_from_md5(text: Column) -> Column:
    """The lower-case md5 hex digest of ``text`` in 8-4-4-4-12 groups."""
    h = F.md5(text)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def message_uid(topic: str = "msg_topic", partition: str = "msg_partition", offset: str = "msg_offset") -> Column:
    """Store key of a delivered message, from its identity topic:partition:offset."""
    ident = F.concat_ws(":", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))
    return uuid_from_md5(ident)


def any_null(cols: list[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out
