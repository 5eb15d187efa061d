"""The labelled export as CSV with a header, read with its declared types.

The reader never infers types: a header that names other columns, or a value that
does not parse as its declared type, fails the read instead of being guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.features import conform
from fraudlens.schema import LABELLED_SCHEMA


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled transactions from CSV, conformed (NaN and infinities as NULL)."""
    raw = spark.read.csv(
        path,
        header=True,
        schema=LABELLED_SCHEMA,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue="",
    )
    return conform(raw)


def write_labelled_csv(df: DataFrame, path: str) -> None:
    """Write labelled rows as CSV with a header; NULL as an empty field."""
    df.select(*LABELLED_SCHEMA.fieldNames()).write.mode("overwrite").csv(path, header=True, nullValue="")
