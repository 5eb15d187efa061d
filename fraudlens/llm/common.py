"""Shared pieces of the operators: stored intermediate tables and held-out folds."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.session import shared_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return it read back.

    Later steps read the same rows whatever happens to an executor, and the plan
    that made them is not run again.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one, ``row``, to take along under no other name.

    A stage that carries its rows this way needs no join to get them back, so repeated
    ids, missing ids and columns of any name do no harm.
    """
    return F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: ``crc32`` of its id written as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds
