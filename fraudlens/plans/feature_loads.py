"""The feature table kept up to date load by load, without computing stored rows again.

Each load has a name, such as the date of its export, and its own folder of feature rows.
Next to them it leaves the last rows of the time order, as many as the longest window looks
back. The next load computes its features over those and its own rows only, so its cost
follows the new rows, not the table.

Loads follow one another: a load's rows come after all rows stored before, and in time order
among themselves. Where an export is also later in time, which is the rule, the table equals
one built from all rows at once. Late rows and rows without a time take their place at the
end of what was known when they came; stored features never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.operators.features import rolling_features, row_features
from fraudlens.schema import DERIVED, FEATURE_TABLE_COLUMNS, LABELLED_SCHEMA, LONGEST_WINDOW, V_COLS
from fraudlens.session import written
from fraudlens.sources.online_store import folder_names, path_exists

_TYPES = {"tx_id": T.LongType(), "Class": T.IntegerType(), "is_night": T.IntegerType()}
LOADED_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.DoubleType())) for c in FEATURE_TABLE_COLUMNS] + [T.StructField("load", T.StringType())]
)
#: A row of the carried history: its place there (-1 is the newest) and the transaction.
HISTORY_SCHEMA = T.StructType([T.StructField("place", T.LongType()), *LABELLED_SCHEMA.fields])


def stored_loads(spark: SparkSession, path: str) -> list[str]:
    """Names of the loads that the table at ``path`` holds in full, in order.

    A load's history is written after its features, so a load that broke off has none.
    """
    found = [name for name in folder_names(spark, f"{path}/history") if path_exists(spark, f"{path}/history/{name}/_SUCCESS")]
    return sorted(name.removeprefix("load=") for name in found)


def append_load(rows: DataFrame, path: str, load: str) -> bool:
    """Add the features of conformed labelled ``rows`` to the table at ``path`` as ``load``.

    Returns false, and changes nothing, if the load is stored already. Names must ascend
    (``2026-03-09`` after ``2026-03-08``); an earlier name than the last one is an error, as
    its rows could no longer take their place. A load may be empty. One writer at a time.
    """
    spark = rows.sparkSession
    stored = stored_loads(spark, path)
    if load in stored:
        return False
    if stored and load < stored[-1]:
        raise ValueError(f"load {load!r} comes before the last stored one, {stored[-1]!r}")
    rows = rows.select(F.lit(None).cast("long").alias("place"), *LABELLED_SCHEMA.fieldNames())
    if stored:
        rows = rows.unionByName(spark.read.schema(HISTORY_SCHEMA).parquet(f"{path}/history/load={stored[-1]}"))
    rows = written(rows, "load")
    features = rolling_features(row_features(rows), first=[F.col("place").asc_nulls_last()]).where("place is null")
    features.select("tx_id", *V_COLS, "Class", *DERIVED).write.mode("overwrite").parquet(f"{path}/features/load={load}")

    latest = [F.col("place").desc_nulls_first(), F.col("Time").desc_nulls_first(), F.col("tx_id").desc()]
    last = rows.orderBy(*latest).limit(LONGEST_WINDOW - 1)
    # Only these rows reach the numbering.
    newest_first = F.row_number().over(Window.orderBy(*latest)).cast("long")
    last = last.withColumn("place", -newest_first).select(*HISTORY_SCHEMA.fieldNames())
    last.write.mode("overwrite").parquet(f"{path}/history/load={load}")
    return True


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """The feature table at ``path`` with the name of each row's ``load``."""
    loads = stored_loads(spark, path)
    if not loads:
        return spark.createDataFrame([], LOADED_SCHEMA)
    return spark.read.schema(LOADED_SCHEMA).parquet(f"{path}/features").where(F.col("load").isin(loads))
