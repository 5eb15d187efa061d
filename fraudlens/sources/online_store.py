"""The online store: one row per stored transaction, keyed by ``tx_uid``.

The store is a Parquet folder with ``tx_uid`` and the 30 raw fields, partitioned by day
of ``Time``. Appends are idempotent: rows whose key is already stored are skipped (an anti
join on the key), and stored rows are never changed. A key always comes with the same
``Time``, unless it was stored without one, so an append reads only the days of its own
rows and the partition without a day. A reset happens only when asked for.

One writer at a time: two concurrent appenders could both miss each other's keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.schema import FIELDS, STORE_SCHEMA

#: The column that partitions the store: days since 1970.
DAY = "time_day"
#: Times from this day on (in 2100) are kept with those that are missing.
LAST_DAY = 47_482
_STORED = T.StructType([*STORE_SCHEMA.fields, T.StructField(DAY, T.IntegerType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``; none if it isn't there."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []


def day_of(time: Column) -> Column:
    """The partition of a transaction; null where ``Time`` is missing or no plausible time."""
    day = F.floor(time / 86_400)
    return F.when(~F.isnan(time) & (day >= 0) & (day < LAST_DAY), day.cast("int"))


def write_rows(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write transactions (``tx_uid`` and the 30 fields) to their days of the store."""
    typed = rows.select(F.col("tx_uid").cast("string"), *[F.col(f).cast("double") for f in FIELDS])
    typed.withColumn(DAY, day_of(F.col("Time"))).write.mode(mode).partitionBy(DAY).parquet(path)


def init_store(spark: SparkSession, path: str, reset: bool = False) -> None:
    """Create the store empty when absent; empty it only when ``reset`` is true."""
    if reset or not path_exists(spark, path):
        write_rows(spark.createDataFrame([], STORE_SCHEMA), path, "overwrite")


def load_snapshot(snapshot: DataFrame, path: str) -> None:
    """Start the store at ``path`` from a snapshot (``tx_uid`` plus the 30 fields).

    A store that is already there stays as it is.
    """
    if not path_exists(snapshot.sparkSession, path):
        write_rows(snapshot, path, "overwrite")


def read_store(spark: SparkSession, path: str, days: list[int | None] | None = None) -> DataFrame:
    """The stored transactions; with ``days``, only those and the ones without a day."""
    stored = spark.read.schema(_STORED).parquet(path)
    if days is not None:
        stored = stored.where(F.col(DAY).isNull() | F.col(DAY).isin([day for day in days if day is not None]))
    return stored.drop(DAY)


def newest_rows(spark: SparkSession, path: str, k: int) -> DataFrame:
    """Stored transactions with a time, the ``k`` latest among them, from as few days as needed.

    Reads the newest day, then twice as many days each time, until they hold ``k`` rows. Times
    outside the plausible days lie in the partition without a day, which is always read.
    """
    names = [name.removeprefix(f"{DAY}=") for name in folder_names(spark, path)]
    days, taken = sorted((int(name) for name in names if name.isdigit()), reverse=True), 1
    dated = spark.read.schema(_STORED).parquet(path)
    while taken < len(days) and dated.where(F.col(DAY).isin(days[:taken])).count() < k:
        taken *= 2
    return read_store(spark, path, days[:taken]).where(F.col("Time").isNotNull() & ~F.isnan("Time"))


def new_rows(rows: DataFrame, path: str) -> DataFrame:
    """Rows (``tx_uid`` + 30 fields) whose key is not yet in the store, one per key."""
    spark = rows.sparkSession
    days = [row["day"] for row in rows.select(day_of(F.col("Time")).alias("day")).distinct().collect()]
    return rows.dropDuplicates(["tx_uid"]).join(read_store(spark, path, days).select("tx_uid"), "tx_uid", "left_anti")


def append_new(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append rows whose key is not stored yet; return the rows inserted.

    The inserted rows are computed once and written, then read back from the files
    just written, so the result matches what the store received.
    """
    staged = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    rows.select("tx_uid", *FIELDS).write.parquet(staged + "/rows")
    rows = spark.read.schema(STORE_SCHEMA).parquet(staged + "/rows")
    new_rows(rows, path).write.parquet(staged + "/new")
    inserted = spark.read.schema(STORE_SCHEMA).parquet(staged + "/new")
    write_rows(inserted, path)
    return inserted
