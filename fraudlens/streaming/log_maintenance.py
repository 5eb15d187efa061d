"""Maintenance of the streaming score log.

Every micro-batch adds a file to each day it touches. Merging them keeps the log quick to
read; rows and partitions stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.running import null_safe_join
from fraudlens.session import written
from fraudlens.streaming.scoring_stream import StreamOutputs, read_score_log

#: Rows of a day that are kept in one file.
FILE_ROWS = 1_000_000


def log_days(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    """Rows, fraud alerts and data files of each day in the score log."""
    return (
        read_score_log(spark, out)
        .groupBy("msg_day")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("fraud_label") == 1).alias("alerts"),
            F.count_distinct("_metadata.file_path").cast("int").alias("files"),
        )
    )


def compact_score_log(spark: SparkSession, out: StreamOutputs, file_rows: int = FILE_ROWS) -> DataFrame:
    """Merge the files of each day into one for every ``file_rows`` rows; return the day's
    ``rows``, ``alerts`` and numbers of files, ``files_before`` and ``files``.

    Days that need no merging are neither read nor written. The merged rows are first written
    elsewhere in the shared folder, then replace their days in the log, so they outlive a
    job that ends while it swaps files. Run it between micro-batches, not during one: the log
    has one writer at a time. The stream continues on the compacted log as before.
    """
    before = written(log_days(spark, out), "log_days")
    wanted = F.ceil(F.col("rows") / file_rows).cast("int")
    scattered = before.where(F.col("files") > wanted).select("msg_day", wanted.alias("_files"))
    if not scattered.isEmpty():
        log = read_score_log(spark, out)
        merged = null_safe_join(log, F.broadcast(scattered), ["msg_day"])
        merged = merged.withColumn("_file", F.pmod(F.xxhash64("tx_uid"), F.col("_files")))
        merged = written(merged, "merged_log")
        (
            merged.repartition("msg_day", "_file")
            .select(*log.columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("msg_day")
            .parquet(out.scores)
        )
    after = log_days(spark, out).select("msg_day", "files")
    counted = before.withColumnRenamed("files", "files_before")
    return null_safe_join(counted, after, ["msg_day"]).select("msg_day", "rows", "alerts", "files_before", "files")
