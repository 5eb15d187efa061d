"""The streaming publisher: exported transactions sent to the message topic.

The checkpoint records which files of the export were sent, so a publisher that was stopped
goes on where it was. In a folder of files every transaction then has exactly one message: a
batch that broke off is written again, and readers see only its finished files. A Kafka topic
may hold a message of such a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.functions.messages import decoded_fields
from fraudlens.plans.quality_reports import transactions_as_messages


def start_publisher(
    transactions: DataFrame,
    checkpoint: str,
    folder: str | None = None,
    kafka: dict[str, str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Send each row of the stream ``transactions`` as an unkeyed JSON message.

    The topic is either ``folder``, a folder of Parquet files with ``tx_id`` and ``value``, or
    the one that the Kafka options ``kafka`` name (``kafka.bootstrap.servers`` and ``topic``;
    needs the Kafka connector), where ``tx_id`` is a header. ``available_now`` sends what there
    is and stops; otherwise the publisher waits for more.
    """
    if (folder is None) == (kafka is None):
        raise ValueError("name either a folder or Kafka options")
    messages = transactions_as_messages(transactions)
    if kafka is None:
        writer = messages.writeStream.format("parquet").option("path", folder)
    else:
        header = F.struct(F.lit("tx_id").alias("key"), F.col("tx_id").cast("string").cast("binary").alias("value"))
        sent = messages.select("value", F.array(header).alias("headers"))
        writer = sent.writeStream.format("kafka").options(includeHeaders="true", **kafka)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def published_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The messages sent to ``folder``, decoded: ``tx_id`` and the 30 fields."""
    sent = spark.read.schema("tx_id bigint, value string").parquet(folder)
    return sent.select("tx_id", decoded_fields(F.col("value")).alias("fields")).select("tx_id", "fields.*")
