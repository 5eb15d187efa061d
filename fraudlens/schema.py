"""Declared schemas and column lists shared by every job.

A transaction is 30 doubles: ``Time``, ``V1``..``V28`` and ``Amount``. The labelled
export adds ``tx_id`` (the export key) and ``Class`` (1 fraud, 0 normal). Every model
takes the same 42 inputs in one fixed order; keeping that order here lets a saved
model carry it without being told.
"""

from __future__ import annotations

from pyspark.sql import types as T

V_COLS = [f"V{i}" for i in range(1, 29)]

# The 30 raw fields of a transaction, in their canonical order.
FIELDS = ["Time", *V_COLS, "Amount"]

# The 14 derived features, in the order the feature table appends them.
DERIVED = [
    "hour",
    "is_night",
    "amount_log",
    "delta_t",
    "tx_count_30s",
    "tx_count_1min",
    "tx_count_5min",
    "amt_sum_1min",
    "amt_sum_5min",
    "amt_mean_5",
    "amt_std_5",
    "amt_dev",
    "amt_zscore",
    "v_std_5",
]

# The 42 model inputs, in the order every model receives them.
MODEL_INPUTS = [*V_COLS, *DERIVED]

# The derived columns the anomaly job standardizes (all but hour and is_night).
SCALED_ON_NORMAL = DERIVED[2:]

# Window lengths, in rows, behind the count and sum features. The names say
# seconds and minutes, but every frame counts rows of the one global time order.
COUNT_WINDOWS = {"tx_count_30s": 30, "tx_count_1min": 60, "tx_count_5min": 300}
SUM_WINDOWS = {"amt_sum_1min": 60, "amt_sum_5min": 300}
SHORT_WINDOW = 5
LONGEST_WINDOW = max(max(COUNT_WINDOWS.values()), max(SUM_WINDOWS.values()))

# Serving labels a transaction as fraud above this probability.
SERVING_THRESHOLD = 0.7

TX_SCHEMA = T.StructType([T.StructField(f, T.DoubleType()) for f in FIELDS])

LABELLED_SCHEMA = T.StructType(
    [T.StructField("tx_id", T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in FIELDS]
    + [T.StructField("Class", T.IntegerType())]
)

STORE_SCHEMA = T.StructType(
    [T.StructField("tx_uid", T.StringType())] + [T.StructField(f, T.DoubleType()) for f in FIELDS]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("msg_topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

MESSAGE_IDENTITY = ["msg_topic", "msg_partition", "msg_offset"]

FEATURE_TABLE_COLUMNS = ["tx_id", *V_COLS, "Class", *DERIVED]
