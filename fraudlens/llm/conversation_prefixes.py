"""The tree of common beginnings of conversations.

Conversations that share their first turns share the work of reading them. A node of the
tree is a distinct sequence of first turns; the root has none.

Identical conversations are collapsed into one weighted sequence first, so a conversation
that occurs a million times is followed once. Only the turns of one conversation for each
sequence are then grouped into nodes. A sequence that is a proper beginning of another one
is no leaf; an anti join finds the others.

A sequence of turns is known by two 64-bit checksums of its turns and their places, added up
along the conversation. Texts are read once, to compute them. Conversations are numbered and
added up in parts, so that one may hold a large share of all turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import store
from fraudlens.session import shuffle_partitions

NODE = ["depth", "key1", "key2"]
#: Ids written into one piece of an end list: 2 to this power at most.
_PIECE_BITS = 10


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Adds ``place``, 1 for the first turn of each conversation, and ``part``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``, those
    without a number first; equal numbers are put in an order that depends on role and text
    alone. Missing roles and texts become empty, and turns without a ``conv_id`` are left out.
    A part holds neighbouring turns of few or many conversations.
    """
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    tie = F.xxhash64("role", "text")
    order = ["conv_id", F.asc_nulls_first("turn"), tie]
    dealt = turns.repartitionByRange(shuffle_partitions(turns.sparkSession), *order)
    dealt = store(dealt.withColumn("part", F.spark_partition_id()), "turns")
    counted = running(dealt.withColumn("one", F.lit(1)), {"place": ("one", F.sum, Column.__add__)}, order[1:])
    return counted.drop("one")


def running(
    rows: DataFrame, sums: dict[str, tuple[str, Callable, Callable]], order: list[Column], backwards: bool = False
) -> DataFrame:
    """Add up columns along each conversation, whose parts are summed side by side.

    ``sums`` names the results: the column, the aggregate and the way to join two results.
    ``order`` runs as the parts do, or against them if ``backwards``. Only conversations that
    reach into several parts need the sums of other parts; there are fewer than parts.
    """
    edges = rows.groupBy("part").agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high"))
    split = edges.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("conv_id"), "part")
    split = split.groupBy("conv_id").count().where("count > 1").select("conv_id")
    totals = rows.join(F.broadcast(split), "conv_id", "left_semi").groupBy("conv_id", "part")
    totals = totals.agg(*[add(column).alias(name) for name, (column, add, _) in sums.items()])
    part = F.desc("part") if backwards else F.asc("part")
    others = Window.partitionBy("conv_id").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "part", *[add(name).over(others).alias(f"{name}_before") for name, (_, add, _) in sums.items()])
    inside = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *[add(column).over(inside).alias(name) for name, (column, add, _) in sums.items()])
    rows = rows.join(F.broadcast(before), ["conv_id", "part"], "left")
    for name, (_, _, join) in sums.items():
        rows = rows.withColumn(name, F.coalesce(join(F.col(name), F.col(f"{name}_before")), F.col(name)))
    return rows.drop(*[f"{name}_before" for name in sums])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from pieces that arrive in order; columns node and ids."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [dict(zip(NODE, node)) | {"ends_sha256": digest.hexdigest()}],
            pa.schema([*((name, pa.int64()) for name in NODE), ("ends_sha256", pa.string())]),
        )

    for batch in batches:
        for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                yield done()
            node, digest = key, hashlib.sha256(ids.encode())
    if node is not None:
        yield done()


def end_lists(ends: DataFrame) -> DataFrame:
    """Checksum of the conversations that end at each node, their ids ascending.

    The ids are joined in pieces, so that a task that reads a long list takes few rows and
    holds one piece at a time.
    """
    piece = F.shiftright("conv_id", _PIECE_BITS).alias("piece")
    pieces = ends.groupBy(*NODE, piece).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select(*NODE, "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
    return ordered.mapInArrow(_digests, "depth long, key1 long, key2 long, ends_sha256 string")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` is as in ``numbered_turns``; ``conversations`` may name further ``conv_id``, whose
    conversations have no turns. Two turns are equal if role and text are. Returns

    * ``conv_id``: the smallest id that begins this way; with ``depth`` it names the node,
    * ``depth``: number of turns, and ``parent_conv_id`` of the node a turn shorter (root: null),
    * ``n_convs``: conversations that begin this way, and ``n_children``: ways to go on,
    * ``n_leaves``: sequences below or here that no conversation continues,
    * ``saved_bytes``: UTF-8 bytes of text that need no second reading in this subtree, if
      each node's last text is read once,
    * ``ends_sha256``: checksum of the ids of conversations that end here, comma-joined.

    Without any conversation the result is empty.
    """
    xor = Column.bitwiseXOR
    rows = numbered_turns(turns).select(
        "conv_id",
        "part",
        F.col("place").alias("depth"),
        F.xxhash64("place", "role", "text").alias("turn1"),
        F.xxhash64(F.lit("turn"), "text", "role", "place").alias("turn2"),
        F.octet_length("text").cast("long").alias("bytes"),
    )
    rows = store(
        running(rows, {"key1": ("turn1", F.bit_xor, xor), "key2": ("turn2", F.bit_xor, xor)}, [F.col("depth")]), "places"
    )
    zero = F.lit(0).cast("long")
    known = rows.select("conv_id").distinct()
    if conversations is not None:
        known = known.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    start = known.select("conv_id", *[zero.alias(name) for name in NODE])
    ends = start.unionByName(rows.select("conv_id", *NODE)).groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end"))
    ends = store(ends.select("conv_id", "end.*"), "ends")
    sequences = store(ends.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id")), "sequences")

    chosen = sequences.select("conv_id", F.col("depth").alias("length"), "weight")
    paths = rows.select(
        "conv_id", "part", *NODE, F.col("key1").bitwiseXOR(F.col("turn1")).alias("up1"),
        F.col("key2").bitwiseXOR(F.col("turn2")).alias("up2"), "bytes",
    ).join(chosen, "conv_id")
    # The root of each sequence lies before its first turn, in the same part.
    first = F.when(F.col("depth") == 1, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    paths = paths.withColumn("is_root", F.explode(first))
    blank = {name: F.when(~F.col("is_root"), F.col(name)).otherwise(zero) for name in [*NODE, "bytes"]}
    blank |= {name: F.when(~F.col("is_root"), F.col(name)) for name in ("up1", "up2")}
    paths = paths.withColumns(blank).drop("is_root")
    turnless = chosen.where("length = 0").select(
        "conv_id", F.lit(-1).alias("part"), *[zero.alias(name) for name in NODE],
        F.lit(None).cast("long").alias("up1"), F.lit(None).cast("long").alias("up2"), zero.alias("bytes"), "length", "weight",
    )
    paths = store(paths.unionByName(turnless), "paths")

    # Each node counts what it saves at its smallest conversation; going back along the
    # conversations, every node then meets each node below it once.
    inner = paths.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", "depth", F.lit(1).cast("long").alias("leaf"))
    saved = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), ((F.sum("weight") - 1) * F.first("bytes")).alias("saved")
    )
    owned = paths.join(saved.select("conv_id", "depth", "saved"), ["conv_id", "depth"], "left")
    owned = store(owned.join(leaves, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"]), "owned")
    add = Column.__add__
    below = running(
        owned, {"saved_bytes": ("saved", F.sum, add), "n_leaves": ("leaf", F.sum, add)}, [F.desc("depth")], backwards=True
    )
    nodes = store(
        below.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.first("up1").alias("up1"), F.first("up2").alias("up2"),
            F.sum("weight").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"),
        ),
        "nodes",
    )
    up = [(F.col("depth") - 1).alias("depth"), F.col("up1").alias("key1"), F.col("up2").alias("key2")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    full = nodes.join(children, NODE, "left").join(end_lists(ends), NODE, "left")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("up1"), F.col("key2").alias("up2"), F.col("conv_id").alias("parent_conv_id"))
    full = full.join(parents, ["depth", "up1", "up2"], "left")
    return full.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
        "saved_bytes", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
