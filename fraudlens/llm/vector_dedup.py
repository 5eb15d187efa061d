"""Near-duplicate embeddings by iterative quantisation.

Rotations are learned that turn vectors into balanced binary codes: each bit splits the
data in half, and close vectors differ in few bits. Cut into keys of a few bits, the codes
fill a series of hash tables, and vectors that share a key in any table are compared by
the cosine of their original values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import store
from fraudlens.llm.components import connected_components
from fraudlens.session import read_table

#: Vectors that the rotations are learned from, at most.
TRAIN_VECTORS = 8_000
ITERATIONS = 25
#: Chance that a pair just at the threshold shares no key.
MISS = 1e-4
#: Bits that the agreement of close pairs is measured on.
MEASURED_BITS = 1024
#: Work to put a vector into a table, in comparisons of two vectors.
ENTRY_WORK = 50
#: Buckets beyond this size are compared in blocks of about so many vectors.
BLOCK = 1_000
#: Groups up to this size are compared together, larger ones by themselves.
SMALL = 48


def learn_rotations(sample: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Projections (a column a bit) and the value that splits each bit's data in half.

    Each block of columns starts from a random rotation of the centred unit vectors and
    is turned, step by step, towards the corners of the cube its codes point at.
    """
    rng = np.random.default_rng(3)
    centred = sample - sample.mean(axis=0)
    blocks, size = [], sample.shape[1]
    for _ in range(-(-bits // size)):
        rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(ITERATIONS):
            left, _, right = np.linalg.svd(centred.T @ np.where(centred @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        blocks.append(rotation)
    projections = np.hstack(blocks)[:, :bits]
    return projections, np.median(sample @ projections, axis=0)


def threshold_pairs(sample: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of unit vectors with a cosine of ``min_cosine``, one for each vector of the sample.

    The second vector lies from the first one in a random direction, then in the direction
    of another vector of the sample.
    """
    rng = np.random.default_rng(5)
    for step in (rng.normal(size=sample.shape), sample[rng.permutation(len(sample))]):
        step = step - np.einsum("ij,ij->i", step, sample)[:, None] * sample
        length = np.linalg.norm(step, axis=1)
        good = length > 1e-6
        step = step[good] / length[good, None]
        yield sample[good], min_cosine * sample[good] + math.sqrt(max(0.0, 1 - min_cosine**2)) * step


def table_shape(count: int, sample: np.ndarray, min_cosine: float) -> tuple[int, int]:
    """Bits a key and number of tables that find pairs at the threshold with the least work.

    How often the bits of such pairs agree is measured: the more the data lie to one side
    of the origin, the more often planes through their middle part close vectors.
    """
    projections, middle = learn_rotations(sample, MEASURED_BITS)
    kinds = [
        ((a @ projections > middle) == (b @ projections > middle)).mean(axis=1)
        for a, b in threshold_pairs(sample, min_cosine)
        if len(a)
    ]
    if not kinds:  # a line has no other directions
        kinds = [np.full(1, 1 - math.acos(min_cosine) / math.pi)]
    best = None
    for bits in range(1, min(max(math.ceil(math.log2(max(count, 2))) - 2, 8), 30) + 1):
        tables = max(_tables(agree**bits) for agree in kinds)
        work = tables * (ENTRY_WORK + tables / 4 + count / 2**bits)
        if best is None or work < best[0]:
            best = work, bits, tables
    return best[1:]


def _tables(same: np.ndarray) -> int:
    """Tables until a share of ``MISS`` of the pairs is left, by each pair's chance to share a key."""
    missed = lambda tables: np.exp(tables * np.log1p(-np.minimum(same, 1 - 1e-12))).mean()
    low, high = 0, 1
    while missed(high) > MISS:
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if missed(middle) > MISS else (low, middle)
    return high


def _unit(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector, and those vectors at length 1."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan)
    matrix = values.to_numpy(zero_copy_only=False).reshape(-1, size)
    top = np.abs(matrix).max(axis=1, initial=0, keepdims=True)
    good = (np.isfinite(top) & (top > 0))[:, 0]
    matrix = matrix[good] / top[good]
    return rows[good], matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _keys(batches: Iterator[pa.RecordBatch], rotations, bits: int) -> Iterator[pa.RecordBatch]:
    """``id``, ``copies``, unit vector as bytes and the key of each table."""
    projections, middle = rotations.value
    for batch in batches:
        rows, unit = _unit(batch.column(2), len(projections))
        codes = (unit @ projections > middle).reshape(len(unit), -1, bits)
        keys = (codes @ (1 << np.arange(bits))).astype(np.int32)
        ends = pa.array(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32))
        at = pa.array(rows)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(at),
                batch.column(1).take(at),
                pa.array([row.tobytes() for row in unit], pa.binary()),
                pa.ListArray.from_arrays(ends, pa.array(keys.ravel())),
            ],
            ["id", "copies", "unit", "keys"],
        )


def _pairs(group: np.ndarray, part: np.ndarray, unit: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of one group that are close enough; of rows in two parts, those across them."""
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    sizes = np.diff(edges)
    size = np.repeat(sizes, sizes)
    for step in range(1, min(SMALL, int(sizes.max(initial=1)))):
        a = np.flatnonzero((group[:-step] == group[step:]) & (size[:-step] <= SMALL))
        close = np.einsum("ij,ij->i", unit[a], unit[a + step]) >= least
        yield a[close], a[close] + step
    for begin, end in zip(edges[:-1][sizes > SMALL], edges[1:][sizes > SMALL]):
        own = part[begin:end]
        across = len(np.unique(own)) > 1
        for i in range(begin, end, 256):
            close = unit[i : i + 256][: end - i] @ unit[begin:end].T >= least
            a, b = np.nonzero(close)
            a += i - begin
            keep = (a < b) & ((own[a] != own[b]) | (not across))
            yield a[keep] + begin, b[keep] + begin


def _linked(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links found in each bucket: how many a vector has, and a tree over those it reaches.

    A pair counts in the first table where it shares a key, so once in all.
    """

    def compare(table: pa.Table) -> pa.RecordBatch:
        number, ids, copies, group, part = (table.column(k).to_numpy() for k in ("table", "id", "copies", "group", "part"))
        unit = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(len(ids), -1)
        keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        _, group = np.unique(group, return_inverse=True)
        order = np.argsort(group, kind="stable")
        number, ids, copies, group, part, unit, keys = (x[order] for x in (number, ids, copies, group, part, unit, keys))
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in _pairs(group, part, unit, least):
            seen = np.zeros(len(a), bool)
            for earlier in range(int(number[a].max(initial=0))):
                seen |= (keys[a, earlier] == keys[b, earlier]) & (earlier < number[a])
            a, b = a[~seen], b[~seen]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            while len(a):
                low = np.minimum(root[a], root[b])
                if (root[a] == low).all() and (root[b] == low).all():
                    break
                np.minimum.at(root, root[a], low)
                np.minimum.at(root, root[b], low)
                while (root != root[root]).any():
                    root = root[root]
        rows = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[rows]), pa.array(links[rows]), pa.array(ids[root[rows]])], ["id", "links", "reaches"]
        )

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        groups = table.column("group").to_numpy()
        last = int(np.flatnonzero(groups != groups[-1]).max(initial=-1)) + 1 if len(groups) else 0
        if last:
            yield compare(table.slice(0, last))
        rest = table.slice(last)
    if rest is not None and len(rest):
        yield compare(rest)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of ``min_cosine`` or more and group them.

    ``vectors`` has ``vec_id`` (unique) and ``embedding`` (array of float or double);
    other columns are ignored. Returns ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links) and ``kept`` (true for
    that vector). Vectors that are null, zero, hold null or non-finite values or have
    another length than most link with nothing. An empty table gives an empty result.
    Equal vectors are compared once. Pairs found are exact; at the threshold itself one
    in ``1 / MISS`` may be missed, closer pairs far more rarely.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding")
    sample = vectors.where("embedding is not null").orderBy(F.xxhash64("vec_id")).limit(TRAIN_VECTORS)
    column = pa.array([row["embedding"] for row in sample.select("embedding").collect()], pa.list_(pa.float64()))
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    lengths = lengths[lengths > 0]
    size = int(np.bincount(lengths).argmax()) if len(lengths) else 0
    unit = _unit(column, size)[1] if size else np.zeros((0, 0))
    if not len(unit):
        return vectors.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    classes = vectors.where("embedding is not null").groupBy("embedding")
    classes = store(classes.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    bits, tables = table_shape(classes.count(), unit, min_cosine)
    sent = spark.sparkContext.broadcast(learn_rotations(unit, bits * tables))
    coded = store(
        classes.select("id", "copies", "embedding").mapInArrow(
            partial(_keys, rotations=sent, bits=bits), "id bigint, copies bigint, unit binary, keys array<int>"
        ),
        "codes",
    )
    entries = coded.select("id", "copies", "unit", "keys", F.posexplode("keys").alias("table", "key"))
    sizes = entries.groupBy("table", "key").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK)
    entries = entries.join(sizes, ["table", "key"]).withColumn("part", F.pmod(F.xxhash64("id"), blocks))
    # Each block meets every other one of its bucket, and itself.
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    entries = entries.withColumn(
        "group", F.xxhash64("table", "key", F.least("part", "other"), F.greatest("part", "other"))
    )
    found = store(
        entries.select("table", "id", "copies", "group", "part", "unit", "keys")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(partial(_linked, least=min_cosine), "id bigint, links bigint, reaches bigint"),
        "found",
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("reaches").alias("b")))
    named = coded.select("id").join(counts, "id", "left").join(groups, "id", "left")
    named = classes.join(named, "id").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    return vectors.join(named, "embedding", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, grouped."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))
