"""Near-duplicate documents found by SetSketch registers and confirmed on whole texts.

A document is its set of distinct word shingles. Its sketch holds, for each of several
hash functions, the smallest hash of the set as an exponential variate on a logarithmic
scale, cut to 16 bits. Two sketches agree in a register about as often as their sets
overlap, so equal bands of registers name likely partners. A likelihood fit of both
sketches drops pairs that are clearly too far apart, and the shingle sets of the whole
texts decide about the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm import hashing
from fraudlens.llm.common import store, whole_row
from fraudlens.llm.components import connected_components
from fraudlens.session import read_table

BANDS, ROWS = 16, 4
SKETCH_BASE, SKETCH_RATE, SKETCH_TOP = 1.001, 20.0, 65_535
#: Pairs stay when their best likelihood from the threshold on is within this of the overall best.
LIKELIHOOD_SLACK = 12.5
#: Best-connected members of a bucket that all its members are compared with, in the first pass.
HUBS = 4
#: Members compared with a hub in one group of rows.
CHUNK = 512
#: Texts outside a bucket's main group that are held in memory together.
QUERY_BLOCK = 64


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, hashes, bounds)``: each row's distinct shingles, sorted by hash.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    for first, data, offsets in hashing.slices(column):
        words, _, bounds = hashing.words(data, offsets, hashing.SPACED)
        found, whole = hashing.windows(words, bounds, size)
        counts = np.diff(bounds)
        for n in range(1, size):
            rows = bounds[:-1][counts == n]
            if len(rows):
                short, _ = hashing.windows(words, bounds, n)
                found[rows], whole[rows] = short[rows], True
        ends = np.concatenate([[0], np.cumsum(whole)])[bounds]
        found = found[whole]
        for a, b in zip(ends[:-1], ends[1:]):
            found[a:b].sort()
        new = np.ones(len(found), bool)
        new[1:] = found[1:] != found[:-1]
        new[ends[:-1][ends[:-1] < len(found)]] = True
        yield first, found[new], np.concatenate([[0], np.cumsum(new)])[ends]


def _registers(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """SetSketch registers of each set (one begins at each of ``starts``)."""
    seeds = hashing.mix(np.arange(1, 2 * count + 1, dtype=np.uint64))
    out = np.empty((len(starts), count), np.uint16)
    for i in range(count):
        least = np.minimum.reduceat((hashes ^ seeds[i]) * (seeds[count + i] | np.uint64(1)), starts)
        minimum = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / SKETCH_RATE
        out[:, i] = np.clip(np.floor(1 - np.log(minimum) / np.log(SKETCH_BASE)), 0, SKETCH_TOP)
    return out


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, bounds in shingle_sets(batch.column(1), size):
            counts = np.diff(bounds)
            rows = np.flatnonzero(counts)
            bands = np.zeros((len(counts), BANDS), np.int64)
            keys = np.zeros((2, len(counts)), np.uint64)
            if len(rows):
                starts = bounds[:-1][rows]
                bands[rows] = _registers(hashes, starts, BANDS * ROWS).view(np.int64)
                for k in (0, 1):
                    keys[k, rows] = np.add.reduceat(hashing.mix(hashes ^ np.uint64(k + 1)), starts)
            ends = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(counts)),
                    pa.array(counts.astype(np.int64)),
                    pa.array(keys[0].view(np.int64)),
                    pa.array(keys[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _likely(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose sketches leave a Jaccard similarity of ``threshold`` or more likely.

    With set sizes ``n`` and ``m``, a register of the first set is the larger one with
    probability ``(n - m * j) / (n + m)``, of the second with ``(m - n * j) / (n + m)``,
    and both are equal with probability ``j``.
    """
    grid = np.linspace(0.005, 1, 200)
    for batch in batches:
        n, m = (batch.column(i).to_numpy().astype(float)[:, None] for i in (2, 3))
        one, two = (batch.column(i).flatten().to_numpy().view(np.uint16).reshape(-1, BANDS * ROWS) for i in (4, 5))
        above, below = ((one > two).sum(1)[:, None], (one < two).sum(1)[:, None])
        u, v = n / (n + m), m / (n + m)
        floor = 1e-4
        fit = (
            above * np.log(np.maximum(u - v * grid, floor))
            + below * np.log(np.maximum(v - u * grid, floor))
            + (BANDS * ROWS - above - below) * np.log(grid)
        )
        near = fit[:, grid >= threshold - 0.005].max(1) >= fit.max(1) - LIKELIHOOD_SLACK
        yield batch.select([0, 1]).filter(pa.array(near))


def _confirm(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare each member with the hub whose row comes before it."""
    hub, mine = None, np.zeros(0, np.uint64)
    for batch in batches:
        hubs, members = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        linked: list[tuple[int, int]] = []
        for first, hashes, bounds in shingle_sets(batch.column(2), size):
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), first):
                own = hashes[a:b]
                if members[i] is None:
                    hub, mine = hubs[i], own.copy()
                elif hubs[i] == hub and len(mine) and len(own):
                    at = np.minimum(np.searchsorted(mine, own), len(mine) - 1)
                    common = int((mine[at] == own).sum())
                    if 100 * common >= percent * (len(own) + len(mine) - common):
                        linked.append((hub, members[i]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in linked], pa.int64()) for k in (0, 1)], ["a", "b"]
        )


def confirmed_links(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``hub``, ``member``) whose whole shingle sets are similar enough.

    The text of a hub is sent once for each ``CHUNK`` of its members, not once a pair.
    """
    chunks = pairs.groupBy("hub").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    dealt = pairs.join(chunks, "hub").select(
        "hub", "member", F.pmod(F.xxhash64("member"), F.col("chunks")).alias("chunk")
    )
    hubs = dealt.select("hub", F.lit(None).cast("long").alias("member"), "chunk").distinct()
    wanted = dealt.unionByName(hubs).withColumn("doc_id", F.coalesce("member", "hub"))
    rows = wanted.hint("merge").join(texts, "doc_id")
    return (
        rows.repartition("hub", "chunk")
        .sortWithinPartitions("hub", "chunk", F.col("member").asc_nulls_first())
        .select("hub", "member", "text")
        .mapInArrow(partial(_confirm, size=size, percent=percent), "a bigint, b bigint")
    )


def _shingle_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, bounds in shingle_sets(batch.column(1), size):
            rows = pa.array(np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array(hashes.view(np.int64))], ["id", "shingle"])


def _meet(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the texts of side 1 of each meeting with all those of side 0, which come first.

    The shingles of side 0 are one sorted list with their owners, so a text is looked up once.
    A link to each other group is enough.
    """
    meeting, ids, groups, sets = None, [], [], []
    shingles = owners = lengths = None
    for batch in batches:
        meetings, sides, own_ids, own_groups = (batch.column(i).to_pylist() for i in range(4))
        linked: set[tuple[int, int]] = set()
        for first, hashes, bounds in shingle_sets(batch.column(4), size):
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), first):
                if meetings[i] != meeting:
                    meeting, ids, groups, sets, shingles = meetings[i], [], [], [], None
                if sides[i] == 0:
                    ids.append(own_ids[i])
                    groups.append(own_groups[i])
                    sets.append(hashes[a:b].copy())
                    continue
                if not sets:
                    continue
                if shingles is None:
                    lengths = np.array([len(x) for x in sets])
                    shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
                    order = np.argsort(shingles)
                    shingles, owners = shingles[order], owners[order]
                low, high = (np.searchsorted(shingles, hashes[a:b], side) for side in ("left", "right"))
                counts = high - low
                at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                common = np.bincount(owners[at], minlength=len(sets))
                close = np.flatnonzero(100 * common >= percent * (lengths + (b - a) - common))
                linked |= {(own_ids[i], ids[k]) for k in {groups[k]: k for k in close if groups[k] != own_groups[i]}.values()}
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in linked], pa.int64()) for k in (0, 1)], ["a", "b"])


def remaining_links(texts: DataFrame, entries: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between groups found so far, within buckets.

    Comparing with hubs settles small buckets. In larger ones (``id``, ``n`` shingles,
    ``band``, ``key``, ``members``) two members may be similar without a hub between them.
    A shingle that no other member of such buckets has can't be in any overlap, so a text
    with many of its own is similar to nothing. Of the others, those outside a bucket's main
    group are compared with the whole bucket, block by block.
    """
    large = entries.where(F.col("members") > HUBS + 1).select("id", "n", "band", "key")
    large = large.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = large.groupBy("band", "key").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    large = store(large.join(mixed.where("a <> b").select("band", "key"), ["band", "key"]), "open")
    opened = large.select(F.col("id").alias("doc_id")).distinct().hint("merge")
    own = (
        opened.join(texts, "doc_id")
        .select("doc_id", "text")
        .mapInArrow(partial(_shingle_rows, size=size), "id bigint, shingle bigint")
        .groupBy("shingle")
        .agg(F.count("*").alias("owners"), F.min("id").alias("id"))
        .where("owners = 1")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    large = large.join(own, "id", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0)))
    large = large.where(100 * F.col("common") >= percent * F.col("n"))
    # Similar sets of n and m shingles have at least percent / (100 + percent) * (n + m) in common.
    least = large.groupBy("band", "key").agg(F.min("n").alias("least"))
    large = large.join(least, ["band", "key"])
    large = store(large.where((100 + percent) * F.col("common") >= percent * (F.col("n") + F.col("least"))), "open")
    sizes = large.groupBy("band", "key", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("band", "key").agg(
        F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("all"), F.count("*").alias("groups")
    )
    large = large.join(main.where("groups > 1"), ["band", "key"])
    # Blocks of texts outside the main group meet blocks of all texts of the bucket.
    queries = F.ceil((F.col("all") - F.col("main.size")) / QUERY_BLOCK)
    blocks = F.ceil(F.col("all") / CHUNK)
    outside = large.where("component <> main.component").select(
        "band", "key", "id", "component", F.lit(0).alias("side"),
        F.pmod(F.xxhash64("id"), queries).alias("query"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
    )
    inside = large.select(
        "band", "key", "id", "component", F.lit(1).alias("side"),
        F.explode(F.sequence(F.lit(0).cast("long"), queries - 1)).alias("query"), F.pmod(F.xxhash64("id"), blocks).alias("block"),
    )
    rows = outside.unionByName(inside).withColumn("meeting", F.xxhash64("band", "key", "query", "block"))
    return (
        rows.select("meeting", "side", "id", "component")
        .hint("merge")
        .join(texts, F.col("id") == F.col("doc_id"))
        .select("meeting", "side", "id", "component", "text")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "side")
        .mapInArrow(partial(_meet, size=size, percent=percent), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``min_percent`` or more.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. Words are
    runs of characters other than ASCII white space, with A-Z in lower case; a shingle
    is ``shingle_words`` of them, or the whole text if it has fewer. Returns a row per
    document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over
    links) and ``kept`` (true for that document). Null and empty texts have no shingles
    and stay alone; an empty table gives an empty result.

    Equal shingle sets are merged before any comparison. In a bucket of a band, every
    member is compared with the bucket's hubs, the members that share most buckets; pairs
    that this leaves open are compared after it.
    """
    docs = docs.select("doc_id", "text")
    sketched = store(
        docs.mapInArrow(
            partial(_sketch, size=shingle_words),
            "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>",
        ),
        "sketches",
    )
    classes = (
        sketched.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    )
    entries = classes.select("id", "n", F.posexplode("bands").alias("band", "key"))
    sizes = entries.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    entries = store(entries.join(sizes, ["band", "key"]), "buckets")
    reach = entries.groupBy("id").agg(F.sum("members").alias("reach"))
    entries = entries.join(reach, "id")
    order = Window.partitionBy("band", "key").orderBy(F.desc("reach"), "id")
    hubs = entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= HUBS)
    hubs = hubs.select("band", "key", F.col("id").alias("hub"), F.col("n").alias("hub_n"), F.col("reach").alias("hub_reach"))
    pairs = (
        entries.join(hubs, ["band", "key"])
        .where("hub_reach > reach or (hub_reach = reach and hub < id)")
        .where(100 * F.least("n", "hub_n") >= min_percent * F.greatest("n", "hub_n"))
        .select("hub", F.col("id").alias("member"))
        .distinct()
    )
    own = sketched.select("doc_id", "n_shingles", "bands")
    both = (
        pairs.join(own.toDF("hub", "hub_n", "hub_bands"), "hub")
        .join(own.toDF("member", "n", "bands"), "member")
        .select("hub", "member", "hub_n", "n", "hub_bands", "bands")
        .mapInArrow(partial(_likely, threshold=min_percent / 100), "hub bigint, member bigint")
    )
    # Texts that share a bucket with another. They grow with the documents, so neither side of
    # this join is ever broadcast.
    wanted = entries.select(F.col("id").alias("doc_id")).distinct().hint("merge")
    texts = store(wanted.join(docs, "doc_id"), "texts")
    links = store(confirmed_links(texts, store(both, "pairs"), shingle_words, min_percent), "links")
    groups = connected_components(links)
    rest = store(remaining_links(texts, entries, groups, shingle_words, min_percent), "links")
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(rest))
    named = classes.select("set_a", "set_b", "id").join(groups, "id", "left")
    named = named.select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    return (
        sketched.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(named, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
    )


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles, grouped."""
    return near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, min_percent=85)


def one_per_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` without near copies: the first row of each group stays.

    Rows are judged one by one, whatever their ids: different texts with the same id all stay,
    and rows without text do too.
    """
    rows = store(docs.select(whole_row(docs), F.monotonically_increasing_id().alias("place")), "rows")
    groups = near_duplicates(rows.select(F.col("place").alias("doc_id"), "row.text"))
    copies = groups.where("not kept").select(F.col("doc_id").alias("place"))
    return rows.join(copies, "place", "left_anti").select("row.*")
