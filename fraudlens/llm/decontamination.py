"""Benchmark passages in training documents.

The windows of consecutive words of all benchmark texts make a hash set that is sent to
every task. Each task hashes the windows of its documents, looks them up, and compares
the words of every hit with the benchmark's own before it counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudlens.llm import hashing
from fraudlens.llm.common import store, whole_row
from fraudlens.session import read_table

#: Windows sent to the tasks at once, about 250 bytes each; more are looked up part by part.
BROADCAST_WINDOWS = 400_000
_FILTER_BITS = 22
_HIT = "struct<start:int,stop:int,item:string>"


def _words_of(data: np.ndarray, start: np.ndarray, first: int, n: int) -> tuple[bytes, ...]:
    """The ``n`` words from word ``first`` on, A-Z in lower case."""
    stop = int(start[first + n]) if first + n < len(start) else len(data)
    kept = data[int(start[first]) : stop]
    text = np.where(hashing.ALPHANUMERIC[kept] != 0, kept, 32).astype(np.uint8).tobytes()
    return tuple(text.lower().split()[:n])


def _benchmark_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Every window of each item as ``item``, ``n``, ``hash``, ``words``."""
    for batch in batches:
        out: dict[str, list] = {"item": [], "n": [], "hash": [], "words": []}
        items = batch.column(0).to_pylist()
        for first, data, offsets in hashing.slices(batch.column(1)):
            words, start, bounds = hashing.words(data, offsets, hashing.ALPHANUMERIC)
            for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), first):
                n = min(size, int(b - a))
                if n:
                    found, _ = hashing.windows(words[a:b], np.array([0, b - a]), n)
                    for i in range(int(b - a) - n + 1):
                        out["item"].append(items[row])
                        out["n"].append(n)
                        out["hash"].append(int(found[i].view(np.int64)))
                        out["words"].append(b" ".join(_words_of(data, start, int(a) + i, n)))
        types = {"item": pa.string(), "n": pa.int32(), "hash": pa.int64(), "words": pa.binary()}
        yield pa.RecordBatch.from_arrays([pa.array(out[k], t) for k, t in types.items()], list(types))


class _Lookup:
    """Windows by hash, behind a bit table that turns most words away at once."""

    def __init__(self, rows: list[tuple[int, int, bytes, list[str]]]):
        self.items: dict[int, list[tuple[bytes, list[str]]]] = defaultdict(list)
        self.by_length: dict[int, np.ndarray] = {}
        for n in {row[0] for row in rows}:
            self.by_length[n] = np.zeros(1 << _FILTER_BITS, bool)
        for n, key, text, items in rows:
            self.items[key].append((text, items))
            self.by_length[n][(key % (1 << 64)) >> (64 - _FILTER_BITS)] = True


def _scan(batches: Iterator[pa.RecordBatch], windows) -> Iterator[pa.RecordBatch]:
    """Number of words and verified spans of benchmark windows in the second column's texts.

    The first two columns go along as they are.
    """
    lookup = _Lookup(windows.value)
    for batch in batches:
        for first, data, offsets in hashing.slices(batch.column(1)):
            words, start, bounds = hashing.words(data, offsets, hashing.ALPHANUMERIC)
            spans: dict[int, list[dict]] = defaultdict(list)
            for n, seen in sorted(lookup.by_length.items()):
                found, whole = hashing.windows(words, bounds, n)
                maybe = np.flatnonzero(seen[found >> np.uint64(64 - _FILTER_BITS)] & whole)
                rows = np.searchsorted(bounds, maybe, side="right") - 1
                last: dict[tuple[int, str | None], dict] = {}
                for i, row, key in zip(maybe.tolist(), rows.tolist(), found[maybe].view(np.int64).tolist()):
                    if key not in lookup.items:
                        continue
                    text = b" ".join(_words_of(data, start, i, n))
                    at = i - int(bounds[row])
                    for item in {x for words_, items in lookup.items[key] if words_ == text for x in items or [None]}:
                        before = last.get((row, item))
                        if before is not None and at <= before["stop"]:
                            before["stop"] = at + n
                        else:
                            last[row, item] = span = {"start": at, "stop": at + n, "item": item}
                            spans[row].append(span)
            hit = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("item", pa.string())])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(i).slice(first, len(bounds) - 1) for i in (0, 1, 2)),
                    pa.array(np.diff(bounds)),
                    pa.array([spans.get(row, []) for row in range(len(bounds) - 1)], pa.list_(hit)),
                ],
                [*batch.schema.names, "n_words", "found"],
            )


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, keep: Column | None = None
) -> DataFrame:
    """Where benchmark texts occur in documents.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Words are runs of ASCII letters, digits and
    characters beyond ASCII, with A-Z in lower case. A window is ``window_words``
    consecutive words of an item, or the whole item if it has fewer. Returns a row per
    document: ``doc_id``, ``n_words`` and ``hits``, an array of word ranges (``start``,
    ``stop``, ``item`` as text, null for items without an id). Null and empty texts have no words and no windows.
    With ``keep``, a named column of ``docs``, that column takes the place of ``doc_id``.
    """
    spark = docs.sparkSession
    windows = store(
        benchmark.select(F.col("item_id").cast("string"), "text")
        .mapInArrow(partial(_benchmark_windows, size=window_words), "item string, n int, hash bigint, words binary")
        .groupBy("n", "hash", "words")
        .agg(F.array_sort(F.collect_set("item")).alias("items")),
        "windows",
    )
    parts = max(1, -(-windows.count() // BROADCAST_WINDOWS))
    found = docs.select(F.col("doc_id") if keep is None else keep, "text", F.expr(f"cast(array() as array<{_HIT}>)").alias("hits"))
    schema = StructType(found.schema.fields).add("n_words", "long").add("found", found.schema["hits"].dataType)
    for part in range(parts):
        rows = windows.where(F.pmod("hash", F.lit(parts)) == part).collect()
        sent = spark.sparkContext.broadcast([(r["n"], r["hash"], bytes(r["words"]), r["items"]) for r in rows])
        scanned = found.select(*schema.names[:3]).mapInArrow(partial(_scan, windows=sent), schema)
        found = scanned.withColumn("hits", F.concat("hits", "found")).drop("found")
        if part + 1 < parts:  # a task holds the windows of one part at a time
            found = store(found, "hits")
    return found.select(schema.names[0], "n_words", "hits")


def covered_words(hits: Column) -> Column:
    """Number of words inside any of the ranges."""
    merged = F.aggregate(
        F.array_sort(hits),
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach")),
        lambda done, hit: F.struct(
            (done["total"] + F.greatest(F.lit(0), hit["stop"] - F.greatest(hit["start"], done["reach"]))).alias("total"),
            F.greatest(done["reach"], hit["stop"]).alias("reach"),
        ),
    )
    return merged["total"]


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: float = 0.05,
    keep: Column | None = None,
) -> DataFrame:
    """Which documents hold benchmark text, and how much.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a benchmark window),
    ``items`` (ids found, sorted as text; items without an id count in ``n_hit`` only), ``hits`` and ``contaminated`` (``n_hit`` is
    above 0 and at least ``min_share`` of the words). ``keep`` is as in ``benchmark_hits``.
    """
    found = benchmark_hits(docs, benchmark, window_words, keep)
    return found.select(
        found.columns[0],
        "n_words",
        covered_words(F.col("hits")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.array_compact(F.transform("hits", lambda hit: hit["item"])))).alias("items"),
        "hits",
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(min_share) * F.col("n_words")))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with a checksum of the items found."""
    found = contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` without the contaminated ones; each row is judged by its own text."""
    found = contamination(docs, read_table(spark, base_dir, "benchmark"), keep=whole_row(docs))
    return found.where("not contaminated").select("row.*")
