"""Allow and block lists of URLs, applied through a blocked Bloom filter.

A listed URL is a host and the beginning of a path. Each URL is looked up under every
parent domain and listed path length. The Bloom filter, one 64-bit block a key, turns
away almost all keys that aren't listed; an exact join decides about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import store
from fraudlens.llm.hashing import mix
from fraudlens.session import read_table

#: Verdict and canonical URL (host and path prefix) of the standing rules.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
UNLISTED = "allow"
BITS_SET = 4
#: Keys per 64-bit block, on average.
KEYS_PER_BLOCK = 4
#: Listed URLs in one filter (2 bytes each) sent to the tasks; longer lists are tested part by part.
FILTER_KEYS = 50_000_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = mix(hashes.view(np.uint64))
    bits = np.zeros(len(mixed), np.uint64)
    for i in range(BITS_SET):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return (mixed >> np.uint64(32)) % np.uint64(blocks), bits


def _filter_blocks(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block, bits = _block_and_bits(batch.column(0).to_numpy(), blocks)
        yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(bits.view(np.int64))], ["block", "bits"])


def _possible(batches: Iterator[pa.RecordBatch], sent, part: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Each URL with those of its keys that may be rules of this part."""
    for batch in batches:
        hashes = batch.column(2).flatten().to_numpy()
        block, bits = _block_and_bits(hashes, len(sent.value))
        hits = np.flatnonzero((hashes % parts == part) & ((sent.value[block] & bits) == bits))
        urls = batch.column(0).take(pc.list_parent_indices(batch.column(2)).take(pa.array(hits)))
        yield pa.RecordBatch.from_arrays([urls, batch.column(1).flatten().take(pa.array(hits))], ["url", "rule"])


def _behind_filter(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of ``url`` and ``rule`` for all keys that may be rules, from ``url``, ``keys``, ``hashes``."""
    spark, count = urls.sparkSession, rules.count()
    parts = max(1, -(-count // FILTER_KEYS))
    blocks = max(1, count // parts // KEYS_PER_BLOCK)
    found = []
    for part in range(parts):
        own = rules.where(F.pmod("hash", F.lit(parts)) == part).select("hash")
        own = own.mapInArrow(partial(_filter_blocks, blocks=blocks), "block bigint, bits bigint")
        words = np.zeros(blocks, np.uint64)
        for row in own.groupBy("block").agg(F.bit_or("bits").alias("bits")).toLocalIterator():
            words[row["block"]] = row["bits"] % (1 << 64)
        sent = spark.sparkContext.broadcast(words)
        hits = urls.mapInArrow(partial(_possible, sent=sent, part=part, parts=parts), "url string, rule string")
        if parts > 1:  # one filter at a time
            hits = store(hits, "hits")
            sent.destroy()
        found.append(hits)
    return reduce(DataFrame.unionByName, found)


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = UNLISTED) -> DataFrame:
    """Verdict of the longest rule that fits each URL.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``verdict`` and ``rule``, a host
    followed by the beginning of a path. A rule fits its host and all its subdomains
    where the URL's path begins with the rule's. Other columns are ignored. Returns
    ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``; where none fits, ``rule``
    is null and the verdict ``unlisted``. URLs that are null or have no ``://`` have an
    empty host and path, which no rule fits. A rule listed twice counts once, with the
    verdict that comes first in the alphabet. No rules leave every URL unlisted.
    """
    rules = rules.where("instr(rule, '/') > 1").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    rules = rules.withColumn("hash", F.xxhash64("rule"))
    path_lengths = rules.select((F.length("rule") - F.instr("rule", "/") + 1).alias("n")).distinct()
    lengths = [row["n"] for row in path_lengths.orderBy("n").collect()]
    urls = pages.select("url").where("url is not null").distinct()
    labels = F.split(host_of(F.col("url")), r"\.", -1)
    path = path_of(F.col("url"))
    prefixes = F.array_distinct(
        F.transform(
            F.filter(F.lit(lengths).cast("array<int>"), lambda n: n <= F.length(path)),
            lambda n: F.substring(path, F.lit(1), n),
        )
    )
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    keys = F.flatten(F.transform(domains, lambda domain: F.transform(prefixes, lambda prefix: F.concat(domain, prefix))))
    keyed = urls.select("url", keys.alias("keys")).withColumn("hashes", F.transform("keys", lambda key: F.xxhash64(key)))
    keys = _behind_filter(keyed, rules)
    found = (
        keys.join(rules.select("rule", "verdict"), "rule")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
        .select(F.col("url").alias("found_url"), "best.rule", "best.verdict")
    )
    return (
        pages.select("page_id", "url")
        .join(found, F.col("url") == F.col("found_url"), "left")
        .select(
            "page_id",
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            "rule",
            F.coalesce("verdict", F.lit(unlisted)).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of the standing rules on every page's URL."""
    return judge_urls(read_table(spark, base_dir, "pages"), spark.createDataFrame(RULES, "verdict string, rule string"))
