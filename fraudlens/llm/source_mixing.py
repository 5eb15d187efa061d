"""Mixing document sources to target weights with a low-discrepancy schedule.

A mix is a row of slots. The golden-ratio sequence gives each slot a point between 0 and
1, and the sources' cumulative targets say whose slot it is, so every stretch of the mix
is close to the targets. The shuffled documents of a source, laid end to end, are cut into
blocks of equal length; the source's slots take them in turn and begin again after the
last one. A source whose target fills few slots is cut into finer blocks instead, which lie
at even distances over the whole mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import store
from fraudlens.session import read_table

#: Slots of a mix; a source's share is met to within a few of them.
SLOTS = 1 << 16
#: A source that would get fewer slots than this has up to so many finer blocks of its own.
LEAST_SLOTS = 1 << 10
MAX_REPEATS = 3
GOLDEN = 0.6180339887498949
#: Documents of one running sum, about.
SEGMENT_DOCS = 10_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by weight, none above ``max_repeats`` times its size.

    What a full source can't take is shared again among the others by their weights.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _in_line(docs: DataFrame, seed: int) -> DataFrame:
    """Adds ``begin``, the words before a document in its source's shuffled line.

    Running sums are taken over segments of a source, split by the shuffle hash, and
    joined by a table of segment totals, so that one source may hold most documents.
    """
    segments = max(1, docs.count() // SEGMENT_DOCS)
    docs = docs.withColumn("place", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "segment", F.floor((F.col("place") / 2.0**64 + 0.5) * segments)
    )
    before = Window.partitionBy("source_no").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    totals = docs.groupBy("source_no", "segment").agg(F.sum("size").alias("words"))
    totals = totals.select("source_no", "segment", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source_no", "segment").orderBy("place", "doc_id")
    inside = inside.rowsBetween(Window.unboundedPreceding, 0)
    docs = docs.withColumn("upto", F.sum("size").over(inside)).join(totals, ["source_no", "segment"])
    return docs.withColumn("begin", F.col("base") + F.col("upto") - F.col("size"))


def schedule(spark: SparkSession, targets: list[float], slots: int = SLOTS) -> DataFrame:
    """Slots of a mix: ``slot``, ``source_no`` and ``turn``, the slot's rank in its source."""
    total, reached, bounds = sum(targets) or 1.0, 0.0, []
    for target in targets:
        reached += target
        bounds.append(reached / total)
    point = F.expr(f"pmod((id + 1) * {GOLDEN}D, 1D)")
    source = F.least(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda upto: upto <= point)), F.lit(len(bounds) - 1))
    turn = F.row_number().over(Window.partitionBy("source_no").orderBy("slot")) - 1
    drawn = spark.range(slots).select(F.col("id").alias("slot"), source.alias("source_no"))
    return drawn.withColumn("turn", turn)


def fine_schedule(spark: SparkSession, turns: dict[int, int], slots: int) -> DataFrame:
    """Evenly spaced turns of small sources, as ``schedule`` gives them for the others.

    ``turns`` is the number of turns by source; each source begins at a point of its own.
    """
    rows = [(source, count, (source + 1) * GOLDEN % 1) for source, count in turns.items()]
    table = spark.createDataFrame(rows, "source_no int, count long, shift double")
    table = table.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)).alias("turn"))
    return table.select(F.expr(f"cast(floor((turn + shift) * {slots}L / count) as bigint)").alias("slot"), "source_no", "turn")


def mix_sources(docs: DataFrame, slots: int = SLOTS, seed: int = 17, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. Sources
    in code point order, null last, get ``weights`` in turn. The mix is as large as all
    documents together; a source gives at most ``MAX_REPEATS`` times its words. Returns
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words the
    source should give), ``taken`` (words taken, repeats counted) and ``first_slot``
    (null if nothing is taken). Null and empty texts have size 0 and are never taken;
    an empty table gives an empty result. The same rows give the same mix.
    """
    spark = docs.sparkSession
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    if not sources:
        return spark.createDataFrame(
            [], "doc_id long, source string, size long, source_size long, target double, taken long, first_slot long"
        )
    sizes = [row["size"] for row in sources]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    slots = max(1, min(slots, round(sum(targets))))  # a slot takes a word or more
    block = max(1.0, sum(targets) / slots)
    fine = {i: max(1, min(LEAST_SLOTS, round(t))) for i, t in enumerate(targets) if 0 < t < LEAST_SLOTS * block}
    large = [0.0 if i in fine else target for i, target in enumerate(targets)]
    main_slots = round(sum(large) / block)
    blocks = [size / (targets[i] / fine[i] if i in fine else block) for i, size in enumerate(sizes)]
    table = spark.createDataFrame(
        [(i, row["source"], row["size"], targets[i], max(1, round(blocks[i]))) for i, row in enumerate(sources)],
        "source_no int, named string, source_size long, target double, blocks long",
    )
    lined = sized.join(F.broadcast(table), sized.source.eqNullSafe(table.named)).drop("named")
    lined = store(_in_line(lined, seed), "line")
    uses = (
        schedule(spark, large, main_slots)
        .unionByName(fine_schedule(spark, fine, main_slots or slots))
        .join(F.broadcast(table.select("source_no", "blocks")), "source_no")
        .groupBy("source_no", F.expr("turn % blocks").alias("block"))
        .agg(F.least(F.count("*"), F.lit(MAX_REPEATS)).alias("uses"), F.min("slot").alias("first_slot"))
    )
    edge = "cast(floor({} * cast(source_size as decimal(38,0)) / blocks) as bigint)"
    block_of = "cast(floor({} * cast(blocks as decimal(38,0)) / source_size) as bigint)"
    pieces = lined.where("size > 0").select(
        "source_no",
        "begin",
        "size",
        "source_size",
        "blocks",
        F.explode(
            F.expr(
                f"sequence(greatest({block_of.format('begin')} - 1, 0L),"
                f" least({block_of.format('(begin + size)')} + 1, blocks - 1))"
            )
        ).alias("block"),
    )
    pieces = pieces.withColumn(
        "words",
        F.expr(
            f"least(begin + size, {edge.format('(block + 1)')}) - greatest(begin, {edge.format('block')})"
        ),
    ).where("words > 0")
    taken = (
        pieces.join(uses, ["source_no", "block"])
        .groupBy("source_no", "begin", "size")  # a place in line is taken once, also if ids repeat
        .agg(F.sum(F.col("words") * F.col("uses")).alias("taken"), F.min("first_slot").alias("first_slot"))
    )
    return lined.join(taken, ["source_no", "begin", "size"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot"
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents with weights 1, 2, 3 in turn."""
    mixed = mix_sources(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def mixed_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` that the mix takes, with ``taken`` (words), ``copies`` (times to read each) and
    ``first_slot``, which replace columns of these names.

    Rows that share an id, or have none, get the largest figures among them.
    """
    mixed = mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("mixed_id"))
    mixed = mixed.agg(
        F.max("taken").alias("taken"), F.max(F.col("taken") / F.col("size")).alias("copies"), F.min("first_slot").alias("first_slot")
    )
    docs = docs.drop("taken", "copies", "first_slot", "mixed_id")
    return docs.join(mixed, docs.doc_id.eqNullSafe(mixed.mixed_id)).drop("mixed_id")
