"""Packing tokenized documents into training sequences, related documents side by side.

Each document becomes a vector of hashed token counts, projected to a few dimensions by a
fixed random matrix. Its place on a Hilbert curve through that space is its sort key:
documents near each other on the curve have similar words. In the order of these keys all
documents are laid end to end and the line is cut into sequences, so that a sequence holds
neighbours and nothing is padded before the end of the line. What is left there is cut into
sequences whose lengths are powers of two, which need no padding either.

Only ids, keys and lengths are sorted. The tokens are stored once and joined to their places
by a row number.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import hashing
from fraudlens.llm.common import store
from fraudlens.operators.running import running_totals
from fraudlens.session import read_table

#: Hashed token counts of a document, and the dimensions and bits of its place in space.
BUCKETS = 512
DIMENSIONS = 3
BITS = 20
#: Documents whose counts are held at once, and words whose tokens a worker remembers.
_AT_ONCE = 1024
_REMEMBERED = 1 << 20
_TAIL = ".,;:!?"


@lru_cache(maxsize=1)
def _tokenizer(file: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(file), {}


def _as_bytes(encodings: list) -> list[bytes]:
    return [np.array(e.ids, "<u4").tobytes() for e in encodings]


def _word_tokens(words: list[str], file: bytes) -> list[bytes]:
    """Ids of words without white space. Words a worker has met before are looked up.

    Case and closing punctuation never change the ids of what stands before them, so a word
    and its variants are tokenized once.
    """
    tokenizer, known = _tokenizer(file)
    if len(known) > _REMEMBERED:
        known.clear()
    parts = []
    for word in words:
        stem = word.rstrip(_TAIL)
        if stem.isascii() and stem[-1:].isalpha() and "<|" not in stem:
            parts.append((stem.lower(), word[len(stem) :]))
        else:
            parts.append((word, ""))
    new = list({part for pair in parts for part in pair if part not in known})
    known.update(zip(new, _as_bytes(tokenizer.encode_batch_fast(new, add_special_tokens=False))))
    return [known[stem] + known[tail] if tail else known[stem] for stem, tail in parts]


def tokenize(texts: pa.Array, file: bytes, end_id: int, by_word: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, ``end_id`` after each, and the texts' limits."""
    texts = texts.fill_null("")
    if by_word:
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        limits = words.offsets.to_numpy() - words.offsets[0].as_py()
        tokens = _word_tokens(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), file)
        which = coded.indices.to_numpy()
    else:
        tokens = _as_bytes(_tokenizer(file)[0].encode_batch_fast(texts.to_pylist(), add_special_tokens=False))
        which, limits = np.arange(len(texts)), np.arange(len(texts) + 1)
    # The end id is one more word, put after the last word of each text.
    tokens.append(np.array([end_id], "<u4").tobytes())
    which = np.insert(which, limits[1:], len(tokens) - 1)
    limits = limits + np.arange(len(limits))
    size = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
    ids, begin = np.frombuffer(b"".join(tokens), "<u4"), np.cumsum(size) - size
    ends = np.r_[0, np.cumsum(size[which])]
    source = np.arange(ends[-1]) + np.repeat(begin[which] - ends[:-1], size[which])
    return ids[source], ends[limits]


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Where grid points (a row per dimension, ``bits`` bits each) lie on a Hilbert curve.

    From the highest bit down, the cube that holds the point is turned so that the curve
    enters and leaves it at the right corners; the Gray code of the cubes is the order.
    """
    x = places.astype(np.uint64)
    zero = np.uint64(0)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for axis in range(len(x)):
            upper = (x[axis] >> np.uint64(bit)) & np.uint64(1) == 1
            swap = np.where(upper, zero, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint64(bit)) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), zero)
    x ^= turned
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << np.uint64(1)) | ((axis >> np.uint64(bit)) & np.uint64(1))
    return key.astype(np.int64)


def _curve_keys(ids: np.ndarray, limits: np.ndarray) -> np.ndarray:
    docs = len(limits) - 1
    bucket = (hashing.mix(np.arange(int(ids.max()) + 1, dtype=np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)
    cell = np.repeat(np.arange(docs) * BUCKETS, np.diff(limits)) + bucket[ids]
    counts = np.log1p(np.bincount(cell, minlength=docs * BUCKETS).reshape(docs, BUCKETS))
    counts /= np.linalg.norm(counts, axis=1, keepdims=True)
    space = counts @ np.random.default_rng(5).normal(size=(BUCKETS, DIMENSIONS))
    grid = np.clip((space + 4) / 8, 0, 1) * ((1 << BITS) - 1)
    return hilbert_keys(grid.T.astype(np.uint64), BITS)


def _tokenized(batches: Iterator[pa.RecordBatch], file, end_id: int, by_word: bool) -> Iterator[pa.RecordBatch]:
    """``row_no``, ``doc_id``, curve key, number of tokens and tokens of each text."""
    for batch in batches:
        for first, _, offsets in hashing.slices(batch.column(2)):
            for at in range(first, first + len(offsets) - 1, _AT_ONCE):
                part = batch.slice(at, min(_AT_ONCE, first + len(offsets) - 1 - at))
                ids, limits = tokenize(part.column(2).cast(pa.string()), file.value, end_id, by_word)
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), part.num_rows, [None, pa.py_buffer(4 * limits.astype(np.int64)), pa.py_buffer(ids)]
                )
                columns = [part.column(0), part.column(1), pa.array(_curve_keys(ids, limits)), pa.array(np.diff(limits))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, packed.cast(pa.binary())], ["row_no", "doc_id", "curve", "doc_tokens", "ids"]
                )


def _sequences(total: int, size: int) -> list[tuple[int, int, int]]:
    """``(sequence_id, begin, end)`` of the short sequences at the end of a line of tokens."""
    begin, rest, found = total - total % size, total % size, []
    while rest:
        length = 1 << (rest.bit_length() - 1)
        found.append((total // size + len(found), begin, begin + length))
        begin, rest = begin + length, rest - length
    return found


def pack_documents(
    docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 2, by_word: bool = True
) -> DataFrame:
    """Cut all documents into sequences of ``size`` tokens, neighbours on the curve together.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document is its
    tokens and ``end_id``; a null text counts as empty. Returns a row per piece of a document:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every token lies in one piece. All sequences have ``size`` tokens but a few at the end,
    whose lengths are powers of two. Rows are packed one by one, also if ids repeat or are
    missing; an empty table gives an empty result. The same rows in the same files give the
    same sequences.

    ``by_word`` suits tokenizers that drop white space and case and part letters from
    punctuation; it tokenizes each word once. Without it whole texts are tokenized. The
    tokenizer's file is read here and sent to the tasks.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        sent = spark.sparkContext.broadcast(file.read())
    numbered = docs.select(F.monotonically_increasing_id().alias("row_no"), "doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row_no long, doc_id {id_type}, curve long, doc_tokens long, ids binary"
    tokens = store(
        numbered.mapInArrow(partial(_tokenized, file=sent, end_id=end_id, by_word=by_word), schema), "tokens"
    )
    line = running_totals(
        tokens.select("row_no", "curve", "doc_tokens"), [], [F.col("curve"), F.col("row_no")], ["doc_tokens"], "_upto"
    )
    line = line.select("row_no", F.col("doc_tokens_upto").alias("upto"))
    total = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    short = _sequences(total, size)
    full = total - total % size
    last = F.array(*[F.struct(*[F.lit(v).cast("long").alias(k) for k, v in zip(("no", "begin", "end"), s)]) for s in short])
    placed = tokens.join(line, "row_no").withColumn("begin", F.col("upto") - F.col("doc_tokens"))
    whole = F.when(
        F.col("begin") < full,
        F.transform(
            F.expr(f"sequence(begin div {size}, (least(upto, {full}L) - 1) div {size})"),
            lambda no: F.struct(no.alias("no"), (no * size).alias("begin"), ((no + 1) * size).alias("end")),
        ),
    )
    if short:
        ending = F.filter(last, lambda s: (s["begin"] < F.col("upto")) & (s["end"] > F.col("begin")))
        whole = F.concat(F.coalesce(whole, F.slice(last, 1, 0)), ending)
    piece = F.transform(
        whole,
        lambda s: F.struct(
            (F.greatest(s["begin"], F.col("begin")) - F.col("begin")).alias("start"),
            (F.least(s["end"], F.col("upto")) - F.greatest(s["begin"], F.col("begin"))).alias("length"),
            s["no"].alias("sequence_id"),
            (F.greatest(s["begin"], F.col("begin")) - s["begin"]).alias("offset"),
        ),
    )
    # The pieces are cut out before the array is exploded, so no row carries a whole document.
    cut = F.transform(
        piece,
        lambda p: F.struct(
            p["start"],
            p["length"],
            F.substring(F.col("ids"), (4 * p["start"] + 1).cast("int"), (4 * p["length"]).cast("int")).alias("ids"),
            p["sequence_id"],
            p["offset"],
        ),
    )
    pieces = placed.select("doc_id", "doc_tokens", F.explode(cut).alias("piece"))
    return pieces.select(
        "doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset"
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` and the ``doc_ids`` in them."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    joined = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return joined.select("sequence_id", ids.alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 4,096 tokens, with a checksum in place of the tokens.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, base_dir, "documents"), file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
