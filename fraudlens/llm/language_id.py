"""Language identification with hyperdimensional text profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound by
rotating the first two vectors by their places and multiplying all three; a text is the
sum of its letter triples. Texts of one language add up to its prototype, and a document
takes the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudlens.llm import hashing
from fraudlens.llm.common import fold, whole_row
from fraudlens.session import read_table

DIMENSIONS = 512
#: Letters share so many vectors; a to z have one each.
SYMBOLS = 256
UNDETERMINED = "und"
#: Distinct letter triples bound at once.
BLOCK = 4096


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The letter vector of every code point, 0 for what is no letter; cases share one."""
    codes = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return codes


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Letter vectors rotated by 2, 1 and 0 places."""
    signs = np.random.default_rng(11).integers(0, 2, (SYMBOLS, DIMENSIONS), dtype=np.int8) * 2 - 1
    return np.stack([np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1), signs]).astype(np.int8)


def _profiles(column: pa.Array) -> Iterator[np.ndarray | None]:
    """The unit vector of each text, None for texts without a letter."""
    symbols, (first, second, third) = _symbols(), _letters()
    for _, data, offsets in hashing.slices(column):
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            points = np.frombuffer(data[a:b].tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            codes = symbols[points]
            if not codes.any():
                yield None
                continue
            # Every run of other characters is one word end, symbol 0.
            stay = np.ones(len(codes), bool)
            stay[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
            codes = np.concatenate([[0], codes[stay], [0, 0]]).astype(np.int32)
            triples = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
            found, counts = np.unique(triples, return_counts=True)
            total = np.zeros(DIMENSIONS, np.float64)
            for i in range(0, len(found), BLOCK):
                part = found[i : i + BLOCK]
                bound = first[part >> 16] * second[(part >> 8) & 255] * third[part & 255]
                total += counts[i : i + BLOCK].astype(np.float32) @ bound.astype(np.float32)
            yield total / max(np.linalg.norm(total), 1e-9)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the profiles of each language in this partition."""
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
    for batch in batches:
        for lang, profile in zip(batch.column(0).to_pylist(), _profiles(batch.column(1))):
            if profile is not None:
                sums[lang] += profile
    # Whole numbers add up to the same prototype in any order.
    rows = [np.round(total * 1e6).astype(np.int64) for total in sums.values()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([row.tolist() for row in rows], pa.list_(pa.int64()))],
        ["lang", "total"],
    )


def language_prototypes(labelled: DataFrame) -> dict[str, list[float]]:
    """Unit prototype of each ``lang`` of ``labelled`` (``lang``, ``text``), by language.

    One vector a language reaches the driver. What all languages share is taken out.
    """
    parts = labelled.where("lang is not null").select("lang", "text").mapInArrow(_bundle, "lang string, total array<bigint>")
    sums = (
        parts.select("lang", F.posexplode("total").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("total"))
    )
    found = {row["lang"]: np.array([x["value"] for x in row["total"]], float) for row in sums.collect()}
    unit = {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(found.items())}
    if len(unit) > 1:
        shared = sum(unit.values()) / len(unit)
        unit = {lang: (v - shared) / max(np.linalg.norm(v - shared), 1e-9) for lang, v in unit.items()}
    return {lang: v.tolist() for lang, v in unit.items()}


def _predict(batches: Iterator[pa.RecordBatch], prototypes: dict[str, list[float]]) -> Iterator[pa.RecordBatch]:
    names, matrix = list(prototypes), np.array(list(prototypes.values())).reshape(len(prototypes), DIMENSIONS)
    for batch in batches:
        langs, scores, lettered = [], [], []
        for profile in _profiles(batch.column(1)):
            lettered.append(profile is not None)
            if profile is None or not names:
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            cosines = matrix @ profile
            best = int(cosines.argmax())
            langs.append(names[best])
            scores.append(float(np.clip((1 + cosines[best]) / 2, 0, 1)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(lettered, pa.bool_())],
            [batch.schema.names[0], "lang_pred", "score", "has_letter"],
        )


def _identified(rows: DataFrame, prototypes: dict[str, list[float]]) -> DataFrame:
    """The first column of ``rows``, kept as it is, with the language of the second and whether that has a letter."""
    schema = StructType([rows.schema[0]]).add("lang_pred", "string").add("score", "double").add("has_letter", "boolean")
    return rows.mapInArrow(partial(_predict, prototypes=prototypes), schema)


def identify_languages(docs: DataFrame, prototypes: dict[str, list[float]]) -> DataFrame:
    """The closest language of each document and its cosine, moved to 0 to 1.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``lang_pred`` and ``score``. Texts that are null or have no letter are ``und`` with
    score 0, as are all texts without a prototype; ties go to the first name.
    """
    return _identified(docs.select("doc_id", "text"), prototypes).drop("has_letter")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a third of them is held out of the prototypes."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = identify_languages(docs, language_prototypes(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def in_known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` without those that have no letter to tell a language by; ``lang`` is filled in.

    Every row is judged by its own text, also if its id is missing or repeated. Where no
    row names its language there is none to compare with, and ``lang`` becomes ``und``.
    """
    found = _identified(docs.select(whole_row(docs), "text"), language_prototypes(docs))
    lang = F.coalesce(F.col("row.lang"), "lang_pred").alias("lang")
    return found.where("has_letter").select(
        *[lang if name == "lang" else F.col("row")[name].alias(name) for name in docs.columns]
    )
