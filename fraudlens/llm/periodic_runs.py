"""Periodic runs of words: stretches in which a passage repeats back to back.

A run of period ``q`` is found through string synchronising sets. At scale ``t`` (1, 2, 4
and so on) a position is selected if, among the windows of ``t`` words that begin at it or
up to ``t`` words later, the one with the least hash is the first or the last. That depends
on the next ``2t`` words alone, so places with equal contexts are selected together, and the
distance from one to the next proposes a period between ``t`` and ``2t``. Windows that repeat
with a period of a third of their length or less take no part; such regions are detected by
themselves and propose the small periods that the selection leaves out. Every proposal is
then extended word by word to both sides, so only real runs are reported.

Windows are named rather than hashed: two windows of a text have the same name exactly if
their words are the same. Windows that occur once get no name and drop out, which leaves
little work for ordinary texts at larger scales.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm import hashing

#: A run repeats its period so often at least, and has so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6

_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
#: Codes of bytes, 0 for white space; case counts.
_CODES = hashing.mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_CODES[_SPACES] = 0

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def _named(keys: np.ndarray, at: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for every key that occurs twice, -1 for others, and the way to its next place."""
    names, ahead = np.full(total, -1, np.int32), np.zeros(total, np.int32)
    if len(keys) > 1:
        order = np.argsort(keys, kind="stable")
        ranked, place = keys[order], at[order]
        same = ranked[1:] == ranked[:-1]
        repeats = np.r_[same, False] | np.r_[False, same]
        numbers = np.cumsum(np.r_[True, ~same], dtype=np.int32)
        names[place[repeats]] = numbers[repeats]
        ahead[place[:-1][same]] = (place[1:] - place[:-1])[same]
    return names, ahead


def _selected(names: np.ndarray, periodic: np.ndarray | None, size: int) -> np.ndarray:
    """Positions of the synchronising set of windows of ``size`` words."""
    most = np.iinfo(np.uint64).max
    order = hashing.mix(names.astype(np.uint64))
    order[names < 0] = most
    if periodic is not None:
        order[periodic] = most
    least, reach = order.copy(), 1
    while reach < size:
        least[:-reach] = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    last = np.full_like(order, most)
    last[:-size] = order[size:]
    least = np.minimum(least, last)
    return (least < most) & ((order == least) | (last == least))


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of every run, in order of start and period.

    ``words`` are the word hashes of several texts end to end, ``bounds`` the texts' limits.
    No run crosses a limit.
    """
    total = len(words)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    _, known = np.unique(words, return_inverse=True)
    names, ahead = _named(text * (total + 1) + known, np.arange(total), total)
    levels, gaps, proposed = [names], [ahead], []
    size = 1
    while (levels[-1] >= 0).any():
        names = levels[-1]
        at = np.flatnonzero(names[:-size] >= 0)
        at = at[names[at + size] >= 0]
        longer, ahead = _named(names[at].astype(np.int64) * (total + 1) + names[at + size], at, total)
        periodic = None
        if size >= 4:
            half, step = levels[-2], gaps[-2]
            at = np.flatnonzero((step > 0) & (3 * step <= size) & (np.arange(total) + size <= total))
            at = at[half[at + size // 2 - step[at]] == half[np.minimum(at + size // 2, total - 1)]]
            at = at[half[at + size // 2 - step[at]] >= 0]
            periodic = np.zeros(total, bool)
            periodic[at] = True
            first = at[(at == 0) | ~periodic[at - 1] | (step[at - 1] != step[at])]
            proposed.append(np.stack([first, step[first]]))
        paired = np.flatnonzero((ahead >= size) & (ahead <= 2 * size) & _selected(names, periodic, size))
        proposed.append(np.stack([paired, ahead[paired]]))
        levels.append(longer)
        gaps.append(ahead)
        size *= 2
    if not proposed:
        return np.zeros((0, 3), np.int64)
    left, period = np.concatenate(proposed, axis=1).astype(np.int64)
    right = left.copy()
    for level in range(len(levels) - 1, -1, -1):
        names, size = levels[level], 1 << level
        fits = right + period < total
        here = names[np.where(fits, right, 0)]
        right += size * (fits & (here >= 0) & (here == names[np.where(fits, right + period, 0)]))
        fits = left >= size
        here = names[np.where(fits, left - size, 0)]
        left -= size * (fits & (here >= 0) & (here == names[np.where(fits, left - size + period, 0)]))
    length = right + period - left
    long_enough = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    found = np.unique(np.stack([left, period, length], axis=1)[long_enough], axis=0)
    return found[:, [0, 2, 1]]


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words of ``text`` without those that a run repeats, joined by one space."""
    words = text.split()
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words)


def _search(texts: pa.Array) -> pa.Array:
    runs, collapsed = [], []
    for _, data, offsets in hashing.slices(texts):
        words, _, bounds = hashing.words(data, offsets, _CODES)
        found = find_runs(words, bounds)
        limits = np.searchsorted(found[:, 0], bounds)
        raw = data.tobytes()
        for row in range(len(bounds) - 1):
            own = found[limits[row] : limits[row + 1]] - np.array([bounds[row], 0, 0])
            runs.append([{"start": s, "length": n, "period": q} for s, n, q in own.tolist()])
            collapsed.append(_collapsed(raw[offsets[row] : offsets[row + 1]], own))
    strings = pa.array(collapsed, pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([pa.array(runs, pa.list_(_RUN)), strings], fields=list(_FOUND))


def runs_of(text: Column) -> Column:
    """``runs`` (array of ``start``, ``length``, ``period``) and ``collapsed`` of a text column.

    Words are runs of characters other than ASCII white space, numbered from 0, and compared
    exactly. A run is as long as its period allows, has six words and four periods at
    least, and its period is the smallest that fits. ``collapsed`` keeps the first period of
    each run and all words outside of runs, joined by one space. Null and empty texts have
    no runs and collapse to the empty text.
    """
    search = F.arrow_udf(_search, "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    return search(text)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document: ``doc_id``, ``runs``, ``collapsed`` (see ``runs_of``).

    Each row is judged by its own text, so repeated or missing ids do no harm; other columns
    are ignored, and an empty table gives an empty result.
    """
    return docs.select("doc_id", runs_of(F.col("text")).alias("found")).select("doc_id", "found.*")


def run_summary(found: DataFrame) -> DataFrame:
    """One line for each document of ``periodic_runs``, with checksums of runs and text.

    The run shown repeats its period most often; then the earliest, then the shortest period.
    """
    strongest = F.array_min(
        F.transform(
            "runs",
            lambda run: F.struct(
                (-run["length"] / run["period"]).alias("order"), run["start"], run["period"], run["length"]
            ),
        )
    )
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("top", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
