"""Periodic runs, packing and conversation prefixes against plain Python. All rows are made up."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from fraudlens.llm.conversation_prefixes import conversation_prefixes
from fraudlens.llm.periodic_runs import find_runs, periodic_runs, run_summary
from fraudlens.llm.sequence_packing import hilbert_keys, pack_documents, sequences

DOCS = "doc_id long, text string, row_no string, ids string"
TURNS = "conv_id long, turn long, role string, text string, part string"


def plain_runs(words):
    """Every maximal stretch with a smallest period, by comparing all words at all distances."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        begin = None
        for i in range(n - q + 1):
            if i < n - q and words[i] == words[i + q]:
                begin = i if begin is None else begin
                continue
            if begin is not None:
                length = i - begin + q
                own = words[begin : begin + length]
                smaller = any(own[p:] == own[:-p] for p in range(1, q))
                if length >= max(6, 4 * q) and not smaller:
                    found.append((begin, length, q))
            begin = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_words(rng, most):
    words = []
    while len(words) < most:
        unit = rng.integers(0, rng.integers(1, 6), rng.integers(1, 20)).tolist()
        words += (unit * int(rng.integers(1, 9)))[: int(rng.integers(1, 120))]
    return words[:most]


def test_runs_match_all_distances():
    rng = np.random.default_rng(4)
    for _ in range(400):
        texts = [repetitive_words(rng, int(rng.integers(0, 160))) for _ in range(3)]
        bounds = np.r_[0, np.cumsum([len(t) for t in texts])]
        got = find_runs(np.array(sum(texts, []), np.uint64), bounds)
        want = [(s + int(at), n, q) for at, text in zip(bounds, texts) for s, n, q in plain_runs(text)]
        assert list(map(tuple, got.tolist())) == want


def test_runs_of_documents(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "A a A a A a A a", "x a b\ta b  a b a b y", "é é é é é é é"]
    texts += [" ".join(f"w{w}" for w in repetitive_words(rng, 300)) for _ in range(5)]
    texts += [" ".join(["so"] * 50_000 + ["and", "on"] * 4)]
    rows = [(i // 2 if i % 3 else None, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    for row, text in zip(periodic_runs(docs).collect(), texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words) if len(words) < 1000 else [(0, 50_000, 1), (50_000, 8, 2)]
        assert [tuple(run) for run in row["runs"]] == want
        repeated = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    top = run_summary(periodic_runs(docs)).collect()[6]
    assert (top["n_runs"], top["start"], top["length"], top["period"], top["exponent_milli"]) == (1, 1, 8, 2, 4000)
    assert top["runs_sha256"] == hashlib.sha256(b"1,8,2\n").hexdigest()
    assert run_summary(periodic_runs(docs.limit(0))).count() == 0


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dimensions, bits):
    grid = np.array(list(itertools.product(range(1 << bits), repeat=dimensions))).T
    keys = hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(1 << (bits * dimensions)))
    steps = np.abs(np.diff(grid[:, np.argsort(keys)], axis=1)).sum(axis=0)
    assert (steps == 1).all()


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_packing_is_an_exact_round_trip(spark, vocabulary):
    from tokenizers import Tokenizer

    rng = np.random.default_rng(6)
    topics = [[f"{a}{b}" for b in "nrst"] for a in ("alpha", "omega")]
    texts = [None, "", "  ", "It's ÉTÉ, isn't it?!", "H̱ x.́ <|endoftext|>, <|ENDOFTEXT|>. ŉ…", "don't, 'tis 12.5%", "KK İ."]
    texts += [" ".join(rng.choice(topics[i % 2], int(rng.integers(1, 90)))) for i in range(300)]
    texts += [" ".join(rng.choice(topics[0], 9_000))]
    rows = [(None if i == 3 else i % 290, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    tokenizer = Tokenizer.from_file(vocabulary)
    want = sorted(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for t in texts)
    for by_word in (True, False):
        pieces = pack_documents(docs, vocabulary, size=256, by_word=by_word).orderBy("sequence_id", "offset").collect()
        assert {p["doc_id"] for p in pieces} == {row[0] for row in rows}
        got, lengths = [], defaultdict(int)
        for p in pieces:
            ids = np.frombuffer(p["ids"], "<u4").tolist()
            assert len(ids) == p["length"] and p["offset"] == lengths[p["sequence_id"]]
            lengths[p["sequence_id"]] += p["length"]
            if p["start"] == 0:
                got.append([])
            assert len(got[-1]) == p["start"]  # the pieces of a document follow each other
            got[-1] += ids
            assert len(got[-1]) <= p["doc_tokens"]
        assert sorted(map(tuple, got)) == want
        sizes = [lengths[i] for i in range(len(lengths))]
        full = sum(map(len, want)) // 256
        assert sizes[:full] == [256] * full and all(n & (n - 1) == 0 for n in sizes[full:])
    # Documents of one topic lie side by side: few neighbours differ in topic.
    first = [p["doc_id"] for p in pieces if p["start"] == 0 and (p["doc_id"] or 0) >= 20]
    assert np.mean([a % 2 != b % 2 for a, b in zip(first, first[1:])]) < 0.2
    whole = sequences(pack_documents(docs, vocabulary, size=256)).collect()
    assert sum(len(row["ids"]) for row in whole) == 4 * sum(map(len, want))
    assert pack_documents(docs.limit(0), vocabulary).count() == 0


def plain_tree(talks):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    below = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        own = [below[child] for child in children[node]]
        below[node] = (sum(leaves for leaves, _ in own) or 1, saved + sum(s for _, s in own))
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        yield (min(convs), len(node), parent, len(convs), len(children[node]), *below[node], digest)


def test_prefix_tree_matches_python(spark):
    rng = np.random.default_rng(7)
    talks = {-3: (), 10**12: (), 1: (("user", "é"),), 2: (("user", "é"), ("", "")), 3: (("u", "serhi"),), 4: (("us", "erhi"),)}
    for conv in range(5, 260):
        length = int(rng.integers(0, 7))
        talks[conv] = tuple(("user", f"t{min(rng.integers(0, 3, 2))}") for _ in range(length))
    for conv in range(300, 3000):  # many copies of one conversation, in several pieces of its end list
        talks[conv] = talks[6]
    talks[9000] = tuple(("user", "again") for _ in range(4000))  # half of all turns
    talks[9001] = talks[9000][:3000] + (("user", "stop"),)
    rows = [
        (conv, i or None, role or None, text or None, "x")
        for conv, turns in talks.items()
        for i, (role, text) in enumerate(turns)
    ]
    rows.append((None, 1, "user", "lost", "x"))
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    got = {tuple(row) for row in conversation_prefixes(turns, ids).collect()}
    assert got == set(plain_tree(talks))
    assert conversation_prefixes(turns.limit(0)).count() == 0
    lone = conversation_prefixes(turns.limit(0), ids.where("conv_id < 3")).collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_leaves"]) for r in lone] == [(-3, 0, 3, 1)]

