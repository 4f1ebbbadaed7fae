"""Shingle duplicates against all pairs, on documents made up for these tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from tradewind.llm.minhash import overlaps, shingle_duplicates, shingles_of

DOCUMENTS = "doc_id long, text string, component string, set_id string"


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(itertools.pairwise(words)) if len(words) > 1 else frozenset(map(tuple, [words] if words else []))


def all_pairs(rows: list[tuple]) -> list[tuple]:
    sets = [shingle_set(text) for _, text in rows]
    low = list(range(len(rows)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low[root(i)] = root(j)
    names = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            names[root(i)] = min(doc_id, names.get(root(i), doc_id))
    return sorted(((d, len(s), names.get(root(i))) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def edited(words: list[str], edits: int, draw: random.Random) -> str:
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Near copies around the limit, chains, plain, short, long, empty, null and repeated texts."""
    draw = random.Random(4)
    word = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(3000)]
    base = draw.choices(word, k=120)
    texts = [edited(base, draw.randrange(14), draw) for _ in range(90)]
    chain = draw.choices(word, k=100)
    for _ in range(12):
        chain = edited(chain, 4, draw).split()
        texts.append(" ".join(chain))
    texts += [" ".join(draw.choices(word, k=draw.randrange(1, 60))) for _ in range(60)]
    long = draw.choices(word, k=20_000)
    texts += [" ".join(long), edited(long, 900, draw), " ".join(long).upper(), "one", "ONE ", "one one", "one two", "", None, "\t", None]
    rows = [(i, t) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    return [*rows, rows[0], rows[0], (None, texts[0]), (None, "nobody knows"), (5, "another text with the id five")]


@pytest.mark.parametrize("block", [2_000, 10])
def test_groups_match_all_pairs(spark, rows, block):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], DOCUMENTS).repartition(6)
    got = shingle_duplicates(table, block_nodes=block).collect()
    assert sorted((tuple(r) for r in got), key=str) == all_pairs(rows)


def test_no_documents(spark):
    assert shingle_duplicates(spark.createDataFrame([], DOCUMENTS)).collect() == []
    empty = spark.createDataFrame([(1, None, "x", "y"), (2, " ", "x", "y")], DOCUMENTS)
    assert sorted(tuple(r) for r in shingle_duplicates(empty).collect()) == [(1, 0, 1), (2, 0, 2)]


def test_overlaps():
    sets = [shingles_of(t) for t in ("a b c d", "b c d e", "x y", "a b")]
    want = [[len(np.intersect1d(x, y)) for y in sets[1:]] for x in sets]
    assert overlaps(sets, sets[1:]).tolist() == want
