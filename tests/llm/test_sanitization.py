"""Masking of long and odd texts, and words that disclose a value; all values are made up for these tests."""

from __future__ import annotations

import math
import random
import re
import time
from collections import defaultdict

from pyspark.sql import functions as F

from tradewind.llm import sanitization

DOCUMENTS = "doc_id long, text string, text_hash string, base string, terms string, row string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in enumerate(texts)], DOCUMENTS)


def test_many_values_are_masked_in_linear_time(spark):
    texts = [" ".join(f"w{i} user{i}@mail.example," for i in range(10_000)), "é𝒳 " * 900 + "a@b.example é", None, "", "plain"]
    began = time.monotonic()
    rows = {r.doc_id: r for r in sanitization.mask_personal_data(table(spark, texts)).collect()}
    assert time.monotonic() - began < 60
    assert rows[0].text == re.sub(r"user\d+@mail.example", "[EMAIL]", texts[0])
    assert rows[1].text == texts[1].replace("a@b.example", "[EMAIL]")
    assert [rows[i].text for i in (2, 3, 4)] == texts[2:]
    assert {tuple(r)[2:] for r in rows.values()} == {("a", "b", "c", "d")}


def test_disclosing_words_match_plain_counts(spark):
    draw = random.Random(8)
    word = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(150)]
    texts = []
    for i in range(120):
        own = draw.choices(word, weights=[1 / (k + 1) for k in range(150)], k=12)
        texts.append(" ".join([*own, f"m{i % 9}@mail.example"] if i % 3 == 0 else own))
    texts += [texts[0], texts[0]]
    terms, entities, both = defaultdict(int), defaultdict(int), defaultdict(int)
    split = [(set(re.findall(r"(?<![a-z])[a-z]{3,}", t)), set(re.findall(r"\S+@\S+", t))) for t in texts]
    for own, values in split:
        for t in own:
            terms[t] += 1
        for v in values:
            entities[v] += 1
        for t in own:
            for v in values:
                both[t, v] += 1

    def discloses(t, v):
        share = (both[t, v] + entities[v] / len(texts)) / (terms[t] + 1)
        return -math.log2(share) <= 2.5 and math.log2(share * len(texts) / entities[v]) >= 2.5

    found = sanitization.disclosures(table(spark, texts))
    got = {r.doc_id: set(r.words) for r in found.select("doc_id", F.transform("terms", lambda s: s["value"]).alias("words")).collect()}
    hidden = {"mail", "example"}
    want = {i: {t for t in own - hidden if any(discloses(t, v) for v in values)} for i, (own, values) in enumerate(split)}
    assert got == want and any(want.values())
