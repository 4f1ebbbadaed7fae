"""Operators keep columns that are named like their own working columns, and take odd rows; the texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.test_operators import words_of
from tradewind.llm import decontamination, language, language_model, mixing, sanitization, simhash, toxicity

EXTRA = (
    "_key _range _before _start _nameless _hash _id _p _row _base _terms _of _rare row id hash text_hash"
    " score size taken node root fingerprint severity word count lang_pred"
).split()


@pytest.fixture(scope="module")
def documents(spark):
    texts = [" ".join(words_of(i, 30)) for i in range(20)] + ["write to a@mail.example", None, "", " "]
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[0], rows[0]], "doc_id long, text string, lang string, source string")
    return table.select("*", *[F.concat(F.lit(f"{c} of "), "doc_id").alias(c) for c in EXTRA])


def benchmark(spark):
    return spark.createDataFrame([(1, " ".join(words_of(3, 30)[5:25])), (2, None), (3, " ".join(words_of(4, 30)[:8]))], "item_id long, text string")


def labels(spark):
    return spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(20)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(
    "name,replaced",
    [("mix", {"size", "taken"}), ("language", {"score", "lang_pred"}), ("likelihood", {"score"})]
    + [(n, set()) for n in ("near duplicates", "benchmarks", "personal data", "toxicity")],
)
def test_extra_columns_stay(spark, documents, name, replaced):
    run = {
        "mix": mixing.mix_sources,
        "language": lambda d: language.identify_languages(d, d),
        "likelihood": lambda d: language_model.score_documents(d, d.select("doc_id", "text")),
        "near duplicates": simhash.drop_near_duplicates,
        "benchmarks": lambda d: decontamination.drop_contaminated(d, benchmark(spark)),
        "personal data": sanitization.mask_personal_data,
        "toxicity": lambda d: toxicity.drop_toxic(d, labels(spark)),
    }[name]
    found = run(documents)
    rows = found.collect()
    kept = [c for c in EXTRA if c not in replaced]
    assert rows and all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in kept)
    ids = sorted(r.doc_id for r in rows)
    every = sorted([*range(24), 0, 0])
    if name == "benchmarks":
        assert ids == [i for i in every if i not in (3, 4)]  # the second item has eight words
    elif name == "near duplicates":
        assert ids == list(range(22))  # texts without words are equal
    elif name != "toxicity":
        assert ids == every
    assert run(documents.limit(0)).count() == 0
