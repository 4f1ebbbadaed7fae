"""Corpus operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewind.llm import (
    decontamination,
    language,
    language_model,
    mixing,
    pages,
    sanitization,
    simhash,
    token_counts,
    toxicity,
    vectors,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, extra string"


def words_of(seed: int, count: int, letters: str = "abcdefghij") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def documents(spark):
    """Plain, copied, edited, empty, null and repeated rows, with a column that clashes with results."""
    plain = [" ".join(words_of(i, 60)) for i in range(12)]
    long = " ".join(words_of(99, 20_000))
    edited = long.split()
    edited[5] = "changed"
    texts = [*plain, plain[3], long, " ".join(edited), "", None, " \t\n", plain[0]]
    rows = [(i, t, "en", f"s{i % 3}", "x") for i, t in enumerate(texts)]
    rows += [rows[0], (None, plain[5], None, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS).withColumnRenamed("extra", "size")


def test_near_duplicates_match_all_pairs(documents):
    found = simhash.near_duplicates(documents).collect()
    rows = [(r.doc_id, simhash.fingerprint_of(r.text)) for r in documents.collect()]
    low = {p: p for _, p in rows}

    def root(p):
        return p if low[p] == p else root(low[p])

    for a, b in itertools.combinations(low, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= simhash.MAX_BITS:
            low[root(a)] = root(b)
    names = {}
    for i, p in rows:
        if i is not None:
            names[root(p)] = min(i, names.get(root(p), i))
    want = sorted((str(i), f"{p & (2**64 - 1):016x}", names[root(p)]) for i, p in rows)
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == want


def test_close_fingerprints_are_linked_at_crowded_anchors(spark):
    draw = random.Random(5)
    centre = draw.getrandbits(63)
    prints = {centre} | {centre ^ (1 << a) ^ (1 << b) for a, b in itertools.combinations(range(0, 60, 3), 2)}
    prints |= {draw.getrandbits(63) for _ in range(200)}
    table = spark.createDataFrame([(p, i) for i, p in enumerate(sorted(prints))], "fingerprint long, first_id long")
    for block in (simhash.BLOCK, 20):
        links = simhash.fingerprint_links(table, block=block).select("a.fingerprint", F.col("b.fingerprint").alias("b"))
        linked = {x for r in links.collect() for x in r}
        assert len(linked) == 191 and centre in linked


def test_dropping_near_duplicates_keeps_the_smallest_id(documents):
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == [*range(12), 13, 15]


def test_passages_survive_substitutions(spark, documents):
    item = words_of(500, 30)
    swapped = [w if i % 7 else "other" for i, w in enumerate(item)]
    short = words_of(501, 5)
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")], "item_id long, text string"
    )
    planted = [
        (100, " ".join([*words_of(1, 40), *item, *words_of(2, 9)])),
        (101, " ".join([*words_of(3, 11), *swapped])),
        (102, " ".join([*words_of(4, 30), *item[:6], *short])),
        (None, " ".join(item).upper()),
    ]
    texts = documents.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    found = decontamination.benchmark_passages(texts, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 1), (101, 1), (None, 1)}
    exact = next(r for r in found if r.doc_id == 100)
    assert (exact.first_word, exact.last_word) == (40, 69)
    assert decontamination.drop_contaminated(texts, benchmark).count() == texts.count() - 3


def test_mix_meets_every_budget(documents):
    rows = mixing.mix_sources(documents).collect()
    assert len(rows) == documents.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert sum(r.taken for r in own) == int(own[0].target)
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))


def test_mixed_texts_hold_the_words_taken(documents):
    mix = mixing.mix_sources(documents)
    whole = {(r.doc_id, r.source): r for r in mix.collect()}
    rows = mixing.mixed_texts(mix).collect()
    for source, target in {(r.source, r.target) for r in whole.values()}:
        assert sum(len(r.text.split()) for r in rows if r.source == source) == int(target)
    assert all(whole[r.doc_id, r.source].text.startswith(r.text) for r in rows)
    assert {r.epoch for r in rows} == {0, 1}


# Made-up personal data.
PRIVATE = [
    "write to a.b@mail.example.com, or c@d.example",
    "from 10.0.0.255 to 10.0.0.256.1",
    "card 4242 4242 4242 4242 or 4242424242424241",
    "call +1 (212) 555-0100 now",
    "a@b.c_x@y.z 1.2.3.4.5.6.7.8 é 4242-4242-4242-4242 +49 30 1234567 8",
    None,
    "",
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str | None) -> str:
    spans = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            good = {
                "email": True,
                "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                "card": 12 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                spans.append((m.start(), order, m.end(), kind))
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(spans))


def test_personal_data_is_found_and_masked(spark):
    texts = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    found = sanitization.disclosures(texts).select("doc_id", sanitization.span_list(F.col("base")).alias("spans"))
    assert {r.doc_id: r.spans for r in found.collect()} == {i: plain_spans(t) for i, t in enumerate(PRIVATE)}
    masked = {r.doc_id: r.text for r in sanitization.mask_personal_data(texts).collect()}
    assert masked[0] == "write to [EMAIL], or [EMAIL]"
    assert masked[3] == "call [PHONE] now" and masked[5] is None and masked[6] == ""


def test_words_that_give_an_address_away_are_masked(spark):
    rows = [(i, f"{words_of(i, 1)[0]} ask zebulon at z@mail.example today {i}") for i in range(8)]
    rows += [(100 + i, " ".join(["ask", "today", *words_of(i, 9)])) for i in range(60)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in sanitization.mask_personal_data(texts).collect()}
    assert all("ask [TERM] at [EMAIL] today" in masked[i] for i in range(8))
    assert all("TERM" not in masked[i] for i in range(100, 160))


def test_a_name_beside_a_single_address_is_masked(spark):
    rows = [(0, "ask zebulon at z@mail.example today")]  # made up
    rows += [(i, " ".join(["ask", "today", *words_of(i, 9)])) for i in range(1, 200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in sanitization.mask_personal_data(texts).collect()}
    assert masked[0] == "ask [TERM] at [EMAIL] today"


def test_names_are_masked_in_the_whole_text_of_a_single_address(spark):
    filler = words_of(7, 40, "klmnop")
    letter = " ".join(["Dear Zebulon,", *filler, "write to z@mail.example. Yours, zebulon"])  # made up
    rows = [(0, letter)] + [(i, " ".join(["dear", "yours", "write", *filler])) for i in range(1, 200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in sanitization.mask_personal_data(texts).collect()}
    assert masked[0] == letter.replace("Zebulon", "[TERM]").replace("zebulon", "[TERM]").replace("z@mail.example", "[EMAIL]")
    assert all(masked[i] == text for i, text in rows[1:])


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "efghi", "cc": "xyzéa"}
    rows = [(i, " ".join(words_of(i, 25, letters[lang])), lang) for i, lang in enumerate(sorted(letters) * 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(900, None, None), (901, "12 !", None)], table.schema)
    found = language.identify_languages(table.where("doc_id >= 30").union(odd), table.where("doc_id < 30")).collect()
    right = [r.lang_pred == r.lang for r in found if r.doc_id < 900]
    assert np.mean(right) >= 0.9 and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    assert language.identify_languages(odd, odd).where("lang_pred = 'und'").count() == 2


def test_phrases_match_a_plain_parse():
    sample, text = " ".join(words_of(1, 80)), " ".join(words_of(2, 12))
    needed, begin = 1, 0
    for end in range(1, len(text) + 1):
        if text[begin:end] not in sample:
            needed, begin = needed + 1, end - 1
    assert language.build_model({"x": sample}).phrases([text])[0, 0] == needed


def test_page_text_leaves_templates_out(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav>"
        "<div class='box'>Same on all</div><p>One &amp; two<b> three</b></p><p>Number {}<div class='ad'>Buy</div>"
        "<ul class='comments'><li>Nice</ul><footer>End</footer>"
    )
    rows = [(i, "https://a.example/x", page.format(i).replace("One", f"One{i}")) for i in range(12)]
    rows += [(50, None, None), (51, "::", ""), (52, "https://b.example", "<main><h1>A</h1>b\n c</main>outside")]
    found = {r.page_id: r.text for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "One3 & two three\nNumber 3"
    assert (found[50], found[51], found[52]) == ("", "", "A\nb c")


@pytest.mark.parametrize(
    "html,text",
    [
        ("<body class='has-sidebar header-fixed'><p>One</p>", "One"),
        ("<article><p>One</p><section class='post-comments'><p>Nice</p></section></article>", "One"),
        ("<div id='entry-comments'>Nice</div><p>One</p>", "One"),
        ("<div class='main-menu'>Home</div><div class='menu-2'>Home</div><div class='post content'>One</div>", "One"),
        ("<p>One <svg/>two<script>no</script></p><svg/><p>Three <svg><text>no</text></svg></p>", "One two\nThree"),
        ("<p>One" + " word" * 200_000 + "</p>", "One" + " word" * 200_000),
    ],
)
def test_names_of_elements(html, text):
    assert "\n".join(block for _, block in pages.page_blocks(html)[0]) == text


def test_templates_within_marked_articles(spark):
    page = "<article><h1>T{0}</h1><h2>Summary</h2><p>Text {0}</p><div class='box'>Write to us</div></article>"
    edited = "<article><h1>Same</h1><p>One</p><p>Two</p><p>Three</p><p>Four</p><p>Edit {}</p></article>"
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(12)]
    rows += [(50 + i, "https://b.example/x", edited.format(i)) for i in range(12)]
    found = {r.page_id: r.text for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "T3\nSummary\nText 3"
    assert found[53] == "Same\nOne\nTwo\nThree\nFour\nEdit 3"


def test_copies_of_an_article_are_no_template(spark):
    def page(name: str, count: int, tag: str) -> str:
        return f"<{tag}><h1>{name}</h1>" + "".join(f"<p>{name} {k}</p>" for k in range(count)) + f"</{tag}>"

    for tag in ("div", "article"):
        rows = [(i, "https://a.example/x", page("copy" if i < 70 else f"own{i}", 30 if i < 70 else 10, tag)) for i in range(100)]
        table = spark.createDataFrame(rows, "page_id long, url string, html string")
        found = {r.page_id: r.text.split("\n") for r in pages.extract_main_text(table).collect()}
        assert {len(found[i]) for i in range(70)} == {31} and {len(found[i]) for i in range(70, 100)} == {11}


@pytest.mark.parametrize("cell,block", [(4096, 8192), (40, 7), (4096, 50)])
def test_top_scores_match_brute_force(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vectors, "CELL", cell)
    monkeypatch.setattr(vectors, "BLOCK", block)
    draw = np.random.default_rng(3)
    points = np.round(draw.normal(0, 1, (300, 6)) + 3 * draw.integers(0, 3, (300, 1)), 2)
    points[100:140] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [float("nan")] * 6), (902, [9.0] * 5), (950, [])]
    table = spark.createDataFrame([*rows, rows[0]], "vec_id long, embedding array<double>")
    found = vectors.top_scores(table, F.col("vec_id") % 20 == 0)
    whole = np.floor(points * 256)
    want = set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != q][:5]
        want |= {(q, r, int(j), int(scores[j])) for r, j in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_likelihoods(spark, documents):
    table = documents.select("doc_id", "text")
    training = table.where("doc_id % 3 = 0")
    found = language_model.score_documents(table, training).collect()
    counts: dict = {}
    for r in training.collect():
        for w in language_model.tokens(r.text):
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    texts = {r.doc_id: language_model.tokens(r.text) for r in table.collect()}
    assert len(found) == table.count()
    for r in found:
        read = texts[r.doc_id]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in read)
        assert (r.n_tokens, r.n_known) == (len(read), sum(w in counts for w in read))
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_every_training_document_shapes_the_model(spark):
    texts = [" ".join(words_of(i, 90)) for i in range(3)]
    model = language_model.new_model([language_model.tokens(t) for t in texts])
    for i, text in enumerate(texts):
        one = spark.createDataFrame([(i, text)], "doc_id long, text string")
        assert not np.allclose(language_model.average_of_copies(model, one).outward, model.outward)


def test_recurrent_gradients_match_differences():
    model = language_model.new_model([])
    draw = np.random.default_rng(1)
    window = draw.integers(0, language_model.CLASSES, (5, 3))
    window[2, 1] = end = model.classes[language_model.END]
    before, state = np.full(3, language_model.CLASSES), np.zeros((3, language_model.HIDDEN), np.float32)

    def loss() -> float:
        now, last, total = state, before, 0.0
        for classes in window:
            now = np.where((last == end)[:, None], np.float32(0), now)  # a new text begins
            now = model.step(now, np.where(last == end, language_model.CLASSES, last))[0]
            total -= model.log_probabilities(now)[np.arange(3), classes].sum()
            last = classes
        return float(total) / window.size

    gradients = language_model._gradients(model, window, before, state)[0]
    for p, g in zip(model.parameters(), gradients, strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)  # weights are float32: a wide step keeps differences readable
        kept = p[at]
        p[at] = kept + 0.02
        up = loss()
        p[at] = kept - 0.02
        down = loss()
        p[at] = kept
        assert (up - down) / 0.04 == pytest.approx(float(g[at]), rel=0.05)


def test_first_words_are_predicted_from_an_empty_state():
    draw = np.random.default_rng(2)
    texts = [
        language_model.tokens(" ".join([f"w{draw.integers(99)}zz", *words_of(i, int(draw.integers(3, 40)))])) for i in range(2000)
    ]
    model = language_model.train(language_model.new_model(texts), texts, lanes=8)
    state = np.zeros((1, language_model.HIDDEN), np.float32)
    begun = model.step(state, np.array([language_model.CLASSES]))[0]
    assert np.exp(model.log_probabilities(begun))[0, model.classes["zz"]] > 0.7


def test_scores_equal_plain_steps():
    texts = [language_model.tokens(" ".join(words_of(i, n))) for i, n in enumerate((0, 1, 30, 90))]
    model = language_model.new_model(texts)
    read = [np.array([model.classes.get(language_model.ending(w), 0) for w in text]) for text in texts]
    for classes, score in zip(read, model.score(read), strict=True):
        state, before, want = np.zeros((1, language_model.HIDDEN), np.float32), language_model.CLASSES, 0.0
        for c in classes:
            state = model.step(state, np.array([before]))[0]
            want, before = want + model.log_probabilities(state)[0, c], c
        assert score == pytest.approx(want / np.log(10), rel=1e-4)


def test_toxic_texts_are_told_apart(spark):
    rows, labels = [], []
    for i in range(400):
        toxic = i % 2
        harsh = ["vexling", "vexlers", "grobnik"] if toxic else []  # made-up insults
        rows.append((i, " ".join(words_of(i, 30) + harsh)))
        labels.append((i, toxic))
    texts = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labelled = spark.createDataFrame([x for x in labels if x[0] < 300], "doc_id long, toxic int")
    found = {r.doc_id: r.toxic for r in toxicity.grade_documents(texts, labelled).collect()}
    assert np.mean([found[i] == bool(i % 2) for i in range(300, 400)]) >= 0.95
    assert not found[900] and not found[901]
    assert toxicity.drop_toxic(texts, labelled.limit(0)).count() == texts.count()


def test_harsh_words_of_a_rare_language_count():
    letters, harsh = {"aa": "abcdefghij", "bb": "klmnopqrst"}, {"aa": "vexling", "bb": "wuzzard"}  # made-up insults
    rows = [(lang, i % 2, " ".join([*words_of(i, 30, letters[lang]), *[harsh[lang]] * (i % 2)]))
            for lang, count in (("aa", 600), ("bb", 60)) for i in range(count)]
    known, held_out = [r for k, r in enumerate(rows) if k % 6 > 1], [r for k, r in enumerate(rows) if k % 6 < 2]
    texts, toxic = [r[2] for r in known], [r[1] for r in known]
    model = toxicity.fit_ordinal(texts, toxicity.severity_grades(texts, toxic))
    for lang in letters:
        found = [(label, model.severity(text) >= toxicity.REJECT_FROM) for of, label, text in held_out if of == lang]
        assert np.mean([hit for label, hit in found if label]) >= 0.9
        assert np.mean([hit for label, hit in found if not label]) <= 0.1


@pytest.mark.parametrize("chunk, overlap", [(50, 10), (400, 3)])
def test_spliced_counts_equal_whole_counts(chunk, overlap):
    model = token_counts.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counter = token_counts.SplicedCounter(model, chunk, overlap)
    seed = hashlib.sha256(b"x").hexdigest() * 20
    texts = [" ".join(words_of(1, 300)), seed, "a  b\n\n c " * 90, "é😀▁ x" * 120, "", " " * 700]
    assert counter.counts(texts) == [len(x) for x in counter.encoder.encode(texts)]


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert decontamination.benchmark_passages(documents, benchmark).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert sanitization.disclosures(none).count() == 0
    assert language_model.score_documents(none, none).count() == 0
    assert pages.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.top_scores(empty, F.lit(True)).count() == 0
