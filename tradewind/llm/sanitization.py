"""Finding and masking personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Each value
found is a protected entity. The words of the texts that hold an entity are then weighed by
what they disclose: over the whole corpus, how often word and entity occur together tells how
many bits a reader who knows the word has gained on the entity, and how many are left to
guess. A word that gives the entity away, such as a name that occurs with one address only,
is masked wherever it stands in these texts.

Only texts that hold personal data can have such words. Only they are shuffled.

Everything is built from Spark's own functions. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.text import saved, stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

# Patterns per kind. They match what these plain forms match from left to right:
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card   [0-9]([\x20-]?[0-9])+         with 12 to 19 digits
#   phone  \+[0-9][\x20().0-9-]+[0-9]
# Possessive repeats and the look-behinds keep the time linear in long runs of letters or
# digits: a match can only begin where a run begins or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for its pattern to be tried.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
BYTE = r"^0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"

TERM_WORD = r"(?<!\p{L})\p{L}{3,}+"
# A word discloses an entity if it tells so many bits about it and leaves at most so many open.
# Neither depends on the size of the corpus.
TOLD_BITS = 2.5
OPEN_BITS = 2.5
# Each word counts as seen in so many more documents, which hold the entity as often as any.
SMOOTHING = 1.0

# Code points of a text that are looked through for the start of a piece.
CHUNK = 1_000
# Items of an array whose numbers are combined at once.
BLOCK = 128

SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _with_earlier(
    items: Column, number: Callable[[Column], Column], combine: Callable[[Column, Column], Column]
) -> Column:
    """Each item with the combined numbers of all before it (0 for none): structs of item and earlier.

    Numbers are combined per block of items first, so long arrays take hardly more than linear time.
    """

    def fold(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda acc, x: combine(acc, number(x)))

    def block(every: Column, i: Column) -> Column:
        return F.slice(every, i * BLOCK + 1, BLOCK)

    def add(every: Column) -> Callable[[Column, Column], Column]:
        return lambda acc, i: F.struct(
            combine(acc["at"], fold(block(every, i))).alias("at"),
            F.concat(acc["starts"], F.array(acc["at"])).alias("starts"),
        )

    def starts(every: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor(F.size(every) / BLOCK).cast("int"))
        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        return F.aggregate(blocks, none, add(every), lambda acc: acc["starts"])

    def earlier(every: Column, first: Column, i: Column) -> Column:
        return combine(F.get(first, F.floor(i / BLOCK).cast("int")), fold(F.slice(every, i - i % BLOCK + 1, i % BLOCK)))

    return _let(
        items,
        lambda every: _let(
            starts(every),
            lambda first: F.transform(
                every, lambda x, i: F.struct(x.alias("item"), earlier(every, first, i).alias("earlier"))
            ),
        ),
    )


def _matches(
    text: Column, pattern: str, kind: int, wanted: Callable[[Column], Column] = lambda value: F.lit(True)
) -> Column:
    """The wanted matches as spans; their places follow from the lengths of what lies between all."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(
        F.split(text, pattern, -1),
        values,
        lambda gap, value: F.struct(F.length(gap).alias("gap"), F.length(value).alias("length"), value.alias("value")),
    )

    def span(x: Column) -> Column:
        start = x["earlier"] + x["item"]["gap"]
        return F.struct(
            start.alias("start"),
            F.lit(kind).alias("kind"),
            (start + x["item"]["length"]).alias("end"),
            x["item"]["value"].alias("value"),
        )

    # The last gap has no match after it.
    found = _with_earlier(F.filter(pairs, lambda x: x["value"].isNotNull()), lambda x: x["gap"] + x["length"], lambda a, b: a + b)
    return F.transform(F.filter(found, lambda x: wanted(x["item"]["value"])), span)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum to a multiple of 10."""
    digits = F.split(F.reverse(_digits(value)), "")
    weighed = F.transform(
        F.filter(digits, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1)
        ),
    )
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    """Whether a matched span is what its kind says."""

    def check(span: Column) -> Column:
        value = span["value"]
        if kind == "ip":
            return F.forall(F.split(value, r"\."), lambda part: part.rlike(BYTE))
        if kind == "card":
            return _passes_luhn(value)
        if kind == "phone":
            return F.length(_digits(value)).between(9, 15)
        return F.lit(True)

    return check


def personal_data(text: Column) -> Column:
    """The personal data of a text as spans (start, kind, end, value), in order; none for null."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for number, kind in enumerate(KINDS):
        spans = F.filter(_matches(text, PATTERNS[kind], number), _valid(kind))
        likely = text.rlike(PATTERNS[kind]) if kind == "card" else F.contains(text, F.lit(HINTS[kind]))
        found.append(F.when(likely, spans).otherwise(none))
    return F.array_sort(F.concat(*found))


def _apart(words: Column, base: Column) -> Column:
    """The words that overlap no personal data; both are spans in order."""

    def end_of_base(s: Column) -> Column:
        return F.when(s["kind"] < len(KINDS), s["end"]).otherwise(0)

    def apart(every: Column) -> Callable[[Column, Column], Column]:
        def check(x: Column, i: Column) -> Column:
            after = F.get(every, i + 1)["item"]
            cut = (after["kind"] < len(KINDS)) & (after["start"] < x["item"]["end"])
            is_word = x["item"]["kind"] == len(KINDS)
            return is_word & (x["item"]["start"] >= x["earlier"]) & ~F.coalesce(cut, F.lit(False))

        return check

    merged = _with_earlier(F.array_sort(F.concat(base, words)), end_of_base, F.greatest)
    return F.transform(_let(merged, lambda every: F.filter(every, apart(every))), lambda x: x["item"])


def _terms(text: Column) -> Column:
    """The different words of a text in lower case."""
    return F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(TERM_WORD), F.lit(0))), F.lower))


def _disclosing_words(documents: DataFrame) -> DataFrame:
    """Words that disclose an entity of their text: text_hash, terms.

    Of N documents, n hold a word, m an entity and s both. With P, the smoothed share s / n,
    the word tells log2(P N / m) bits about the entity and leaves -log2(P) open. Entities
    that occur in exactly the same texts are judged as one.
    """
    found = saved(
        documents.select("text", personal_data(F.col("text")).alias("base")).select(
            F.when(F.size("base") > 0, F.col("text")).alias("text"),
            F.array_distinct(F.transform("base", lambda s: s["value"])).alias("entities"),
        )
    )
    texts = saved(
        found.where("text IS NOT NULL")
        .groupBy(F.xxhash64("text").alias("text_hash"))
        .agg(F.count("*").alias("copies"), F.first("text").alias("text"), F.first("entities").alias("entities"))
        .select("text_hash", "copies", "entities", _terms(F.col("text")).alias("terms"))
    )
    total = F.lit(float(found.count()))

    def share(both: Column, with_term: Column, with_entity: Column) -> Column:
        return (both + SMOOTHING * with_entity / total) / (with_term + SMOOTHING)

    def discloses(both: Column, with_term: Column, with_entity: Column) -> Column:
        likely = share(both, with_term, with_entity)
        return (likely >= 2.0**-OPEN_BITS) & (likely * total >= 2.0**TOLD_BITS * with_entity)

    held = texts.select("text_hash", "copies", F.explode("entities").alias("entity"))
    entities = stored(
        held.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.xxhash64(F.bit_xor("text_hash"), F.bit_xor(F.xxhash64("text_hash"))).alias("holders"),
        )
    )
    groups = saved(held.join(entities, "entity").select("text_hash", "copies", "holders", "with_entity").distinct())
    most = F.lit(entities.agg(F.max("with_entity")).first()[0] or 0)
    spoken = texts.select("text_hash", F.explode("terms").alias("term"))
    # Each task adds up its words before anything is joined, so a frequent word costs one row.
    # Words too common to disclose any entity are left out before they meet their texts.
    both_at_most = F.least("with_term", most)
    counts = stored(
        documents.select(F.explode(_terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
        .where(share(both_at_most, F.col("with_term"), both_at_most) >= 2.0**-OPEN_BITS)
        .join(spoken.select("term").distinct(), "term", "left_semi")
    )
    pairs = saved(
        spoken.join(counts, "term")
        .join(groups, "text_hash")
        .where(discloses(F.least("with_term", "with_entity"), F.col("with_term"), F.col("with_entity")))
    )
    telling = stored(
        pairs.groupBy("holders", "term", "with_term", "with_entity")
        .agg(F.sum("copies").alias("both"))
        .where(discloses(F.col("both"), F.col("with_term"), F.col("with_entity")))
        .select("holders", "term")
    )
    return pairs.join(telling, ["holders", "term"]).groupBy("text_hash").agg(F.collect_set("term").alias("terms"))


def _with_spans(documents: DataFrame) -> DataFrame:
    """row (all columns of a document), text, text_hash, base (personal data), terms (disclosing words)."""
    telling = stored(_disclosing_words(documents.select("text")).toDF("of", "words"))
    rows = documents.select(F.struct("*").alias("row"), "text")
    found = personal_data(F.col("text"))
    none = F.array().cast(f"array<{SPAN}>")
    quiet = rows.where(F.size(found) == 0).select("row", "text", none.alias("base"), none.alias("terms"))

    def is_telling(value: Column) -> Column:
        return F.array_contains("words", F.lower(value))

    terms = _apart(_matches(F.col("text"), TERM_WORD, len(KINDS), is_telling), F.col("base"))
    # A generator's result is computed once, so the patterns run once for filter and result.
    private = (
        rows.select("row", "text", F.explode(F.array(found)).alias("base"))
        .where(F.size("base") > 0)
        .join(telling, F.xxhash64("text") == F.col("of"), "left")
        .select("row", "text", "base", F.when(F.col("words").isNotNull(), terms).otherwise(none).alias("terms"))
    )
    return quiet.union(private).withColumn("text_hash", F.xxhash64("text"))


def disclosures(documents: DataFrame) -> DataFrame:
    """Personal data and disclosing words of every document.

    ``documents`` has doc_id and text. Returns a row for each of its rows: doc_id,
    text_hash, base (personal data) and terms (disclosing words), both arrays of spans.
    Null and empty texts have none. Rows with equal text get equal results.
    """
    return _with_spans(documents.select("doc_id", "text")).select("row.doc_id", "text_hash", "base", "terms")


def span_list(spans: Column) -> Column:
    """Spans as text, kind:start:end each, joined by commas."""
    names = F.array(*[F.lit(k) for k in (*KINDS, TERM)])
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
        ),
        ",",
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one.

    Spans are sorted by their starts. The text is cut into chunks first, so that a piece
    of it is found without counting characters from the start.
    """
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in (*KINDS, TERM)])

    def piece(chunks: Column, begin: Column, end: Column) -> Column:
        first = F.floor(begin / CHUNK).cast("int")
        around = F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
        return F.substring(F.array_join(around, ""), begin - first * CHUNK + 1, end - begin)

    def replaced(chunks: Column) -> Column:
        def label(x: Column) -> Column:
            s, done = x["item"], x["earlier"]
            fresh = F.concat(piece(chunks, done, s["start"]), F.element_at(names, s["kind"] + 1))
            return F.when(s["start"] >= done, fresh).otherwise("")

        labels = F.transform(_with_earlier(spans, lambda s: s["end"], F.greatest), label)
        return F.concat(F.array_join(labels, ""), piece(chunks, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text)))

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _let(chunks, replaced)).otherwise(text)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data and disclosing words masked in their texts.

    All columns and rows stay, repeated rows too. Null and empty texts stay as they are.
    """
    text = masked(F.col("text"), F.array_sort(F.concat("base", "terms"))).alias("text")
    return _with_spans(documents).select(*[text if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and disclosing words of every row of the documents table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kinds = F.transform("base", lambda s: s["kind"])
    of_kind = [
        (F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}")
        for number, kind in enumerate(KINDS)
    ]
    return disclosures(documents.select("doc_id", "text")).select(
        "doc_id",
        *of_kind,
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("base", "terms"))).alias("spans"),
    )
