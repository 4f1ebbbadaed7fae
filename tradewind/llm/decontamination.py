"""Finding benchmark passages in training documents, word substitutions tolerated.

Both sides are hashed with spaced seeds: fixed masks that read some of seven neighbouring
words and ignore the others, so that a substituted word does not spoil every hash around
it. Equal hashes give an alignment of a document with a benchmark item. Around it the two
are compared word by word, and the best stretch decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.text import stored, words

# Offsets of the words that each mask reads.
MASKS = ((0, 1, 3, 4, 6), (0, 1, 2, 4, 6))
SEED_WORDS = 1 + max(map(max, MASKS))
# An equal word counts 1, a different one DIFFERENT; a stretch that reaches LEAST is a passage,
# and so is a whole item of fewer words.
DIFFERENT = -2
LEAST = 10


def _seeds(df: DataFrame, *keys: str) -> DataFrame:
    """Every seed of the column ``words``: keys, seed, at (the number of its first word)."""
    hashed = df.select(*keys, F.transform("words", lambda w: F.xxhash64(w)).alias("_h"))

    def seed(number: int, mask: tuple[int, ...]) -> Column:
        return F.transform(
            "_h", lambda _, i: F.xxhash64(F.lit(number), *[F.get("_h", i + offset) for offset in mask])
        )

    every = F.concat(*[seed(n, mask) for n, mask in enumerate(MASKS)])
    return hashed.select(*keys, F.size("_h").alias("_n"), F.posexplode(every).alias("_at", "seed")).select(
        *keys, "seed", (F.col("_at") % F.col("_n")).alias("at")
    )


def _best_stretch(equal: Column) -> Column:
    """The best-scoring stretch of an array of booleans: score, first, last (numbers from 0)."""
    zero = F.lit(0)
    start = F.struct(*[zero.alias(x) for x in ("i", "run", "begin", "score", "first", "last")])

    def step(acc: Column, same: Column) -> Column:
        begin = F.when(acc.run > 0, acc.begin).otherwise(acc.i)
        run = F.greatest(acc.run, zero) + F.when(same, 1).otherwise(DIFFERENT)
        better = run > acc.score
        return F.struct(
            (acc.i + 1).alias("i"),
            run.alias("run"),
            begin.alias("begin"),
            F.when(better, run).otherwise(acc.score).alias("score"),
            F.when(better, begin).otherwise(acc.first).alias("first"),
            F.when(better, acc.i).otherwise(acc.last).alias("last"),
        )

    return F.aggregate(equal, start, step)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark passage in a document.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id,
    item_id, first_word and last_word (numbers of document words, from 0), score, and
    text_hash, which with doc_id names the row even where ids repeat or are null. Words are
    compared without regard to the case of A-Z. Null and empty texts hold no passage.
    Benchmark items of fewer than SEED_WORDS words are phrases that any text may hold, and
    are not looked for. Repeated rows are reported once.
    """
    items = stored(benchmark.select("item_id", words(F.col("text")).alias("words")))
    split = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words")
    )
    # Seeds that would reach past the end of an item are left out: they hash fewer words.
    long_enough = items.where(F.size("words") >= SEED_WORDS).select("item_id", "words", F.size("words").alias("n"))
    seeds = stored(
        _seeds(long_enough, "item_id", "n")
        .where(F.col("at") <= F.col("n") - SEED_WORDS)
        .select("item_id", "seed", F.col("at").alias("item_at"))
    )
    shifts = stored(
        _seeds(split, "doc_id", "text_hash")
        .join(seeds, "seed")
        .select("doc_id", "text_hash", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    aligned = (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .join(
            shifts.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}),
            F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")),
        )
        .select("doc_id", "text_hash", "item_id", "shift", words(F.col("text")).alias("doc_words"))
        .join(items, "item_id")
    )
    begin = F.greatest("shift", F.lit(0))
    most = F.size("words")
    equal = F.zip_with(
        F.slice("doc_words", begin + 1, most),
        F.slice("words", begin - F.col("shift") + 1, most),
        lambda a, b: F.coalesce(a == b, F.lit(False)),
    )
    return (
        aligned.select(
            "doc_id",
            "text_hash",
            "item_id",
            begin.alias("_begin"),
            _best_stretch(equal).alias("_best"),
            F.least(most, F.lit(LEAST)).alias("_least"),
        )
        .where(F.col("_best.score") >= F.col("_least"))
        .select(
            "doc_id",
            "item_id",
            (F.col("_begin") + F.col("_best.first")).alias("first_word"),
            (F.col("_begin") + F.col("_best.last")).alias("last_word"),
            F.col("_best.score").alias("score"),
            "text_hash",
        )
        .distinct()
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Null and empty texts stay. Repeated rows stay or go together.
    """
    found = stored(benchmark_passages(documents, benchmark).select("doc_id", "text_hash").distinct())
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return rows.join(found, same, "left_anti").select("row.*")


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return benchmark_passages(
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        spark.read.parquet(f"{tables_dir}/benchmark.parquet"),
    )
