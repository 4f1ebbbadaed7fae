"""Near-duplicate documents by word shingles: an inverted join of MinHash signatures.

Two documents are linked if their sets of word shingles are similar enough. A signature
has COORDINATES values, each made of GROUPED minima, so two documents agree in a coordinate
with the probability similarity ** GROUPED: often for near copies, hardly ever for others.
Documents are posted under their coordinate-value pairs. Linked documents agree in MATCHES
coordinates or more, except for about one link in 50 million at a similarity of exactly
0.8, so they meet in one of the first COORDINATES - MATCHES + 1; only this prefix is
posted, and the other lists are skipped. Every link is confirmed on the full sets.

Neither copies nor near copies are expanded into all pairs. Equal sets are one node. In each
posting list all nodes are first compared with a single one, which joins most near copies.
Only lists that still hold several components are then compared in full, in blocks of
bounded size, and there only across components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.components import component_roots
from tradewind.llm.simhash import group_links
from tradewind.llm.text import saved

SHINGLE_WORDS = 2
SIMILARITY_PERCENT = 80

COORDINATES = 40
GROUPED = 4
MATCHES = 2

# A block of a posting list has at most about so many nodes, and so many shingles in them.
BLOCK_NODES = 2_000
BLOCK_SHINGLES = 2_000_000
SHINGLES_AT_ONCE = 4_096

# Odd multipliers: one mixes word hashes into a shingle's, the others order the shingles.
MIX = np.uint64(xxhash.xxh64_intdigest(b"shingle") | 1)
ORDERS = np.array(
    [xxhash.xxh64_intdigest(b"order %d" % i) | 1 for i in range(COORDINATES * GROUPED)], dtype=np.uint64
)


def shingles_of(text: str | None, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's different word shingles, in ascending order.

    A-Z count as a-z. A text of fewer words has one shingle, all its words; a text without
    words, or null, has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64)
    length = min(shingle, len(words))
    mixed = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for i in range(length):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX + hashes[i : i + len(mixed)]
    return np.unique(mixed * MIX ^ (mixed >> np.uint64(29)))


def signature_of(shingles: np.ndarray) -> np.ndarray:
    """The coordinates of a set of shingles; the set must not be empty."""
    minima = np.full(len(ORDERS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), SHINGLES_AT_ONCE):
        minima = np.minimum(minima, (shingles[i : i + SHINGLES_AT_ONCE] * ORDERS[:, None]).min(axis=1))
    value = np.zeros(COORDINATES, dtype=np.uint64)
    for column in minima.reshape(COORDINATES, GROUPED).T:
        value = (value ^ (value >> np.uint64(31))) * MIX + column
    return value.view(np.int64)


def _described(text: Column, shingle: int) -> Column:
    """A text's number of shingles, the id of their set and its signature (null without shingles)."""

    @F.pandas_udf("n_shingles long, set_id long, signature array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own = shingles_of(text, shingle)
            if len(own):
                set_id = np.uint64(xxhash.xxh64_intdigest(own.tobytes())).view(np.int64)
                rows.append((len(own), set_id, signature_of(own)))
            else:
                rows.append((0, 0, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "signature"])

    return describe(text)


def _shingle_set(text: Column, shingle: int) -> Column:
    @F.pandas_udf("array<long>")
    def shingle_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles_of(t, shingle).view(np.int64) for t in texts])

    return shingle_set(text)


def _are_linked(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets have an intersection of at least ``percent`` percent of their union."""

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        results = []
        for x, y in zip(left, right, strict=True):
            both = len(np.intersect1d(x, y, assume_unique=True))
            results.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(results, dtype=bool)

    return linked(a, b)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of every set on the left with every set on the right."""
    sizes = [len(s) for s in (*left, *right)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, shingle, count = np.unique(np.concatenate((*left, *right)), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    keep = shared[shingle]
    owner, shingle = owner[keep], column[shingle[keep]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    both = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, int(shared.sum()), SHINGLES_AT_ONCE):
        begin, end = np.searchsorted(shingle, (first, first + SHINGLES_AT_ONCE))
        holds = np.zeros((len(sizes), SHINGLES_AT_ONCE), dtype=np.float32)
        holds[owner[begin:end], shingle[begin:end] - first] = 1
        both += holds[: len(left)] @ holds[len(left) :].T
    return both.astype(np.int64)


def _compare(percent: int):
    """Links across components in one block of a posting list, or between two blocks of it."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        left = rows if low == high else rows[rows["block"] == low]
        right = rows if low == high else rows[rows["block"] == high]
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        both = overlaps(left["shingles"].tolist(), right["shingles"].tolist())
        union = left["n_shingles"].to_numpy()[:, None] + right["n_shingles"].to_numpy() - both
        apart = left["component"].to_numpy()[:, None] != right["component"].to_numpy()
        i, j = np.nonzero(apart & (100 * both >= percent * union))
        a, b = group_links(left["set_id"].to_numpy()[i], right["set_id"].to_numpy()[j])
        return pd.DataFrame({"a": a, "b": b})

    return compare


def _meetings(nodes: DataFrame) -> DataFrame:
    """Posting lists of two nodes or more: key (coordinate and value), set_id, first (smallest node), nodes."""
    prefix = F.slice("signature", 1, COORDINATES - MATCHES + 1)
    keys = F.transform(prefix, lambda value, i: F.xxhash64(i, value))
    postings = nodes.select("set_id", F.explode(keys).alias("key"))
    lists = postings.groupBy("key").agg(F.min("set_id").alias("first"), F.count("*").alias("nodes"))
    return postings.join(lists.where("nodes > 1"), "key")


def _shingles(documents: DataFrame, nodes: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """The full sets of the wanted nodes, each read from the first document that has it."""
    first = nodes.join(wanted, "set_id", "left_semi").select("first_id", "text_hash", "set_id")
    return (
        documents.join(first, ["first_id", "text_hash"])
        .dropDuplicates(["set_id"])
        .select("set_id", _shingle_set(F.col("text"), shingle).alias("shingles"))
    )


def _links_to_first(
    documents: DataFrame, nodes: DataFrame, meetings: DataFrame, shingle: int, percent: int
) -> DataFrame:
    """Links found by comparing the nodes of each posting list with the first of them: a, b."""
    met = meetings.where("set_id != first").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct()
    signed = nodes.select("set_id", "signature")
    matches = F.size(F.filter(F.zip_with("_a.signature", "_b.signature", lambda x, y: x == y), lambda same: same))
    pairs = saved(
        met.join(signed.alias("_a"), F.col("a") == F.col("_a.set_id"))
        .join(signed.alias("_b"), F.col("b") == F.col("_b.set_id"))
        .where(matches >= MATCHES)
        .select("a", "b")
    )
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = saved(_shingles(documents, nodes, wanted, shingle))
    return (
        pairs.join(sets.toDF("a", "_x"), "a")
        .join(sets.toDF("b", "_y"), "b")
        .where(_are_linked(F.col("_x"), F.col("_y"), percent))
        .select("a", "b")
    )


def _links_across(
    documents: DataFrame,
    nodes: DataFrame,
    meetings: DataFrame,
    roots: DataFrame,
    shingle: int,
    percent: int,
    block_nodes: int,
) -> DataFrame:
    """Links between nodes of different components that share a posting list: a, b.

    ``roots`` has the components so far. Lists of two nodes have been compared already.
    """
    placed = saved(
        meetings.where("nodes > 2")
        .join(nodes.select("set_id", "n_shingles"), "set_id")
        .join(roots.toDF("set_id", "root"), "set_id", "left")
        .select("key", "set_id", "n_shingles", F.coalesce("root", "set_id").alias("component"))
    )
    blocks = F.greatest(F.ceil(F.count("*") / block_nodes), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    mixed = (
        placed.groupBy("key")
        .agg(F.min("component").alias("_low"), F.max("component").alias("_high"), blocks.alias("_blocks"))
        .where("_low < _high")
        .select("key", "_blocks")
    )
    members = saved(placed.join(mixed, "key").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("_blocks"))))
    sets = _shingles(documents, nodes, members.select("set_id").distinct(), shingle)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    return (
        members.withColumn("_other", other)
        .withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .drop("_blocks", "_other")
        .join(sets, "set_id")
        .groupBy("key", "low", "high")
        .applyInPandas(_compare(percent), "a long, b long")
    )


def shingle_duplicates(
    documents: DataFrame,
    shingle: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Each document's number of different shingles and its group: doc_id, n_shingles, component_id.

    The group is named by the smallest doc_id that links reach. Documents are linked if
    their shingle sets share at least ``percent`` percent (80 or more) of their union. Texts
    without words, null texts included, are linked with nothing. Repeated rows are returned
    as often as they occur. Rows without a doc_id take part and name no group; a group of
    such rows alone has a null component_id. Sets are told apart by 64-bit hashes, of
    which two clash once in some billion different texts.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    nameless = F.lit(2**63 - 1)
    texts = documents.select(
        "doc_id", F.coalesce("doc_id", nameless).alias("first_id"), F.xxhash64("text").alias("text_hash"), "text"
    )
    described = saved(
        texts.withColumn("_d", _described(F.col("text"), shingle)).select("doc_id", "first_id", "text_hash", "_d.*")
    )
    first = F.min(F.struct("first_id", "text_hash", "n_shingles", "signature")).alias("_first")
    nodes = saved(described.where("n_shingles > 0").groupBy("set_id").agg(first).select("set_id", "_first.*"))

    meetings = saved(_meetings(nodes))
    roots = component_roots(_links_to_first(texts, nodes, meetings, shingle, percent))
    across = _links_across(texts, nodes, meetings, roots, shingle, percent, block_nodes)
    roots = component_roots(roots.toDF("a", "b").union(across))

    placed = saved(
        nodes.join(roots, F.col("set_id") == F.col("node"), "left").select(
            "set_id", "first_id", F.coalesce("root", "set_id").alias("root")
        )
    )
    names = placed.groupBy("root").agg(F.nullif(F.min("first_id"), nameless).alias("component_id"))
    groups = placed.join(names, "root").select("set_id", "component_id")
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (
        described.where("n_shingles > 0").join(groups, "set_id").select("doc_id", "n_shingles", "component_id").union(alone)
    )


def shingle_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every row of the documents table, and whether it is kept."""
    groups = shingle_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
