"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint is 64 bits; two documents are linked if theirs differ in few bits. Links
are found without comparing all pairs: fingerprints are split into segments, few enough
differing bits leave one segment almost equal, and each segment has a covering code whose
code words are the anchors. Every fingerprint goes to its nearest anchor as a resident, and
as a visitor to every anchor where a segment within the remaining distance would reside.
Only fingerprints at one anchor are compared.

Equal fingerprints are compared once, as one. What an anchor finds is passed on as links to
one fingerprint of each group, never as all pairs, and crowded anchors are dealt out in
blocks, so that neither copies nor near copies make a task large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.components import component_roots
from tradewind.llm.text import beside_own_columns, saved

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# Segments of the fingerprint as (first bit, bits). Two fingerprints that differ in at most
# MAX_BITS bits differ in at most MAX_BITS // 3 = 1 bit in one of them.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# The lowest 15 bits of a segment are covered by the perfect Hamming code of that length.
CODE_BITS = 15
CODE_CHECKS = tuple(
    sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> j & 1) for j in range(4)
)

# An anchor with more fingerprints than this is compared in blocks by several tasks.
BLOCK = 20_000
PAIRS_AT_ONCE = 2_000_000
HASHES_AT_ONCE = 65_536


def fingerprint_of(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(last), HASHES_AT_ONCE):
        spans = zip(starts[i : i + HASHES_AT_ONCE].tolist(), last[i : i + HASHES_AT_ONCE], strict=False)
        hashes = [xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(set_bits * 2 > len(last), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash column over whole texts; see fingerprint_of."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def nearest_anchors(segments: np.ndarray) -> np.ndarray:
    """The code word nearest to each segment: at most one of the covered bits changes."""
    wrong = np.zeros_like(segments)
    for j, check in enumerate(CODE_CHECKS):
        wrong |= (np.bitwise_count(segments & check).astype(np.int64) & 1) << j
    return np.where(wrong > 0, segments ^ (1 << np.maximum(wrong - 1, 0)), segments)


def _visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every anchor that a fingerprint goes to, and whether it resides there."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(dtype=np.int64)
        ids = batch["first_id"].to_numpy(dtype=np.int64)
        for number, (first, bits) in enumerate(SEGMENTS):
            own = (prints >> first) & ((1 << bits) - 1)
            flips = np.array([0, *(1 << b for b in range(bits))], dtype=np.int64)
            reached = nearest_anchors(own[:, None] ^ flips)
            home = reached[:, 0].copy()
            reached.sort(axis=1)
            new = np.ones(reached.shape, dtype=bool)
            new[:, 1:] = reached[:, 1:] != reached[:, :-1]
            row, column = np.nonzero(new)
            anchor = reached[row, column]
            yield pd.DataFrame(
                {
                    "anchor": anchor | (number << 32),
                    "resident": anchor == home[row],
                    "fingerprint": prints[row],
                    "first_id": ids[row],
                }
            )


def group_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replaces links by links of every node to the smallest of its group."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(nodes))
    while True:
        before = low.copy()
        smaller = np.minimum(low[left], low[right])
        np.minimum.at(low, left, smaller)
        np.minimum.at(low, right, smaller)
        low = low[low]
        if np.array_equal(low, before):
            moved = low != np.arange(len(nodes))
            return nodes[moved], nodes[low[moved]]


def _links(
    place: np.ndarray, resident: np.ndarray, prints: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links between residents and everything else at the same place; rows sorted by place."""
    first = np.searchsorted(place, place, side="left")
    size = np.searchsorted(place, place, side="right") - first
    homes = np.flatnonzero(resident & (size > 1))
    upto = np.cumsum(size[homes])
    found = (np.empty(0, prints.dtype), np.empty(0, prints.dtype))
    begin = 0
    while begin < len(homes):
        done = upto[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(upto, done + PAIRS_AT_ONCE, side="right")))
        rows = homes[begin:end]
        counts = size[rows]
        left = np.repeat(rows, counts)
        offset = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
        right = np.repeat(first[rows], counts) + offset
        apart = np.bitwise_count(prints[left] ^ prints[right])
        near = (apart > 0) & (apart <= max_bits)
        if near.any():
            found = group_links(
                np.concatenate((found[0], prints[left[near]])),
                np.concatenate((found[1], prints[right[near]])),
            )
        begin = end
    return found


def _compare(max_bits: int):
    """Compares the fingerprints at each place; rows arrive sorted by place."""

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
        a, b = _links(rows["place"].to_numpy(), rows["resident"].to_numpy(), prints, max_bits)
        known, where = np.unique(prints, return_index=True)
        ids = rows["first_id"].to_numpy()[where]
        return pd.DataFrame(
            {
                "a": a.view(np.int64),
                "a_id": ids[np.searchsorted(known, a)],
                "b": b.view(np.int64),
                "b_id": ids[np.searchsorted(known, b)],
            }
        )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat((waiting, batch))
            open_place = rows["place"] == rows["place"].iloc[-1]  # may go on in the next batch
            yield linked(rows[~open_place])
            waiting = rows[open_place]
        if waiting is not None:
            yield linked(waiting)

    return compare


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links that connect every two fingerprints within ``max_bits`` bits: a, b.

    ``prints`` has one row per distinct fingerprint, with the smallest id that has it
    (fingerprint, first_id); a and b are such pairs, id first. Close fingerprints are
    connected by the links, not necessarily directly. ``max_bits`` may be at most 5, so
    that one of the three segments differs in one bit at most.
    """
    if not 0 <= max_bits < 2 * len(SEGMENTS):
        raise ValueError(f"max_bits must be from 0 to {2 * len(SEGMENTS) - 1}")
    visits = prints.select("fingerprint", "first_id").mapInPandas(
        _visits, "anchor long, resident boolean, fingerprint long, first_id long"
    )
    crowded = (
        visits.groupBy("anchor")
        .count()
        .where(F.col("count") > block)
        .select("anchor", F.ceil(F.col("count") / block).alias("blocks"))
    )
    # At a crowded anchor, residents are dealt to the rows and all fingerprints to the
    # columns of a square of blocks: each resident still meets each fingerprint.
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    every = F.sequence(F.lit(0).cast("long"), blocks - 1)
    as_resident = F.when(F.col("resident"), F.transform(every, lambda i: own * blocks + i))
    dealt = F.array_distinct(
        F.concat(
            F.coalesce(as_resident, F.array().cast("array<bigint>")),
            F.transform(every, lambda i: i * blocks + own),
        )
    )
    return (
        visits.join(crowded, "anchor", "left")
        .select(F.explode(dealt).alias("_block"), "anchor", "resident", "fingerprint", "first_id")
        .select(F.xxhash64("anchor", "_block").alias("place"), "resident", "fingerprint", "first_id")
        .repartition("place")
        .sortWithinPartitions("place")
        .mapInPandas(_compare(max_bits), "a long, a_id long, b long, b_id long")
        .select(*[
            F.struct(F.col(f"{x}_id").alias("id"), F.col(x).alias("fingerprint")).alias(x)
            for x in ("a", "b")
        ])
    )


def near_duplicates(
    documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Each document's fingerprint and group: doc_id, fingerprint, component_id.

    The group is named by the smallest doc_id that links reach. Texts without words, null
    texts included, have fingerprint zero and are linked like any other. Repeated rows are
    returned as often as they occur. Rows without a doc_id take part and name no group; a
    group of such rows alone has a null component_id.
    """
    nameless = F.lit(2**63 - 1)
    prints = saved(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    distinct = saved(
        prints.groupBy("fingerprint").agg(F.coalesce(F.min("doc_id"), nameless).alias("first_id"))
    )
    roots = component_roots(fingerprint_links(distinct, max_bits)).select(
        F.col("node.fingerprint").alias("fingerprint"), F.col("root.id").alias("root_id")
    )
    groups = saved(
        distinct.join(roots, "fingerprint", "left").select(
            "fingerprint", F.nullif(F.coalesce("root_id", "first_id"), nameless).alias("component_id")
        )
    )
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The documents without near copies: of each group, the smallest doc_id stays.

    All columns stay. Of rows that share a doc_id one stays. Rows without a doc_id, which no
    group can refer to, stay unless their texts are equal.
    """
    groups = near_duplicates(documents, shingle, max_bits)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    nameless = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))

    def one_each(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_nameless", nameless).dropDuplicates(["doc_id", "_nameless"]).select(*rows.columns)

    return beside_own_columns(documents, lambda rows: one_each(rows.join(copies, "doc_id", "left_anti").select(*rows.columns)))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of the documents table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
