"""Language identification by cross-parsing.

For every language a suffix automaton is built over a sample of labelled text. It knows
every substring of the sample. A text is parsed greedily into the longest phrases that occur
in the sample: the fewer phrases a text needs, the more it looks like the language.

Automata are walked for many blocks of text at once, one letter per step, as table lookups
over numpy arrays. Texts are read whole, in blocks of BLOCK bytes; a phrase ends where its
block does, which adds the same to every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.text import beside_own_columns

# Per language, the sample is cut at so many bytes and taken from at most so many documents.
SAMPLE_BYTES = 24_000
SAMPLE_DOCUMENTS = 100
BLOCK = 256
BLOCKS_AT_ONCE = 8_192
UNKNOWN = "und"

# Bytes as the automata see them: letters in lower case, and one sign for all that parts words.
# Bytes from 128 up belong to letters in UTF-8 text, or nearly always do.
SIGNS = np.full(256, ord(" "), dtype=np.uint8)
SIGNS[128:] = np.arange(128, 256)
for letter in range(ord("a"), ord("z") + 1):
    SIGNS[[letter, letter - 32]] = letter


def signs_of(text: str) -> np.ndarray:
    """A text's signs, runs of separators as one."""
    signs = SIGNS[np.frombuffer(text.encode(), dtype=np.uint8)]
    parted = signs == ord(" ")
    return signs[~(parted & np.concatenate(([False], parted[:-1])))]


def suffix_automaton(signs: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for sign in signs:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state != -1 and sign not in moves[state]:
            moves[state][sign] = new
            state = link[state]
        if state != -1:
            follower = moves[state][sign]
            if length[follower] == length[state] + 1:
                link[new] = follower
            else:
                clone = len(moves)
                moves.append(dict(moves[follower]))
                link.append(link[follower])
                length.append(length[state] + 1)
                while state != -1 and moves[state].get(sign) == follower:
                    moves[state][sign] = clone
                    state = link[state]
                link[follower] = link[new] = clone
        last = new
    return moves


@dataclass
class LanguageModel:
    """The automata of all languages as one table.

    ``table[state + code]`` is the next state, and its sign bit tells that a phrase ended.
    States are multiples of the number of codes; every language begins at its own start.
    """

    names: list[str]
    codes: np.ndarray
    table: np.ndarray
    starts: np.ndarray

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases that each text needs in each language, and its length in signs (last column)."""
        coded = [self.codes[signs_of(t)] for t in texts]
        sizes = np.array([len(c) for c in coded], dtype=np.int64)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        needed = np.zeros((len(texts), len(self.names) + 1))
        needed[:, -1] = sizes
        flat = np.concatenate(coded) if coded else np.empty(0, np.uint8)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begin = np.repeat(np.cumsum(sizes) - sizes, blocks) + number * BLOCK
        width = np.minimum(BLOCK, np.repeat(sizes, blocks) - number * BLOCK)
        order = np.argsort(-width, kind="stable")
        for part in range(0, len(order), BLOCKS_AT_ONCE):
            chosen = order[part : part + BLOCKS_AT_ONCE]
            count = self._walk(flat, begin[chosen], width[chosen])
            np.add.at(needed[:, :-1], owner[chosen], count)
        return needed

    def _walk(self, flat: np.ndarray, begin: np.ndarray, width: np.ndarray) -> np.ndarray:
        """Phrases of blocks, the longest block first, in each language."""
        state = np.repeat(self.starts[None, :], len(begin), axis=0)
        ended = np.ones(state.shape, dtype=np.int32)  # the last phrase of a block is open
        active = np.searchsorted(-width, -np.arange(int(width.max(initial=0))), side="left")
        for step, rows in enumerate(active.tolist()):
            code = flat[begin[:rows] + step]
            moved = self.table[state[:rows] + code[:, None]]
            ended[:rows] += moved < 0
            state[:rows] = moved & 0x7FFFFFFF
        return ended


def build_model(samples: dict[str, str]) -> LanguageModel:
    """The model from one sample text per language."""
    signs = {name: signs_of(text) for name, text in sorted(samples.items())}
    known = np.unique(np.concatenate([*signs.values(), np.array([ord(" ")], np.uint8)]))
    codes = np.zeros(256, dtype=np.uint8)  # code 0 is any sign that no sample has
    codes[known] = np.arange(1, len(known) + 1)
    width = len(known) + 1
    tables, starts, base = [], [], 0
    for own in signs.values():
        moves = suffix_automaton(codes[own].tolist())
        start = base * width
        first = np.full(width, start, dtype=np.int64)
        for code, to in moves[0].items():
            first[code] = (base + to) * width
        # Where the automaton has no way on, the phrase ends and the sign begins the next.
        table = np.tile(first | -(2**31), (len(moves), 1))
        for state, ways in enumerate(moves):
            for code, to in ways.items():
                table[state, code] = (base + to) * width
        tables.append(table.astype(np.int32))
        starts.append(start)
        base += len(moves)
    return LanguageModel(list(signs), codes, np.concatenate(tables).ravel(), np.array(starts, np.int32))


def labelled_samples(labelled: DataFrame) -> dict[str, str]:
    """A bounded sample of text for every language of labelled rows (doc_id, text, lang).

    Documents are picked by a hash of their ids; only their texts are moved.
    """
    picked = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL")
        .select("lang", "doc_id", F.xxhash64("doc_id").alias("_order"))
        .withColumn("_rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY _order, doc_id)"))
        .where(F.col("_rank") <= SAMPLE_DOCUMENTS)
        .select("lang", "doc_id", "_rank")
    )
    rows = (
        labelled.select("lang", "doc_id", F.substring("text", 1, SAMPLE_BYTES).alias("text"))
        .join(F.broadcast(picked), ["lang", "doc_id"])  # SAMPLE_DOCUMENTS per language at most
        .orderBy("lang", "_rank", "text")
        .toPandas()
    )
    samples: dict[str, str] = {}
    for lang, text in zip(rows["lang"], rows["text"], strict=True):
        room = SAMPLE_BYTES - len(samples.get(lang, ""))
        if room > 0:
            samples[lang] = f"{samples.get(lang, '')} {text[: max(room, 0)]}"
    return samples


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Language and score of a text; the score is the lead of the best language over the next.

    The lead is the share of the second-best parse that the best one saves, from 0 to 1.
    Null texts and texts without a letter are UNKNOWN with score 0, as is every text if no
    language has been learned. Of equal languages the first by name wins.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for texts in batches:
            needed = own.phrases(texts.fillna("").tolist())[:, :-1]
            best = needed.argmin(axis=1)
            ranked = np.sort(needed, axis=1)
            second = ranked[:, 1] if ranked.shape[1] > 1 else ranked[:, 0] * 2
            lead = 1 - ranked[:, 0] / np.maximum(second, 1)
            yield pd.DataFrame({"lang_pred": [own.names[i] for i in best], "score": np.clip(lead, 0, 1)})

    return predict(text)


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds lang_pred and score to documents (doc_id, text), learning from labelled rows.

    Columns of these names that ``documents`` has already are replaced. See
    predicted_language for texts without letters. Every row is returned, repeats too.
    """
    return beside_own_columns(documents.drop("lang_pred", "score"), lambda df: _identified(df, labelled))


def _identified(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    samples = labelled_samples(labelled)
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not samples:
        return documents.select("*", nothing.alias("_p")).select("*", "_p.*").drop("_p")
    model = build_model(samples)
    guess = predicted_language(F.col("text"), model)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        documents.withColumn("_p", guess)
        .withColumn("_p", F.when(lettered, F.col("_p")).otherwise(nothing))
        .select("*", "_p.*")
        .drop("_p")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the documents table; a quarter of the documents is held out of learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    )
    return identify_languages(
        documents.select("doc_id", "held_out", "text"),
        documents.where("NOT held_out").select("doc_id", "text", "lang"),
    ).select("doc_id", "held_out", "lang_pred", "score")
