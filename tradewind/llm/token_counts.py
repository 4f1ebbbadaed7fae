"""Exact token counts of documents of any length.

A long text is encoded in overlapping chunks, so that memory and time per call stay
bounded. Two neighbouring chunks are joined at a token boundary that both have and that
no context can move: no vocabulary entry continues past a space, so the start of a word
always begins a token. Where an overlap holds no such boundary (a text without spaces),
the overlap is widened until one is found or the chunks have become one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = (" ", "▁")  # the tokenizer writes a space as U+2581
CHUNK_CHARS = 4_000
OVERLAP_CHARS = 80


class SplicedCounter:
    """Counts the tokens of a text from overlapping chunks of it."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        ids = range(self.encoder.get_piece_size())
        pieces = [self.encoder.id_to_piece(i) for i in ids]
        self.stable = not any(SPACES[1] in p.lstrip(SPACES[1]) for p in pieces)
        # Characters that each token stands for; of a character written as bytes, the first counts.
        self.widths = np.array(
            [
                (int(p[1:-1], 16) & 0xC0 != 0x80) if self.encoder.is_byte(i) else len(p)
                for i, p in zip(ids, pieces, strict=True)
            ]
        )

    def counts(self, texts: list[str]) -> list[int]:
        limit = self.chunk + self.overlap if self.stable else float("inf")
        short = [t if len(t) <= limit else "" for t in texts]
        found = [len(x) for x in self.encoder.encode(short, num_threads=1)]
        return [n if len(t) <= limit else self._long(t) for n, t in zip(found, texts, strict=True)]

    def _starts(self, text: str, begin: int, end: int) -> np.ndarray | None:
        """Where each token of text[begin:end] starts; None if the encoder altered the text."""
        widths = self.widths[self.encoder.encode(text[begin:end])]
        added = int(widths.sum()) - (end - begin)  # 1 for the space that the encoder puts in front
        if added not in (0, 1):
            return None
        return np.maximum(begin, begin - added + np.cumsum(widths) - widths)

    def _splice(self, text: str, left: np.ndarray, right: np.ndarray, begin: int) -> int | None:
        """The first word start after begin that is a token boundary of both chunks."""
        for p in np.intersect1d(left, right).tolist():
            if p > begin and text[p] in SPACES and text[p - 1] not in SPACES:
                return p
        return None

    def _long(self, text: str) -> int:
        total, counted_to = 0, 0
        begin, end = 0, min(self.chunk, len(text))
        left, width = self._starts(text, begin, end), self.overlap
        while left is not None and end < len(text):
            following = end - width
            if following <= begin:  # no boundary in the whole chunk: make it twice as long
                end = min(len(text), end + max(self.chunk, end - begin))
                left, width = self._starts(text, begin, end), self.overlap
                continue
            stop = min(len(text), following + max(self.chunk, 2 * width))
            right = self._starts(text, following, stop)
            if right is None:
                left = None
                break
            splice = self._splice(text, left, right, following)
            if splice is None:
                width *= 2
                continue
            total += int(np.count_nonzero((left >= counted_to) & (left < splice)))
            counted_to, begin, end, left, width = splice, following, stop, right, self.overlap
        if left is None:
            return len(self.encoder.encode(text))
        return total + int(np.count_nonzero(left >= counted_to))


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of a text, as the tokenizer gives for the whole text; null counts as empty."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = SplicedCounter(model)
        for texts in batches:
            yield pd.Series(counter.counts(texts.tolist()), dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def read_model(path: str) -> bytes:
    """A tokenizer's model file, read once where the job starts and sent along with its tasks."""
    with open(path, "rb") as f:
        return f.read()


def count_document_tokens(documents: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Null and empty texts have no bytes and no tokens. Repeated rows are counted row by row.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token counts of the documents table by the 32k-piece model."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = read_model(os.path.join(folder, "piece_bpe_32k.model"))
    return count_document_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
