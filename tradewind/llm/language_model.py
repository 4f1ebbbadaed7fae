"""Scoring documents with a gated recurrent language model.

The model predicts each word of a text from all words before it. Its output is factored:
P(word) = P(class | words so far) x P(word | class). Classes group words by their ending.
A gated recurrent unit gives the first factor, trained by truncated backpropagation. A few
documents give it weights to start from; then the whole training corpus is dealt to blocks,
each block trains a copy of it, and the copies are averaged. The classes and the second factor,
like the vocabulary, come from the word counts of the whole training corpus.

Documents are scored whole: many at a time, one word per step, in windows that hand their
states on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradewind.llm.text import beside_own_columns, saved, words

CLASSES = 96
HIDDEN = 24
WINDOW = 24
# Documents that give the weights which all copies start from.
START_DOCUMENTS = 600
EPOCHS = 4
# All training documents train the copies, in blocks of about so many, read so many side by side.
BLOCK_DOCUMENTS = 1500
BLOCK_LANES = 256
# The most frequent words are looked up where texts are read; the rest are joined by Spark.
FREQUENT = 200_000
END = "\n"  # stands for the end of a text; no word contains it
TEXTS_AT_ONCE = 512
TRAILING = ".,;:!?|%&$*#"  # not counted as a word's ending


def tokens(text: str | None) -> list[str]:
    """Words with A-Z in lower case, then the end."""
    return [w.decode() for w in (text or "").encode().lower().split()] + [END]


def ending(word: str) -> str:
    """The last two letters or signs of a word, trailing punctuation aside."""
    return (word.rstrip(TRAILING) or word)[-2:] if word != END else END


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class RecurrentModel:
    """A gated recurrent unit over word classes; class 0 takes every rare ending.

    ``inward`` has a row per class: what the class adds to update gate, reset gate and
    candidate state. One more row stands for the beginning of a text.
    """

    classes: dict[str, int]
    inward: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    outward: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.inward, self.gates, self.candidate, self.outward, self.bias]

    def step(self, state: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state from the last one and the class read before; gates come along."""
        size = state.shape[1]
        given = self.inward[before]
        both = _sigmoid(given[:, : 2 * size] + state @ self.gates)
        update, reset = both[:, :size], both[:, size:]
        fresh = np.tanh(given[:, 2 * size :] + (reset * state) @ self.candidate)
        return state + update * (fresh - state), update, reset, fresh

    def probabilities(self, state: np.ndarray) -> np.ndarray:
        """P(class) for every state."""
        raw = state @ self.outward + self.bias
        np.exp(raw - raw.max(axis=1, keepdims=True), out=raw)
        raw /= raw.sum(axis=1, keepdims=True)
        return raw

    def log_probabilities(self, state: np.ndarray) -> np.ndarray:
        """Natural logarithm of P(class) for every state."""
        raw = state @ self.outward + self.bias
        raw -= raw.max(axis=1, keepdims=True)
        return raw - np.log(np.exp(raw).sum(axis=1, keepdims=True))

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 P(classes) of whole texts, each given as its classes in order."""
        total = np.zeros(len(texts))
        order = np.argsort([-len(t) for t in texts], kind="stable")
        for part in range(0, len(order), TEXTS_AT_ONCE):
            chosen = order[part : part + TEXTS_AT_ONCE]
            lengths = np.array([len(texts[i]) for i in chosen])
            flat = np.concatenate([texts[i] for i in chosen])
            begin = np.cumsum(lengths) - lengths
            state = np.zeros((len(chosen), self.candidate.shape[0]), np.float32)
            before = np.full(len(chosen), len(self.inward) - 1)
            sums = np.zeros(len(chosen))
            for first in range(0, int(lengths[0]), WINDOW):
                # One window: states go on where the last one ended, texts that are over drop out.
                for at in range(first, min(first + WINDOW, int(lengths[0]))):
                    open_texts = int(np.searchsorted(-lengths, -at, side="left"))
                    state = self.step(state[:open_texts], before[:open_texts])[0]
                    before = flat[begin[:open_texts] + at]
                    sums[:open_texts] += self.log_probabilities(state)[np.arange(open_texts), before]
            total[chosen] = sums / np.log(10)
        return total


def _gradients(model: RecurrentModel, classes: np.ndarray, before: np.ndarray, state: np.ndarray):
    """Gradients over one window (steps x lanes), backpropagation ending where it began.

    After the end of a text the next one begins with an empty state, as when it is scored.
    """
    seen, (steps, width) = [], classes.shape
    end = model.classes.get(END, -1)
    for t in range(steps):
        over = before == end
        last = np.where(over[:, None], np.float32(0), state)
        before = np.where(over, len(model.inward) - 1, before)
        state, update, reset, fresh = model.step(last, before)
        seen.append((last, before, update, reset, fresh, state, over))
        before = classes[t]
    # What needs no order is worked out for the whole window at once.
    lasts, given, _, resets, _, states, _ = (np.concatenate(part) for part in zip(*seen, strict=True))
    error = model.probabilities(states)
    error[np.arange(classes.size), classes.ravel()] -= 1
    error /= classes.size
    outward = error @ model.outward.T
    inward = np.empty((classes.size, model.inward.shape[1]), outward.dtype)
    size = state.shape[1]
    back = np.zeros_like(state)
    for t in range(steps - 1, -1, -1):
        last, _, update, reset, fresh, _, over = seen[t]
        rows = slice(t * width, (t + 1) * width)
        back = back + outward[rows]
        to_fresh = back * update * (1 - fresh**2)
        through = to_fresh @ model.candidate.T
        inward[rows, :size] = back * (fresh - last) * update * (1 - update)
        inward[rows, size : 2 * size] = through * last * reset * (1 - reset)
        inward[rows, 2 * size :] = to_fresh
        back = back * (1 - update) + through * reset + inward[rows, : 2 * size] @ model.gates.T
        back[over] = 0
    read = (np.arange(len(model.inward))[:, None] == given).astype(inward.dtype)
    grads = [
        read @ inward,
        lasts.T @ inward[:, : 2 * size],
        (resets * lasts).T @ inward[:, 2 * size :],
        states.T @ error,
        error.sum(axis=0),
    ]
    return grads, state, before


def new_model(texts: list[list[str]], seed: int = 7, endings: list[str] | None = None) -> RecurrentModel:
    """An untrained model with the most frequent ``endings`` as classes; by default, those of the texts."""
    if endings is None:
        names, counts = np.unique([ending(w) for text in texts for w in text] or [END], return_counts=True)
        endings = list(names[np.argsort(-counts, kind="stable")])
    frequent = [n for n in endings if n != END][: CLASSES - 2]
    draw = np.random.default_rng(seed)
    shapes = [(CLASSES + 1, 3 * HIDDEN), (HIDDEN, 2 * HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, CLASSES)]
    weights = [draw.normal(0, 0.2, shape).astype(np.float32) for shape in shapes]
    classes = {str(name): i + 1 for i, name in enumerate([END, *frequent])}
    return RecurrentModel(classes, *weights, np.zeros(CLASSES, np.float32))


def train(
    model: RecurrentModel, texts: list[list[str]], epochs: int = EPOCHS, lanes: int = 64, rate: float = 0.01
) -> RecurrentModel:
    """The model, trained on texts given as tokens; they are read side by side in ``lanes``."""
    stream = np.array([model.classes.get(ending(w), 0) for text in texts for w in text], dtype=np.int64)
    return train_on_classes(model, stream, epochs, lanes, rate)


def train_on_classes(model: RecurrentModel, stream: np.ndarray, epochs: int, lanes: int, rate: float) -> RecurrentModel:
    """The model, trained on the classes of texts that follow one another."""
    lanes = min(lanes, max(1, len(stream) // WINDOW))
    width = len(stream) // lanes
    if width < 2:
        return model
    stream = stream[: width * lanes].reshape(lanes, width).T
    first = [np.zeros_like(p) for p in model.parameters()]
    second = [np.zeros_like(p) for p in model.parameters()]
    updates = 0
    for epoch in range(epochs):
        state = np.zeros((lanes, HIDDEN), np.float32)
        before = np.full(lanes, CLASSES)
        for at in range(0, width, WINDOW):
            grads, state, before = _gradients(model, stream[at : at + WINDOW], before, state)
            updates += 1
            pace = rate * 0.5**epoch
            for p, g, m, v in zip(model.parameters(), grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9**updates)) / (np.sqrt(v / (1 - 0.99**updates)) + 1e-8)
    return model


def first_texts(training: DataFrame) -> list[list[str]]:
    """Tokens of the START_DOCUMENTS texts that come first by a hash of their ids."""
    picked = training.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(START_DOCUMENTS)
    return [tokens(row.text) for row in picked.select("text").collect()]


class WordClasses(dict):
    """The class of each word, looked up by its ending once."""

    def __init__(self, classes: dict[str, int]):
        self.classes = classes

    def __missing__(self, word: bytes) -> int:
        self[word] = found = self.classes.get(ending(word.decode()), 0)
        return found


def average_of_copies(model: RecurrentModel, training: DataFrame) -> RecurrentModel:
    """The mean of copies trained on blocks of documents, weighed by their words.

    Every training document takes part, with its whole text. A token is dealt as one byte, its class.
    """
    blocks = F.lit(max(1, training.count() // BLOCK_DOCUMENTS))
    shapes = [p.shape for p in model.parameters()]

    @F.pandas_udf("binary")
    def classes(texts: pd.Series) -> pd.Series:
        of_word = WordClasses(model.classes)
        return texts.map(lambda t: bytes(of_word[w] for w in [*(t or "").encode().lower().split(), END.encode()]))

    def copy(rows: pd.DataFrame) -> pd.DataFrame:
        stream = np.frombuffer(b"".join(rows.sort_values("order")["classes"]), dtype=np.uint8).astype(np.int64)
        own = RecurrentModel(model.classes, *[p.copy() for p in model.parameters()])
        train_on_classes(own, stream, epochs=1, lanes=BLOCK_LANES, rate=0.002)
        weight = float(len(stream))
        flat = np.concatenate([p.ravel() for p in own.parameters()]).astype(np.float64)
        return pd.DataFrame({"at": np.arange(len(flat)), "total": flat * weight, "weight": weight})

    sums = (
        training.select(F.xxhash64("doc_id", "text").alias("order"), classes("text").alias("classes"))
        .groupBy(F.pmod("order", blocks).alias("block"))
        .applyInPandas(copy, "at int, total double, weight double")
        .groupBy("at")
        .agg(F.sum("total") / F.sum("weight"))
    )
    means = np.array([r[1] for r in sorted(sums.collect())], dtype=np.float32)
    if not len(means):
        return model
    ends = np.cumsum([np.prod(shape) for shape in shapes])[:-1]
    return RecurrentModel(model.classes, *[m.reshape(s) for m, s in zip(np.split(means, ends), shapes, strict=True)])


def word_counts(training: DataFrame) -> DataFrame:
    """How often every word and the end occur in all training texts: word, count."""
    every = F.concat(words(F.col("text")), F.array(F.lit(END)))
    return training.select(F.explode(every).alias("word")).groupBy("word").count()


def frequent_endings(counts: DataFrame) -> list[str]:
    """The most frequent endings of all counted words, as many as there can be classes."""
    by_ending = counts.where(F.col("word") != END).groupBy(_ending("word").alias("ending")).agg(F.sum("count").alias("n"))
    return [r.ending for r in by_ending.orderBy(F.desc("n"), "ending").limit(CLASSES - 2).collect()]


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The words from some count up, as many as ``most`` allows: word, count.

    The limit comes from a histogram of the counts, so that no task or driver sorts words.
    """
    level = F.floor(F.log2("count") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*"), F.min("count")).collect()
    room, least = most, None
    for _, held, lowest in sorted(levels, key=lambda r: -r[0]):
        room -= held
        if room < 0:
            break
        least = lowest
    return counts.where(F.col("count") >= F.lit(least).cast("long"))


def _ending(word: str) -> Column:
    """The same as ending()."""
    bare = F.expr(f"trim(TRAILING '{TRAILING}' FROM {word})")
    return F.when(F.col(word) == END, END).otherwise(F.right(F.when(bare == "", F.col(word)).otherwise(bare), F.lit(2)))


@dataclass
class Reader:
    """What tasks need to read a text: the model, the frequent words and the size of each class."""

    model: RecurrentModel
    known: dict[bytes, int]
    log_count: np.ndarray
    class_of: np.ndarray
    class_log: np.ndarray

    def read(self, text: str | None) -> tuple[np.ndarray, float, float, int, list[int]]:
        """A text's classes, two sums over its words, how many are frequent, and the hashes of the rest."""
        read = [*(text or "").encode().lower().split(), END.encode()]
        number = np.array([self.known.get(w, -1) for w in read], dtype=np.int32)
        frequent = number >= 0
        classes = self.class_of[number]
        others = np.flatnonzero(~frequent)
        classes[others] = [self.model.classes.get(ending(read[i].decode()), 0) for i in others]
        hashes = [xxhash.xxh64_intdigest(read[i], 42) for i in others]
        return (
            classes,
            float(self.log_count[number[frequent]].sum()),
            float(self.class_log[classes].sum()),
            int(frequent.sum()),
            [h - 2**64 if h >= 2**63 else h for h in hashes],
        )


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log-likelihoods of documents: each row of ``documents`` (doc_id, text, ...) and its scores.

    Added: n_tokens (words and one end), n_known (tokens that occur in training), train_tokens,
    base_score (log10 probability by word frequency alone, one added to each count and one
    word for all unknown ones) and score (log10 probability by the model). Columns of these names
    that ``documents`` has already are replaced. Null texts count as empty and have one
    token, the end. Without training texts every word is unknown.
    """
    own = documents.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return beside_own_columns(own, lambda rows: _scored(rows, training))


def _scored(documents: DataFrame, training: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    counts = saved(word_counts(training))
    texts = first_texts(training)
    start = train(new_model(texts, endings=frequent_endings(counts)), texts)
    model = average_of_copies(start, training)
    named = F.when(_ending("word").isin(*model.classes), _ending("word"))
    of_class = counts.groupBy(named.alias("ending")).agg(F.sum("count"), F.count("*")).collect()
    size = np.ones(CLASSES)
    for name, occurrences, distinct in of_class:
        size[model.classes.get(name, 0)] += occurrences + distinct
    total, vocabulary = sum(r[1] for r in of_class), sum(r[2] for r in of_class)

    top = frequent_words(counts).collect()
    classes = np.array([model.classes.get(ending(r["word"]), 0) for r in top] + [0], dtype=np.uint8)
    log_count = np.array([np.log10(r["count"] + 1) for r in top] + [0.0])
    known = {r["word"].encode(): i for i, r in enumerate(top)}
    shared = spark.sparkContext.broadcast(Reader(model, known, log_count, classes, np.log10(size)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = shared.value
        for batch in batches:
            read = [reader.read(t) for t in batch["text"]]
            texts, logs, class_logs, frequent, rare = zip(*read, strict=True) if read else [()] * 5
            yield batch.drop(columns="text").assign(
                _class_score=reader.model.score(list(texts)) - np.array(class_logs),
                _logs=logs,
                n_tokens=[len(t) for t in texts],
                n_known=frequent,
                _rare=rare,
            )

    added = "_class_score double, _logs double, n_tokens long, n_known long, _rare array<long>"
    numbered = documents.withColumn("_row", F.monotonically_increasing_id())
    kept = numbered.drop("text")
    scored = saved(
        numbered.select(*kept.columns, "text").mapInPandas(
            read, StructType([*kept.schema.fields, *StructType.fromDDL(added).fields])
        )
    )
    hashed = saved(counts.select(F.xxhash64("word").alias("_word"), "count"))
    rare = (
        scored.select("_row", F.explode("_rare").alias("_word"))
        .join(hashed, "_word")
        .groupBy("_row")
        .agg(F.sum(F.log10(F.col("count") + 1)).alias("_rare_logs"), F.count("*").alias("_rare_known"))
    )
    logs = F.col("_logs") + F.coalesce("_rare_logs", F.lit(0.0))
    return (
        scored.join(rare, "_row", "left")
        .withColumn("n_known", F.col("n_known") + F.coalesce("_rare_known", F.lit(0)))
        .withColumn("train_tokens", F.lit(total).cast("long"))
        .withColumn("base_score", logs - F.col("n_tokens") * float(np.log10(total + vocabulary + 1)))
        .withColumn("score", logs + F.col("_class_score"))
        .drop("_row", "_class_score", "_logs", "_rare", "_rare_logs", "_rare_known")
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the documents table; a seventh of the documents is held out of learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out"),
        "text",
    )
    return score_documents(documents, documents.where("NOT held_out"))
