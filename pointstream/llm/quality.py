"""Text quality: logistic regression over hashed word n-grams, trained with FTRL updates."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointstream.session import small_python_batches

# A model has 2**20 weights (4 MB), whatever the corpus holds.
BITS = 20
# Labelled rows a model is fitted on at most: those with the smallest hash of their id.
TRAINING_ROWS = 8192
EPOCHS = 3
KEEP_SCORE = 0.7
# Words whose hashes a worker remembers before it starts afresh.
KNOWN_WORDS = 200_000
TOKEN = re.compile(r"\w+|[^\w\s]+")


class WordHashes(dict):
    """CRC-32 of words, remembered for the many that come again."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word.encode())
        return value


def feature_numbers(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Feature numbers of a text's words and word pairs, repeats included.

    A word is a run of letters and digits or a run of punctuation, in lower case.
    A word that repeats the last one, or the one before it, also counts as one
    of two features of their own, whichever word it is.
    """
    words = np.array([hashes[w] for w in TOKEN.findall((text or "").lower())], dtype=np.uint64)
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = np.concatenate([words * np.uint64(0x9E3779B97F4A7C15), pairs]) >> np.uint64(64 - BITS)
    again = [np.full(np.count_nonzero(words[gap:] == words[:-gap]), gap) for gap in (1, 2)]
    return np.concatenate([mixed.astype(np.int64), *again])


class FtrlRegression:
    """Logistic regression with per-weight follow-the-regularised-leader updates."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        step = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / step)

    def update(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """Learns from one row, given as its sparse features."""
        w = self.weights(at)
        gradient = (probability(w @ values) - label) * values
        sigma = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - sigma * w
        self.n[at] += gradient**2


def probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def sparse_row(at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features with their counts over the root of the text's total, and a constant one."""
    return np.append(at, 1 << BITS), np.append(counts.astype(float) / np.sqrt(max(1, counts.sum())), 1.0)


def fit_quality_model(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of a model of ``labels.quality`` (0 or 1) from the texts of ``docs``.

    Both tables have ``doc_id``. At most ``training_rows`` labelled rows are
    used, chosen by a hash of their id; rows with a NULL id or label are not, and
    of rows that share an id one is.
    One task learns from them in a fixed order, so the model is reproducible.
    Without any labelled text all weights are 0 and every score is 0.5.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    # At most training_rows ids and labels, so every executor can hold them.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id").alias("place"), "quality", "text")
    rows = rows.groupBy("place", "quality").agg(F.min("text").alias("text"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [np.unique(feature_numbers(text, hashes), return_counts=True) for text in batch["text"]]
            yield batch[["place", "quality"]].assign(at=[a for a, _ in found], counts=[n for _, n in found])

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = []
        for batch in batches:
            for place, label, at, counts in zip(batch["place"], batch["quality"], batch["at"], batch["counts"]):
                # Most counts fit into a byte. Copies let go of the batch.
                smallest = np.min_scalar_type(counts.max(initial=0))
                examples.append((place, label, np.array(at, np.int32), np.array(counts, smallest)))
        examples.sort(key=lambda example: example[0])
        model = FtrlRegression()
        for _ in range(EPOCHS):
            for _, label, at, counts in examples:
                model.update(*sparse_row(at, counts), label)
        yield pd.DataFrame({"weights": [model.weights().astype("<f4").tobytes()]})

    examples = rows.mapInPandas(features, "place bigint, quality int, at array<int>, counts array<int>")
    with small_python_batches(docs.sparkSession):
        fitted = examples.withColumn("model", F.lit("quality")).groupBy("model").applyInPandas(train, "weights binary").first()
    return np.frombuffer(fitted.weights, "<f4") if fitted else np.zeros((1 << BITS) + 1, "<f4")


def quality_score(weights: np.ndarray):
    """A column function giving the score of a text, from 0 to 1; higher is more likely good.

    The score is a sparse dot product of the text's n-grams with the weights. A
    NULL or empty text is scored by the constant term alone.
    """
    shared = weights.tobytes()

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        w, hashes = np.frombuffer(shared, "<f4").astype(float), WordHashes()
        for texts in batches:
            found = (feature_numbers(t.as_py(), hashes) for t in texts)
            yield pa.array([probability(w[-1] + w[at].sum() / np.sqrt(max(1, len(at)))) for at in found], pa.float64())

    return score


def drop_low_quality(docs: DataFrame, labels: DataFrame, keep_score: float = KEEP_SCORE) -> DataFrame:
    """Keeps the rows of ``docs``, with all their columns, that score at least ``keep_score``."""
    score = quality_score(fit_quality_model(docs, labels))
    scored = docs.select(F.struct("*").alias("row"), score("text").alias("score"))
    return scored.where(F.col("score") >= keep_score).select("row.*")
