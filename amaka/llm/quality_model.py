"""Quality classifier: logistic regression over hashed word n-grams.

Single words and pairs of words are hashed into a fixed number of weights, once as
they are and once by their shape (case, digits and marks), which new words share. A
word that repeats the one before it counts as a shape of its own. A document's
score is the dot product of the weights with the shares of its n-grams. The
weights are trained by follow-the-regularised-leader updates, one labelled
document at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.llm.common import Remembered, held_out, labelled_sample, map_batches, table

#: Weights, one per hash value.
SIZE = 1 << 18

#: Labelled documents that are learned from at most.
SAMPLE = 12_000

PASSES = 4

#: Letter case, digits and other marks of a word's bytes; all else is a letter.
SHAPES = bytes(
    ord("X") if chr(b).isupper() and b < 128 else ord("0") if 48 <= b < 58 else b if b < 128 and not chr(b).isalpha() else ord("x")
    for b in range(256)
)
RUNS = re.compile(rb"(.)\1+", re.DOTALL)


def _codes(word: bytes) -> int:
    """A word's hash in the high half and that of its shape in the low half."""
    shape = RUNS.sub(rb"\1", word.translate(SHAPES))
    return xxhash.xxh32_intdigest(word.lower()) << 31 | xxhash.xxh32_intdigest(shape) >> 1


CODES = Remembered(_codes)


def ngrams(text: bytes | None) -> np.ndarray:
    """Hashes of the n-grams of a UTF-8 text, four per word but for the last."""
    words = (text or b"").split()
    codes = np.fromiter(map(CODES.__getitem__, words), np.uint64, len(words))
    lexical, shape = codes >> np.uint64(31), codes & np.uint64(0x7FFFFFFF)
    shape[1:][lexical[1:] == lexical[:-1]] = 1
    pairs = [(x[:-1] * np.uint64(0x9E3779B1) ^ x[1:]) * np.uint64(0x85EBCA6B) >> np.uint64(9) for x in (lexical, shape)]
    return (np.concatenate([lexical, shape, *pairs]) % np.uint64(SIZE)).astype(np.int32)


def train(examples: list[tuple[np.ndarray, int]], rate: float = 1.0, lasso: float = 0.02, ridge: float = 0.02) -> np.ndarray:
    """Weights (the last one is the bias) after `PASSES` over (n-grams, label) pairs."""
    sums, squares, weights = np.zeros(SIZE + 1), np.zeros(SIZE + 1), np.zeros(SIZE + 1)
    vectors = []
    for grams, label in examples:
        index, count = np.unique(grams, return_counts=True)
        vectors.append((np.append(index, SIZE), np.append(4 * count / max(len(grams), 1), 1.0), label))
    order = np.random.default_rng(5)
    for _ in range(PASSES):
        for k in order.permutation(len(vectors)):
            index, value, label = vectors[k]
            now = weights[index]
            slope = (1 / (1 + np.exp(-np.clip(now @ value, -30, 30))) - label) * value
            before = squares[index]
            after = before + slope**2
            total = sums[index] + slope - (np.sqrt(after) - np.sqrt(before)) / rate * now
            sums[index], squares[index] = total, after
            weights[index] = np.where(
                np.abs(total) <= lasso, 0, (np.sign(total) * lasso - total) / ((1 + np.sqrt(after)) / rate + ridge)
            )
    return weights.astype(np.float32)


def score(grams: np.ndarray, weights: np.ndarray) -> float:
    """Probability of label 1; a text without words has only the bias."""
    sparse = 4 * float(weights[grams].sum(dtype=np.float64)) / max(len(grams), 1)
    return float(1 / (1 + np.exp(-np.clip(sparse + float(weights[SIZE]), -30, 30))))


def fit(examples: DataFrame) -> np.ndarray:
    """Train on all rows of ``examples`` (doc_id, text, label), a bounded sample.

    N-grams are made where the rows are; one task then learns from all of them in
    an order that doesn't depend on how they arrive. Without examples, or with one
    label only, the weights say little more than the bias.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams = pa.array([ngrams(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())
        return pa.RecordBatch.from_arrays([batch.column(0), grams, batch.column(2)], ["doc_id", "grams", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))
        weights = train([(np.frombuffer(grams, np.int32), label) for _, grams, label in rows])
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    rows = examples.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), "label")
    counted = map_batches(rows, count, "doc_id long, grams binary, label int")
    found = counted.repartition(1).mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(found[0].weights, np.float32) if found else np.zeros(SIZE + 1, np.float32)


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text), from its whole text.

    Null texts count as empty. Repeated rows are scored each time. Other columns
    are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = pa.array([score(ngrams(t.as_py()), weights) for t in batch.column(1)], pa.float64())
        return pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), work, "doc_id long, score double")


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels that aren't held out."""
    docs = table(spark, folder, "documents")
    weights = fit(labelled_sample(docs, table(spark, folder, "labels"), "quality", SAMPLE))
    scored = score_texts(docs, weights)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
