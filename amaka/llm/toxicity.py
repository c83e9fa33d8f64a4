"""Toxicity from the nearest labelled examples.

Texts are TF-IDF vectors over terms that labelled toxic texts use more than
others: whole words and word beginnings, which inflected and compounded insults
share. All other words of a text count as one common term, so that a long text
with one such word isn't taken for a short one full of them. Examples with equal
vectors are one entry of the index, with the votes of all of them.

The index is inverted, from terms to entries, and cut into blocks. The largest
weight of each term in each block bounds the cosine that any entry there can
reach, so blocks that can't hold a nearer example than those found are skipped,
and the result is exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.llm.common import Remembered, held_out, kept_in_worker, labelled_sample, map_batches, table
from amaka.session import materialize

#: Labelled texts that become examples at most.
SAMPLE = 10_000

#: Least chi-square value of a term.
ASSOCIATION = 25.0

#: Lengths of word beginnings.
BEGINNINGS = range(3, 9)

#: Examples that vote.
NEIGHBOURS = 15

#: Entries in a block of the index.
BLOCK = 64

LETTERS = re.compile(r"[\W_]+")


def _letters(word: bytes) -> str:
    return LETTERS.sub("", word.decode().lower())


def _start(word: str) -> int:
    """A code of a word's first letters, which all its terms share in their high bits."""
    return xxhash.xxh32_intdigest(word[: BEGINNINGS[0]]) >> 12


def _terms(word: str) -> list[int]:
    """Codes of a word and of its beginnings."""
    if not word:
        return []
    high = _start(word) << 43
    return [high | xxhash.xxh64_intdigest(t) >> 21 for t in (word + "$", *(word[:k] for k in BEGINNINGS if k <= len(word)))]


class Vocabulary:
    """Chosen terms with their inverse document frequencies."""

    def __init__(self, terms: tuple[int, ...], idf: tuple[float, ...]):
        self.number = {t: k for k, t in enumerate(terms)}
        self.idf = np.array([*idf, 1.0])
        self.starts = {t >> 43 for t in terms}
        self.chosen = Remembered(self._chosen)

    def _chosen(self, word: bytes) -> tuple[int, ...]:
        word = _letters(word)
        if _start(word) not in self.starts:
            return ()
        return tuple(self.number[t] for t in _terms(word) if t in self.number)

    def __reduce__(self):  # what is remembered stays in the worker, for its next tasks
        return kept_in_worker, (Vocabulary, tuple(self.number), tuple(self.idf[:-1].tolist()))

    def vector(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a unit vector; the last term stands for all other words."""
        words = (text or b"").split()
        found = [t for terms in filter(None, map(self.chosen.__getitem__, words)) for t in terms]
        if not found:
            return np.array([len(self.number)]), np.ones(1)
        index, count = np.unique(np.array(found, np.int64), return_counts=True)
        index = np.append(index, len(self.number))
        weights = (1 + np.log(np.append(count, len(words) + 1))) * self.idf[index]
        return index, weights / np.sqrt((weights**2).sum())


class Found(NamedTuple):
    #: Entries by falling cosine.
    entries: np.ndarray
    cosines: np.ndarray


class BlockMaxIndex:
    """Inverted index of unit vectors with the largest weight per term and block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], counts: np.ndarray, toxic: np.ndarray, ids: np.ndarray, terms: int):
        # entries with the same strongest term stand together, which keeps bounds low
        strongest = [(int(i[:-1][w[:-1].argmax()]) if len(i) > 1 else -1, float(w[-1])) for i, w in vectors]
        order = sorted(range(len(vectors)), key=strongest.__getitem__)
        self.counts, self.toxic, self.ids = counts[order], toxic[order], ids[order]
        self.blocks = -(-len(order) // BLOCK)
        entry = np.repeat(np.arange(len(order)), [len(vectors[k][0]) for k in order])
        term = np.concatenate([vectors[k][0] for k in order] or [np.zeros(0, np.int64)])
        weight = np.concatenate([vectors[k][1] for k in order] or [np.zeros(0)])
        self.largest = np.zeros((terms + 1, self.blocks))
        np.maximum.at(self.largest, (term, entry // BLOCK), weight)
        by_term = np.argsort(term, kind="stable")
        self.entry, self.weight = entry[by_term], weight[by_term]
        cell = term[by_term] * self.blocks + self.entry // BLOCK
        self.starts = np.searchsorted(cell, np.arange((terms + 1) * self.blocks + 1))

    def search(self, index: np.ndarray, weights: np.ndarray, votes: int) -> Found:
        """The nearest entries that together hold at least ``votes`` examples."""
        bounds = weights @ self.largest[index]
        entries, cosines = np.zeros(0, np.int64), np.zeros(0)
        least = -1.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] < least - 1e-12:
                break
            cosine = np.zeros(BLOCK)
            for term, weight in zip(index, weights, strict=True):
                start, end = self.starts[term * self.blocks + block : term * self.blocks + block + 2]
                cosine[self.entry[start:end] - block * BLOCK] += weight * self.weight[start:end]
            size = min(BLOCK, len(self.counts) - block * BLOCK)
            entries = np.concatenate([entries, np.arange(size) + block * BLOCK])
            cosines = np.concatenate([cosines, cosine[:size]])
            order = np.lexsort((entries, -cosines))
            enough = np.searchsorted(np.cumsum(self.counts[entries[order]]), votes) + 1
            entries, cosines = entries[order[:enough]], cosines[order[:enough]]
            if self.counts[entries].sum() >= votes:
                least = cosines[-1]
        return Found(entries, cosines)


class Model(NamedTuple):
    vocabulary: Vocabulary
    index: BlockMaxIndex
    #: Share of toxic texts among all examples.
    prior: float

    def score(self, index: np.ndarray, weights: np.ndarray) -> tuple[float, Found]:
        """Probability that a text with this vector is toxic, and the examples that say so.

        Examples vote with the inverse of their distance. The prior votes with the weight
        of one example at distance 1, which keeps scores of few or far examples near it.
        """
        found = self.index.search(index, weights, NEIGHBOURS)
        near = 1 / (0.02 + np.sqrt(np.maximum(0, 2 - 2 * found.cosines)))
        counts = self.index.counts[found.entries]
        votes = near * np.minimum(counts, NEIGHBOURS)
        toxic = votes @ (self.index.toxic[found.entries] / counts)
        return float((toxic + self.prior) / (votes.sum() + 1)), found


def choose_terms(examples: DataFrame) -> Vocabulary:
    """All terms associated with label 1 in ``examples`` (text, label)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of = Remembered(lambda word: _terms(_letters(word)))
        for batch in batches:
            terms, labels = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for text, label in zip(*batch.columns, strict=True):
                own = {t for w in set((text.as_py() or b"").split()) for t in terms_of[w]}
                terms.append(np.fromiter(own, np.int64, len(own)))
                labels.append(np.full(len(own), label.as_py()))
            distinct, place, n = np.unique(np.concatenate(terms), return_inverse=True, return_counts=True)
            toxic = np.bincount(place, np.concatenate(labels), len(distinct)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (distinct, n, toxic)], ["term", "n", "toxic"])

    totals = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    counted = examples.select(F.col("text").cast("binary"), "label").mapInArrow(count, "term long, n long, toxic long")
    expected = F.col("n") * totals.toxic / F.lit(max(totals.n, 1))
    chosen = (
        counted.groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter("toxic >= 3")
        .withColumn("association", (F.col("toxic") - expected) ** 2 / expected)
        .filter((F.col("toxic") > expected) & (F.col("association") >= ASSOCIATION))
        .orderBy(F.desc("association"), "term")
        .collect()
    )
    return Vocabulary(
        tuple(r.term for r in chosen), tuple(float(np.log((1 + totals.n) / (1 + r.n)) + 1) for r in chosen)
    )


def fit(examples: DataFrame) -> Model:
    """Index all different texts of ``examples`` (doc_id, text, label), a bounded sample.

    Equal texts with one label are one example, so that copies neither make their own
    words look typical nor outvote other texts.
    """
    examples = materialize(examples.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id")))
    chosen = choose_terms(examples)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = [chosen.vector(t.as_py()) for t in batch.column(1)]
        return pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([i.tolist() for i, _ in vectors], pa.list_(pa.int64())),
                pa.array([np.round(w, 6).tolist() for _, w in vectors], pa.list_(pa.float64())),
                batch.column(2),
            ],
            ["doc_id", "terms", "weights", "label"],
        )

    rows = examples.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), "label")
    vectors = map_batches(rows, work, "doc_id long, terms array<long>, weights array<double>, label int")
    entries = (
        vectors.groupBy("terms", "weights")
        .agg(F.count("*").alias("n"), F.sum("label").alias("toxic"), F.min("doc_id").alias("first_id"))
        .orderBy("terms", "weights")
        .collect()
    )
    column = lambda name, kind: np.array([r[name] for r in entries], kind)
    counts, toxic = column("n", np.int64), column("toxic", np.int64)
    index = BlockMaxIndex(
        [(np.array(r.terms), np.array(r.weights)) for r in entries],
        counts,
        toxic,
        np.array([-1 if r.first_id is None else r.first_id for r in entries], np.int64),
        len(chosen.number),
    )
    return Model(chosen, index, float(toxic.sum() / max(counts.sum(), 1)))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, evidence) of every row of ``docs`` (doc_id, text), from its whole text.

    ``evidence`` lists the five nearest entries: one example's doc_id, the cosine, and how
    many examples and toxic examples share the vector. Null texts count as empty.
    Without examples the score is 0. Other columns are ignored.
    """
    evidence = pa.list_(
        pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("examples", pa.int64()), ("toxic", pa.int64())])
    )

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, shown, index = [], [], model.index
        known: dict[bytes, tuple[float, Found]] = {}  # most texts have none of the terms
        for text in batch.column(1):
            vector = model.vocabulary.vector(text.as_py())
            key = vector[0].tobytes() + vector[1].tobytes()
            if key not in known:
                known[key] = model.score(*vector)
            score, found = known[key]
            scores.append(score)
            top = found.entries[:5]
            names = ("doc_id", "cosine", "examples", "toxic")
            rows = zip(index.ids[top].tolist(), found.cosines[:5].tolist(), index.counts[top].tolist(), index.toxic[top].tolist(), strict=True)
            shown.append([dict(zip(names, r, strict=True)) for r in rows])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(shown, evidence)], ["doc_id", "score", "evidence"])

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")),
        work,
        "doc_id long, score double, evidence array<struct<doc_id:long,cosine:double,examples:long,toxic:long>>",
    )


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels that aren't held out."""
    docs = table(spark, folder, "documents")
    model = fit(labelled_sample(docs, table(spark, folder, "labels"), "toxic", SAMPLE))
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence"
    )
