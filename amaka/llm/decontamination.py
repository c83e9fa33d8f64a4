"""Benchmark decontamination by latent semantic retrieval.

A randomised singular value decomposition of the TF-IDF matrix of all passages
of the corpus gives each term of the benchmark a place in a latent space.
Passages near a benchmark passage there are candidates; those whose words hold
most of an item as a common subsequence, or a good part of it together with
its answer, are leaks. Paraphrases that swap, add or leave out words are found
as well as copies.

One pass over the corpus gathers document frequencies and the sketch of the
decomposition, which have the size of the benchmark's vocabulary; a second one
searches. A text that holds enough of an item also holds some of the item's rarest
words, so only passages near those are looked up. This rules out no leak, however
many documents there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.llm.common import table

#: Words of a passage, and between the starts of passages that are searched.
PASSAGE, STRIDE = 16, 4

#: Dimensions of the sketch and of the latent space.
SKETCH, LATENT = 32, 24

#: Least cosine of a candidate.
COSINE = 0.75

#: Least share of an item that a copy has as a common subsequence, and that a
#: paraphrase has if it also has this share of the answer.
COPY, PARAPHRASE, ANSWER = 0.8, 0.6, 0.7

#: Share of an item that its rare words must make up near a leak.
RARE = 0.15

#: Number of a word that the benchmark doesn't use.
OTHER = -1


def plain_words(text: str | None) -> list[str]:
    """The words of a text in small letters without marks."""
    text = (text or "").lower()
    for mark in set(text):
        if not (mark.isalnum() or mark.isspace()):
            text = text.replace(mark, "")
    return text.split()


class Item(NamedTuple):
    item_id: int | None
    words: np.ndarray
    answer: np.ndarray


class Benchmark:
    """The benchmark's items as numbers of its own terms."""

    def __init__(self, rows: list[tuple[int | None, str | None, str | None]]):
        self.term: dict[str, int] = {}
        number = lambda words: np.array([self.term.setdefault(w, len(self.term)) for w in words], np.int64)
        self.items = []
        for item_id, text, answer in rows:
            words = number(plain_words(text))
            # without an answer of its own, an item's last quarter must be there
            own = number(plain_words(answer)) if answer else words[-max(1, len(words) // 4) :]
            if len(words):
                self.items.append(Item(item_id, words, own))

    def numbers(self, text: str | None) -> np.ndarray:
        words = plain_words(text)
        return np.fromiter(map(self.term.get, words, repeat(OTHER)), np.int64, len(words))


def load_benchmark(items: DataFrame, most: int = 100_000) -> Benchmark:
    """Read ``items`` (item_id, text and, if given, answer), which must be at most ``most``."""
    answer = F.col("answer").cast("string") if "answer" in items.columns else F.lit(None).cast("string")
    rows = items.select(F.col("item_id").cast("long"), "text", answer).distinct().limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"the benchmark has more than {most} items; search them in parts")
    return Benchmark(sorted((tuple(r) for r in rows), key=repr))


class Space(NamedTuple):
    """Weights of terms, and their places in the latent space; the last row is for other words."""

    idf: np.ndarray
    places: np.ndarray


def latent_space(docs: DataFrame, benchmark: Benchmark, seed: int = 11) -> Space:
    """Decompose the TF-IDF matrix A of all passages of ``docs`` (text).

    With C the counts and D the inverse document frequencies, A = C D. One pass sums
    C'(C W) for a random W. As D W' = W for another random W', D C'C W is the
    sketch (A'A) W', from which Nystroem's formula gives the leading right
    singular vectors of A.
    """
    terms = len(benchmark.term)
    random = np.random.default_rng(seed).standard_normal((terms, SKETCH)).astype(np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, total, docs_seen = np.zeros(terms + 1), np.zeros((terms + 1, SKETCH)), 0
        for batch in batches:
            for start in range(0, len(batch), 64):
                numbers = [benchmark.numbers(t) for t in batch.column(0).slice(start, 64).to_pylist()]
                docs_seen += sum(len(n) > 0 for n in numbers)
                places = [np.flatnonzero(n != OTHER) for n in numbers]
                words = np.concatenate([n[at] for n, at in zip(numbers, places, strict=True)])
                if not len(words):
                    continue
                sizes = [len(n) // PASSAGE + 1 for n in numbers]
                firsts = np.cumsum([0, *sizes[:-1]])
                passage = np.concatenate([at // PASSAGE + first for at, first in zip(places, firsts, strict=True)])
                begins = np.flatnonzero(np.diff(passage, prepend=-1))
                passages = np.zeros((sum(sizes), SKETCH), np.float32)
                passages[passage[begins]] = np.add.reduceat(random[words], begins, axis=0)
                order = np.argsort(words, kind="stable")
                ordered, passage = words[order], passage[order]
                new = np.diff(ordered, prepend=-1) != 0
                first = np.flatnonzero(new)
                total[ordered[first]] += np.add.reduceat(passages[passage], first, axis=0)
                # a term's documents follow one another
                doc = np.repeat(np.arange(len(sizes)), sizes)[passage]
                frequency += np.bincount(ordered[new | (np.diff(doc, prepend=-1) != 0)], minlength=terms + 1)
        frequency[terms] = docs_seen
        columns = [pa.array(np.arange(terms + 1)), pa.array(frequency), *(pa.array(total[:, k]) for k in range(SKETCH))]
        yield pa.RecordBatch.from_arrays(columns, ["term", "n", *(f"s{k}" for k in range(SKETCH))])

    schema = ", ".join(["term long", "n double", *(f"s{k} double" for k in range(SKETCH))])
    sums = docs.select("text").mapInArrow(sketch, schema).groupBy("term").agg(F.sum("n"), *(F.sum(f"s{k}") for k in range(SKETCH)))
    found = np.array(sorted(map(tuple, sums.collect())), float).reshape(-1, SKETCH + 2)
    if not terms or not len(found):
        return Space(np.ones(terms + 1), np.zeros((terms + 1, LATENT), np.float32))
    n = found[terms, 1]
    idf = np.log((1 + n) / (1 + found[:, 1])) + 0.2
    idf[terms] = np.log(1 + n) + 0.2  # a word that the benchmark doesn't use counts as a rare one
    weight = idf[:terms, None]
    test, image = random / weight, found[:terms, 2:] * weight
    core = test.T @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    keep = values > values.max(initial=0) * 1e-9
    left, _, _ = np.linalg.svd(image @ (vectors[:, keep] / np.sqrt(values[keep])), full_matrices=False)
    places = np.zeros((terms + 1, LATENT), np.float32)
    places[:terms, : min(LATENT, left.shape[1])] = (left * weight)[:, :LATENT]
    return Space(idf, places)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a word of ``b`` at a time on the bits of ``a``."""
    places: dict[int, int] = defaultdict(int)
    for k, word in enumerate(a.tolist()):
        places[word] |= 1 << k
    everything = (1 << len(a)) - 1
    state = everything
    for word in b.tolist():
        match = state & places.get(word, 0)
        state = (state + match | state - match) & everything
    return len(a) - state.bit_count()


class Searcher:
    """Finds items in documents; holds the latent vectors of all passages of the benchmark."""

    def __init__(self, benchmark: Benchmark, space: Space):
        self.benchmark, self.space = benchmark, space
        passages = [
            (k, at, item.words[at : at + PASSAGE])
            for k, item in enumerate(benchmark.items)
            for at in range(0, max(1, len(item.words) - PASSAGE + 1), 2)
        ]
        self.sizes = np.array([len(item.words) for item in benchmark.items], np.int64)
        self.owner = np.array([(k, at) for k, at, _ in passages], np.int64).reshape(-1, 2)
        vectors = [space.places[words].sum(axis=0) for _, _, words in passages]
        self.vectors = self._unit(np.array(vectors, np.float32).reshape(-1, LATENT))
        # a leak lacks at most n - least of an item's n words, so of its n - least + needed
        # rarest ones it has at least those needed
        self.needed = np.ceil(RARE * self.sizes).astype(np.int64)
        self.reach = self.sizes + 2 * self._room(self.sizes)
        rare = self.sizes - np.ceil(PARAPHRASE * self.sizes - 1e-9).astype(np.int64) + self.needed
        chosen = [i.words[np.argsort(-space.idf[i.words], kind="stable")[:n]] for i, n in zip(benchmark.items, rare, strict=True)]
        terms = np.concatenate([*chosen, np.zeros(0, np.int64)])
        order = np.argsort(terms, kind="stable")
        self.rare_in = np.repeat(np.arange(len(rare)), rare)[order]
        self.uses = np.bincount(terms, minlength=len(space.idf))
        self.first_use = np.cumsum(self.uses) - self.uses

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def search(self, text: str | None) -> list[tuple[int | None, float, float]]:
        """(item_id, share of the item in common, share of the answer) of every leak in a text."""
        words = self.benchmark.numbers(text)
        if not len(self.owner) or not (words != OTHER).any():
            return []
        best: dict[int, tuple[float, float]] = {}
        present = np.zeros(len(self.space.idf), bool)
        for k, begin, end in self._near_rare_words(words):
            item = self.benchmark.items[k].words
            present[words[begin:end]] = True
            shared = np.count_nonzero(present[item])
            present[words[begin:end]] = False
            if shared >= PARAPHRASE * len(item):
                for spot in self._spots(words, k, begin, min(end, len(words))):
                    self._compare(words, k, spot, best)
        return [(self.benchmark.items[k].item_id, *shares) for k, shares in sorted(best.items())]

    def _near_rare_words(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items with enough of their rare words close together, and where these stretches begin and end."""
        uses = self.uses[words]
        total = np.cumsum(uses)
        items = self.rare_in[np.arange(total[-1]) + np.repeat(self.first_use[words] - total + uses, uses)]
        # what fits in an item's reach lies in two neighbouring stretches of that length
        stretch = np.repeat(np.arange(len(words)), uses) // self.reach[items]
        keys, found = np.unique(items * (len(words) + 2) + stretch, return_counts=True)
        following = np.append(np.where(np.diff(keys) == 1, found[1:], 0), 0)[: len(keys)]
        items, stretch = np.divmod(keys, len(words) + 2)
        enough = found + following >= self.needed[items]
        # the rare words may also begin in an otherwise empty stretch before
        items, stretch = items[enough], stretch[enough]
        reach = self.reach[items]
        return zip(items.tolist(), (np.maximum(0, stretch - 1) * reach).tolist(), ((stretch + 2) * reach).tolist(), strict=True)

    @staticmethod
    def _room(size):
        """Words before and after an item of ``size`` words that are compared with it."""
        return 8 + size // 4

    def _region(self, words: np.ndarray, start: int, size: int) -> np.ndarray:
        """The words around an item of ``size`` words that begins near ``start``."""
        room = self._room(size)
        return words[max(0, start - room) : max(0, start + size + room)]

    def _spots(self, words: np.ndarray, k: int, begin: int, end: int) -> list[int]:
        """Where item ``k`` would start, to the nearest few words, by its passages' latent neighbours."""
        if self.sizes[k] < PASSAGE:  # a passage would hold more than the item
            return list(range(begin, end, 8))
        starts = np.arange(begin, max(begin + 1, end - PASSAGE + STRIDE), STRIDE)
        place = np.minimum(starts[:, None] + np.arange(PASSAGE), len(words) - 1)
        own = slice(*np.searchsorted(self.owner[:, 0], [k, k + 1]))
        near = self._unit(self.space.places[words[place]].sum(axis=1)) @ self.vectors[own].T >= COSINE
        hits, passages = np.nonzero(near)
        return sorted(set(((starts[hits] - self.owner[own, 1][passages]) // 8 * 8).tolist()))

    def _compare(self, words: np.ndarray, k: int, start: int, best: dict[int, tuple[float, float]]) -> None:
        item = self.benchmark.items[k]
        region = self._region(words, start, len(item.words))
        share = common_subsequence(item.words, region) / len(item.words)
        answer = common_subsequence(item.answer, region) / len(item.answer)
        if share >= COPY or (share >= PARAPHRASE and answer >= ANSWER):
            best[k] = max(best.get(k, (0.0, 0.0)), (share, answer))


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, answer_share) for every item that a document of ``docs`` holds.

    ``docs`` has doc_id and text, ``items`` item_id, text and perhaps answer. Null and
    blank texts and items match nothing. Repeated documents are reported each time,
    repeated items once. Rows with null ids take part. Other columns are ignored.
    """
    benchmark = load_benchmark(items)
    searcher = Searcher(benchmark, latent_space(docs, benchmark))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(d.as_py(), *hit) for d, text in zip(*batch.columns, strict=True) for hit in searcher.search(text.as_py())]
            if found:
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "share", "answer_share"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, item_id long, share double, answer_share double")


def documents_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, as copies or paraphrases."""
    return leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
