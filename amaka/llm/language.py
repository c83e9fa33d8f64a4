"""Language identification by a small convolutional network over bytes.

A text is cut into windows of `WINDOW` bytes. Each byte becomes a short vector, filters of
several widths look for byte patterns, the strongest answer of each filter in the
window is kept, and a softmax layer turns these into probabilities of languages. A text's
probabilities are the mean over all its windows. The network is trained in numpy on
labelled windows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.llm.common import held_out, lookup_side, table
from amaka.session import materialize

#: Bytes in a window; shorter ends are filled with zeros.
WINDOW = 128

#: Numbers that describe a byte.
DEPTH = 8

#: Widths of the filters in bytes, and filters of each width.
WIDTHS = (2, 3, 4)
FILTERS = 16

#: Labelled texts that are learned from at most, and windows taken from each, spread over its length.
SAMPLE = 8_000
PER_TEXT = 3

#: Passes over the labelled windows, windows per step, and step size.
PASSES, STEP, RATE = 5, 64, 0.004

#: Windows that go through the network at once; few enough that their answers stay in a core's cache.
BATCH = 32

UNKNOWN = "und"


class Network(NamedTuple):
    """``parts`` are the byte vectors, then weights and bias per width, then those of the last layer."""

    languages: list[str]
    parts: list[np.ndarray]


def windows_of(text: bytes) -> np.ndarray:
    """All windows of a text, one per row."""
    filled = text.ljust(max(1, -(-len(text) // WINDOW)) * WINDOW, b"\0")
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW)


def _patches(described: np.ndarray, width: int) -> np.ndarray:
    """The vectors of every ``width`` neighbouring bytes side by side."""
    n, length, depth = described.shape
    steps = described.strides
    return np.lib.stride_tricks.as_strided(described, (n, length - width + 1, width * depth), steps, writeable=False)


def _pool(network: Network, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each filter's strongest answer per window, and all answers (filter, window, place) per width."""
    described, strongest, all_answers = network.parts[0][windows], [], []
    for k, width in enumerate(WIDTHS):
        weights, bias = network.parts[1 + 2 * k : 3 + 2 * k]
        patches = np.ascontiguousarray(_patches(described, width)).reshape(-1, width * DEPTH)
        answers = (weights.T @ patches.T).reshape(FILTERS, len(windows), -1)
        all_answers.append(answers)
        strongest.append(np.maximum(answers.max(axis=2).T + bias, 0))
    return np.hstack(strongest), all_answers


def _softmax(values: np.ndarray) -> np.ndarray:
    raised = np.exp(values - values.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """The probability of each language for each window."""
    pooled, _ = _pool(network, windows)
    return _softmax(pooled @ network.parts[-2] + network.parts[-1])


def gradients(network: Network, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """How the mean log loss over ``windows`` changes with each of the network's parts."""
    pooled, answers = _pool(network, windows)
    slope = _softmax(pooled @ network.parts[-2] + network.parts[-1])
    slope[np.arange(len(labels)), labels] -= 1
    slope /= len(labels)
    found = [np.zeros_like(p) for p in network.parts]
    found[-2], found[-1] = pooled.T @ slope, slope.sum(axis=0)
    back = (slope @ network.parts[-2].T) * (pooled > 0)
    described, row = network.parts[0][windows], np.arange(len(windows))[:, None]
    for k, width in enumerate(WIDTHS):
        own = back[:, k * FILTERS : (k + 1) * FILTERS]
        place = answers[k].argmax(axis=2).T  # only the strongest answer counts
        found[1 + 2 * k] = np.einsum("nfd,nf->df", _patches(described, width)[row, place], own)
        found[2 + 2 * k] = own.sum(axis=0)
        to_bytes = own[:, :, None] * network.parts[1 + 2 * k].T
        seen = windows[row[:, :, None], place[:, :, None] + np.arange(width)]
        np.add.at(found[0], seen, to_bytes.reshape(*seen.shape, DEPTH))
    return found


def untrained(languages: list[str], seed: int = 3) -> Network:
    draw = np.random.default_rng(seed)
    shapes = [(256, DEPTH)]
    for width in WIDTHS:
        shapes += [(width * DEPTH, FILTERS), (FILTERS,)]
    shapes += [(len(WIDTHS) * FILTERS, len(languages)), (len(languages),)]
    parts = [draw.normal(0, (2 / s[0]) ** 0.5, s) if len(s) == 2 else np.zeros(s) for s in shapes]
    parts[0] *= (128 / 4) ** 0.5
    return Network(languages, [p.astype(np.float32) for p in parts])


def train(examples: list[tuple[bytes, str]]) -> Network:
    """Learn from (window, language) pairs; every language counts alike, however many windows it has."""
    network = untrained(sorted({language for _, language in examples}))
    if len(network.languages) < 2:
        return network
    windows = np.vstack([np.frombuffer(w, np.uint8) for w, _ in examples])
    labels = np.searchsorted(network.languages, [language for _, language in examples])
    counts = np.bincount(labels)
    chance = (1 / counts[labels]) / len(counts)
    draw = np.random.default_rng(4)
    mean, spread = ([np.zeros_like(p) for p in network.parts] for _ in range(2))
    steps = PASSES * -(-len(labels) // STEP)
    for step in range(1, steps + 1):
        rows = draw.choice(len(labels), STEP, p=chance)
        for part, m, s, g in zip(network.parts, mean, spread, gradients(network, windows[rows], labels[rows]), strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            rate = RATE * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            part -= rate * m / (np.sqrt(s) + 1e-8)
    return network


def labelled_texts(docs: DataFrame) -> DataFrame:
    """At most `SAMPLE` different texts (text, lang) to learn from, about as many of each language.

    Held-out documents, missing languages and texts without letters never take part. Equal
    texts share a draw, so copies count once.
    """
    known = docs.filter(F.col("lang").isNotNull() & ~held_out() & F.col("text").rlike(r"\p{L}"))
    drawn = known.select("text", F.col("lang").alias("_lang"), F.xxhash64("text").alias("_draw"))
    counts = materialize(drawn.groupBy("_lang").agg(F.count("*").alias("_rows")))
    share = SAMPLE / max(counts.count(), 1)
    among = drawn.join(lookup_side(counts), "_lang").filter(F.pmod("_draw", F.lit(1 << 30)) * F.col("_rows") < share * (1 << 30))
    once = among.groupBy("_draw", "_lang").agg(F.any_value("text").alias("text"))
    return once.orderBy(F.hash("_draw", "_lang"), "_draw", "_lang").limit(SAMPLE).select("text", F.col("_lang").alias("lang"))


def fit(texts: DataFrame) -> Network:
    """Train on a bounded sample of texts (text, lang), in one task that gets only their windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, language in zip(*batch.columns, strict=True):
                windows = windows_of(text.as_py())
                last = max(len(windows) - 2, 0)  # the end of a text may be short
                chosen = np.unique(np.linspace(0, last, PER_TEXT).astype(int))
                found += [(windows[k].tobytes(), language.as_py()) for k in chosen]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.binary(), pa.string()))], ["window", "lang"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = sorted(pair for b in batches for pair in zip(*(c.to_pylist() for c in b.columns), strict=True))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(train(examples)))], pa.binary())], ["network"])

    windows = texts.select(F.col("text").cast("binary"), "lang").mapInArrow(cut, "window binary, lang string")
    found = windows.repartition(1).mapInArrow(learn, "network binary").collect()
    return Network(*pickle.loads(found[0].network)) if found else untrained([])


def identify(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text), from its whole text.

    ``score`` is the mean probability of the predicted language over the text's windows. Null texts
    and texts without a letter are `UNKNOWN` with score 0, as are all if no language was
    learned. Equal probabilities go to the language that comes first in the alphabet. Other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, sizes = np.zeros((len(batch), max(len(network.languages), 1))), np.ones(len(batch), np.int64)
            waiting: list[tuple[int, np.ndarray]] = []

            def flush() -> None:
                if waiting:
                    owner = np.repeat([k for k, _ in waiting], [len(w) for _, w in waiting])
                    np.add.at(totals, owner, probabilities(network, np.vstack([w for _, w in waiting])))
                    waiting.clear()

            room = BATCH
            for k, text in enumerate(batch.column(1)):
                if not text.is_valid or not network.languages:
                    continue
                windows, start = windows_of(text.as_py()), 0
                sizes[k] = len(windows)
                while start < len(windows):
                    part = windows[start : start + room]
                    waiting.append((k, part))
                    start, room = start + len(part), room - len(part)
                    if not room:
                        flush()
                        room = BATCH
            flush()
            means = totals / sizes[:, None]
            best = means.argmax(axis=1)
            known = batch.column(1).is_valid().to_numpy(zero_copy_only=False) & bool(network.languages)
            languages = [network.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            scores = np.where(known, np.minimum(means.max(axis=1), 1), 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    return docs.select(F.col("doc_id").cast("long"), lettered.alias("text")).mapInArrow(work, "doc_id long, lang_pred string, score double")


def documents_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from those that aren't held out."""
    docs = table(spark, folder, "documents")
    found = identify(docs, fit(labelled_texts(docs)))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
