"""Importance resampling towards a target text.

Words are hashed into buckets. A bucket's gain says how much more common its words are
in the target than in the documents, and a document weighs the mean gain of its
words. Gumbel noise from a seeded hash of the id is added to the weight, so that taking the
highest scores draws documents in proportion to their importance, without replacement.

The lowest drawn score is found by bisection: each job counts the stored scores at
the limits that the next few halvings can reach. Documents that tie at it are
told apart by doc_id in the same way, so nothing is sorted but the drawn rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.llm.common import map_batches, table
from amaka.operators.scan import row_numbers
from amaka.session import materialize

#: Buckets that words are hashed into.
BUCKETS = 10_000

#: Halvings that one count job decides.
HALVINGS = 4

#: Text bytes whose words are held in memory at once.
PIECE = 1 << 20

#: Digits, letters and all bytes outside ASCII form words; capitals count as small letters.
WORD_BYTES = bytes(
    b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32 for b in range(256)
)


def word_buckets(text: bytes | None) -> Iterator[np.ndarray]:
    """The buckets of a text's words, piece by piece."""
    text, start = (text or b"").translate(WORD_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        words = text[start : end if end >= 0 else None].split()
        yield np.fromiter(map(crc32, words), np.uint32, len(words)) % BUCKETS
        start = end if end >= 0 else len(text)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all ``texts`` (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for buckets in word_buckets(text.as_py()):
                    np.add.at(counts, buckets, 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # a row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target and in the documents, in thousandths."""
    all_s, all_t = int(documents.sum()), int(target.sum())
    ratios = (((t + 1) * (all_s + BUCKETS)) / ((s + 1) * (all_t + BUCKETS)) for s, t in zip(documents.tolist(), target.tolist(), strict=True))
    return np.array([int(1000 * log(r) // 1) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_features, weight) of every row: its words and their mean gain, rounded down."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, weights = [], []
        for text in batch.column(1):
            n = total = 0
            for buckets in word_buckets(text.as_py()):
                n += len(buckets)
                total += int(gains[buckets].sum())
            sizes.append(n)
            weights.append(total // n if n else 0)
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_batches(rows, work, "doc_id long, n_features long, weight long")


def _halvings(low: int, high: int, depth: int) -> list[int]:
    """The middles that up to ``depth`` halvings of low..high can ask for, ascending."""
    if low >= high or not depth:
        return []
    middle = (low + high) // 2
    return [*_halvings(low, middle, depth - 1), middle, *_halvings(middle + 1, high, depth - 1)]


def value_at(rows: DataFrame, key: str, place: int) -> tuple[int, int]:
    """The value of integer ``key`` at ``place`` (from 1) in ascending order, and how many rows are below it."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    below = 0
    while low < high:
        limits = _halvings(low, high, HALVINGS)
        counts = rows.agg(*[F.count_if(F.col(key) <= limit) for limit in limits]).first()
        for limit, count in zip(limits, counts, strict=True):
            if count >= place:
                high = limit
                break
            low, below = limit + 1, count
    return low, below


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words``, favouring those like ``target`` (text).

    Returns every row's doc_id, n_features (its words), weight, score and rank: 1, 2, 3... for
    drawn rows by falling score, ties by doc_id, else null. Null and wordless texts have weight
    0. Rows without doc_id share one draw and lose ties; repeated rows are drawn and ranked one
    by one. If nothing can be drawn, all ranks are null. Other columns are ignored.
    """
    spark = docs.sparkSession
    weighed = weigh(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise))

    last = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    able = scored.filter(F.col("n_features") >= least_words).select((-F.col("score")).alias("cost"), last.alias("tie"))
    drawn = percent * able.count() // 100
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    cost, better = value_at(able, "cost", drawn)
    tie, _ = value_at(able.filter(F.col("cost") == cost), "tie", drawn - better)

    enough = F.col("n_features") >= least_words
    inside = enough & ((-F.col("score") < cost) | ((-F.col("score") == cost) & (last <= tie)))
    ranked = row_numbers(scored.filter(inside), [F.desc("score"), last, "weight", "n_features"], "rank")
    # rows that repeat the last doc_id can go beyond the wanted number
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(~inside).withColumn("rank", F.lit(None).cast("long")))


def documents_resampled(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of all documents, favouring those whose words are common in the benchmark."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
