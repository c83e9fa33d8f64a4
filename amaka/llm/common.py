"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.session import materialize

#: Words are runs of anything but the six ASCII white-space characters.
SPACE = r"[\x20\x09-\x0D]+"

#: Rows of a lookup table that may still be broadcast.
BROADCAST_ROWS = 100_000

#: Words that a Python worker remembers for each use.
KNOWN = 250_000

#: Longer words seldom come again, so they aren't remembered.
REPEATED = 10


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text, in order; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def lookup_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    Larger tables are returned unmarked, so that the join shuffles and
    adaptive execution splits its skewed keys. ``df`` should be cheap to count.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``work`` to each Arrow batch of ``df``, in the tasks that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield work(batch)

    return df.mapInArrow(run, schema)


class Remembered(dict):
    """What ``learn`` says of each word; at most `KNOWN` short words are kept."""

    def __init__(self, learn: Callable):
        self.learn = learn

    def __missing__(self, key):
        value = self.learn(key)
        if len(key) <= REPEATED:
            if len(self) >= KNOWN:
                self.clear()
            self[key] = value
        return value


@lru_cache(maxsize=1)
def kept_in_worker(make: Callable, *args):
    """``make(*args)``, kept by a Python worker for its next tasks until it needs another."""
    return make(*args)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents (doc_id, text, label) that a model may learn from.

    Held-out documents never take part. The sample is that with the smallest hashes
    of the texts, so it doesn't depend on the order or place of rows.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    free = docs.select("doc_id", "text").filter(~held_out()).withColumn("_draw", F.xxhash64("text", "doc_id"))
    ids = free.select("doc_id", "_draw").join(known, "doc_id").orderBy("_draw", "doc_id", "label").limit(rows)
    return free.join(F.broadcast(materialize(ids.drop("_draw"))), "doc_id").drop("_draw")
