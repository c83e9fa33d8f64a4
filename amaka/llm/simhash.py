"""Near-duplicate grouping by SimHash fingerprints.

A document's fingerprint has one bit per bit position of its shingle hashes,
set where more than half of the hashes have it. Two fingerprints that differ in
at most ``radius`` bits must agree in all but ``radius`` of their eight bytes,
so each distinct fingerprint is filed once for every choice of ``radius`` bytes
to leave out. Members of one file agree in all other bytes: a file can't hold
more than ``2 ** (8 * radius)`` fingerprints, however many copies the corpus
has, and no file needs a cap.

Within a file the remaining bytes are compared bit-sliced: bit planes are
stored vertically, 64 fingerprints to a machine word, distances are kept in
carry-save counters, and a block is abandoned when every distance in it is
beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.llm.common import map_batches, table
from amaka.session import materialize

ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, width: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text over shingles of ``width`` words (0 without words)."""
    words = (text or b"").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    if len(words) < width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
    digests = b"".join([xxhash.xxh64_digest(s, seed) for s in shingles])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):  # a slice of a very long text at a time
        counts += np.unpackbits(hashes[start : start + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row, null texts as empty ones."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(t.as_py(), width) for t in batch.column(1)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
            ["doc_id", "fingerprint"],
        )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_batches(rows, work, "doc_id long, fingerprint long")


def _planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes of ``values``: lane i sits in word i % W at bit i // W."""
    words = -(-len(values) // 64)
    lanes = np.zeros(words * 64, np.uint64)
    lanes[: len(values)] = values
    lanes = lanes.reshape(64, words)
    place = np.arange(64, dtype=np.uint64)[:, None]
    return np.array(
        [np.bitwise_or.reduce(((lanes >> np.uint64(b)) & np.uint64(1)) << place, axis=0) for b in range(bits)]
    )


def _ahead(planes: np.ndarray, step: int) -> np.ndarray:
    """The planes with every lane replaced by the lane ``step`` places further on."""
    turns, words = divmod(step, planes.shape[-1])
    low, high = planes[..., words:] >> np.uint64(turns), planes[..., :words]
    high = high >> np.uint64(turns + 1) if turns < 63 else np.zeros_like(high)
    return np.concatenate([low, high], axis=-1)


def close_pairs(values: np.ndarray, left: np.ndarray, bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of values in one group that differ in at most ``radius`` bits.

    ``left[i]`` is the number of later members in the group of row i; a group's
    rows are consecutive.
    """
    first, second = [], []
    planes = _planes(values, bits)
    digits = max(1, radius.bit_length())
    start = (1 << digits) - 1 - radius  # so that exceeding the radius overflows
    for step in range(1, int(left.max(initial=0)) + 1):
        live = _planes((left >= step).astype(np.uint64), 1)[0]
        differ = planes ^ _ahead(planes, step)
        count = [np.full(planes.shape[1], ONES if start >> k & 1 else 0, np.uint64) for k in range(digits)]
        for b in range(0, bits, 2):  # two planes go into the lowest digit at once
            x, y = differ[b], differ[b + 1]
            both = count[0] ^ x
            carry = (count[0] & x) | (both & y)
            count[0] = both ^ y
            for k in range(1, digits):
                count[k], carry = count[k] ^ carry, count[k] & carry
            live = live & ~carry
            if not live.any():
                break
        else:
            found = np.flatnonzero(np.unpackbits(live.astype("<u8").view(np.uint8), bitorder="little"))
            lane = np.sort(found % 64 * planes.shape[1] + found // 64)
            first.append(lane)
            second.append(lane + step)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(first or none), np.concatenate(second or none)


def _close_in_files(file: np.ndarray, prints: np.ndarray, left_out: np.ndarray, radius: int) -> np.ndarray:
    """Pairs of close fingerprints in whole files; ``file`` numbers them in order."""
    rest = np.zeros(len(prints), np.uint64)
    for k in range(radius):
        byte = prints >> (left_out[:, k] * np.uint64(8)) & np.uint64(255)
        rest |= byte << np.uint64(8 * k)
    ends = np.append(np.flatnonzero(np.diff(file)) + 1, len(file))
    size = np.diff(ends, prepend=0)
    left = np.repeat(ends, size) - np.arange(len(file)) - 1
    size = np.repeat(size, size)
    pairs = []
    small = np.flatnonzero((size > 1) & (size <= 16))  # these are compared together
    if len(small):
        i, j = close_pairs(rest[small], left[small], 8 * radius, radius)
        pairs.append(np.stack([prints[small[i]], prints[small[j]]]))
    for end in ends[size[ends - 1] > 16]:
        start = end - size[end - 1]
        i, j = close_pairs(rest[start:end], left[start:end], 8 * radius, radius)
        pairs.append(np.stack([prints[start + i], prints[start + j]]))
    return np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.uint64)


def links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Pairs (a, b) of different fingerprints that differ in at most ``radius`` bits.

    ``distinct`` has one row per fingerprint. A pair may come more than once.
    """
    if not 1 <= radius <= 4:
        raise ValueError("the radius must be from 1 to 4 bits")
    choices = list(combinations(range(8), radius))
    masks = np.array([~sum(255 << 8 * b for b in c) & 0xFFFFFFFFFFFFFFFF for c in choices], np.uint64)
    filed = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(int(m)) for m in masks.view(np.int64)))).alias(
            "choice", "agreed"
        ),
    )
    out_bytes = np.array(choices, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def compare(rows: np.ndarray) -> pa.RecordBatch:
            new = np.any(rows[1:, 1:] != rows[:-1, 1:], axis=1)
            file = np.concatenate([[0], np.cumsum(new)])
            a, b = _close_in_files(file, rows[:, 0].view(np.uint64), out_bytes[rows[:, 1]], radius)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            if not len(rows):
                continue
            # the last file of the batch may go on in the next one
            cut = int(np.argmax(np.all(rows[:, 1:] == rows[-1, 1:], axis=1)))
            if held and (cut or np.any(held[-1][-1, 1:] != rows[0, 1:])):
                yield compare(np.concatenate([*held, rows[:cut]]))
                held = []
            elif cut:
                yield compare(rows[:cut])
            held.append(rows[cut:])
        if held:
            yield compare(np.concatenate(held))

    return (
        filed.repartition("choice", "agreed")
        .sortWithinPartitions("choice", "agreed")
        .select("fingerprint", "choice", "agreed")
        .mapInArrow(run, "a long, b long")
    )


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``edges`` (a, b).

    The root is the smallest node that can be reached. Rounds of star
    contraction link all neighbours of a node to the smallest one, until the
    written edges stop changing. Minima are taken before they are joined, so a
    node with very many neighbours isn't gathered in one task.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    )
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(small.unionByName(least.withColumnRenamed("m", "b")).distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.withColumn("root", F.col("node"))
    )


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most ``radius`` differing bits, the document's own included. Null, empty and
    blank texts have fingerprint 0 and link like any other. A repeated row gets
    a row each time. Rows with a null doc_id take part, but name no component
    unless all its ids are null. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, width))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    root = components(links(classes, radius)).withColumnRenamed("node", "fingerprint")
    rooted = materialize(
        classes.join(root, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    found = near_duplicates(table(spark, folder, "documents"), width=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
