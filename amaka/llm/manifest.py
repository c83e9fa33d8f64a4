"""A Merkle manifest of a dataset: one digest that commits to every document.

Each source is a tree whose leaves are its documents' digests in doc_id order; every
three neighbours are hashed into a node of the next level until one is left. The
sources' top digests form one more tree, whose top is the root. A document is proved by
the digests beside its way to the root, and any change to it leads elsewhere.

A leaf's place is the number of smaller ids in its source. The ids of each source are kept as a
bitmap of 64-bit words, merged where the rows are, of which only words with a bit are
stored, with the number of bits up to each word as directory; a place is then one lookup
and one bit count, and no leaves are sorted. The leaves go to blocks of slots keyed by place,
and each block gives five levels of its tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amaka.llm.common import lookup_side
from amaka.operators.relational import join_keys
from amaka.operators.scan import row_numbers, running_total
from amaka.session import materialize

#: Neighbours that one node is made of.
RUN = 3

#: Levels that one block gives, and so the slots it has.
LEVELS = 5
SLOTS = RUN**LEVELS

#: Blocks whose proofs are held in memory at once.
BLOCKS_AT_ONCE = 16

#: Proofs that may still be broadcast; each has some kilobytes.
BROADCAST_PROOFS = 5_000

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's `FIELDS`, each with its length so that none can run into the next.

    ``changed`` gives columns to take for some fields. Null is marked apart from empty.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    part = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*map(part, values)), 256)


def with_places(slots: DataFrame) -> DataFrame:
    """Add ``place``, from 0, of each doc_id among those of its source; null comes first."""
    slots = slots.withColumn("_word", F.shiftright("doc_id", 6))
    low = "CAST(coalesce(doc_id & 63, 0) AS INT)"  # the place in its word
    bitmap = slots.groupBy("source", "_word").agg(F.bit_or(F.expr(f"shiftleft(1L, {low})")).alias("_bits")).withColumn("_n", F.bit_count("_bits"))
    directory = running_total(bitmap, "_n", ["source"], ["_word"], "_upto")
    smaller = F.bit_count(F.col("_bits").bitwiseAND(F.expr(f"~shiftleft(-1L, {low})")))
    found = join_keys(slots, directory, ["source", "_word"])
    return found.withColumn("place", F.col("_upto") - F.col("_n") + smaller).drop("_word", "_bits", "_n", "_upto")


def _next_level(nodes: Column) -> Column:
    """The nodes above ``nodes``."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(RUN))
    return F.transform(starts, lambda k: F.sha2(F.array_join(F.slice(nodes, k, RUN), ""), 256))


def in_blocks(nodes: DataFrame) -> DataFrame:
    """Put the nodes (tree, place, node and others) of each tree into blocks of slots.

    Returns tree, block, slots in order, whether the block is the ``whole`` tree, and its
    ``top``: a whole tree's last digest, else the node `LEVELS` above the slots.
    """
    slot = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place")])
    held = nodes.groupBy("tree", F.expr(f"place div {SLOTS}").alias("block")).agg(F.sort_array(F.collect_list(slot)).alias("slots"))
    held = materialize(held)
    whole = materialize(held.groupBy("tree").agg((F.count("*") == 1).alias("whole")))
    held = join_keys(held, lookup_side(whole), ["tree"])
    done = lambda level: F.col("whole") & (F.size(level) == 1)
    top = F.aggregate(
        F.sequence(F.lit(1), F.lit(LEVELS)),
        F.transform("slots", lambda s: s["node"]),
        lambda level, _: F.when(done(level), level).otherwise(_next_level(level)),
    )
    return held.withColumn("top", top[0])


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _beside(nodes: list[str], whole: bool) -> Iterator[list[str]]:
    """For each slot of a block, the digests to its left and right at every level."""
    levels = []
    while len(nodes) > 1 if whole else len(levels) < LEVELS:
        levels.append(nodes)
        nodes = [_digest("".join(nodes[k : k + RUN])) for k in range(0, len(nodes), RUN)]
    for k in range(len(levels[0]) if levels else 1):
        path = []
        for level in levels:
            start = k - k % RUN
            path += ["".join(level[start:k]), "".join(level[k + 1 : start + RUN])]
            k //= RUN
        yield path


def _fold(digest: str, path: list[str]) -> str:
    """The digest that ``path`` leads to."""
    for left, right in zip(path[::2], path[1::2], strict=True):
        digest = _digest(left + digest + right)
    return digest


def _slot_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], pa.RecordBatch, list[tuple[dict, list[str]]]]]:
    """A few blocks (slots, whole, above) at a time: their sizes, themselves, and every slot with its path."""
    for batch in batches:
        for start in range(0, len(batch), BLOCKS_AT_ONCE):
            blocks, found = batch.slice(start, BLOCKS_AT_ONCE), []
            for slots, whole, above in zip(*(blocks.column(c).to_pylist() for c in ("slots", "whole", "above")), strict=True):
                found += [(s, p + above) for s, p in zip(slots, _beside([s["node"] for s in slots], whole), strict=True)]
            yield [len(s) for s in blocks.column("slots")], blocks, found


def _repeat(values: pa.Array, sizes: list[int]) -> pa.Array:
    """Each block's value once for each of its slots."""
    return pa.array([v for v, n in zip(values.to_pylist(), sizes, strict=True) for _ in range(n)], values.type)


def climb(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The top digest of each tree (tree, node), and ``blocks`` with the path ``above`` each one."""
    blocks = materialize(blocks)
    tops = blocks.filter("whole").select("tree", F.col("top").alias("node"))
    several = blocks.filter("NOT whole")
    if several.isEmpty():
        return tops, blocks.withColumn("above", F.array().cast("array<string>"))
    upper_tops, upper = climb(in_blocks(several.select("tree", F.col("block").alias("place"), F.col("top").alias("node"))))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sizes, blocks, found in _slot_paths(batches):
            columns = [_repeat(blocks.column("tree"), sizes), pa.array([s["place"] for s, _ in found], pa.int64())]
            columns.append(pa.array([p for _, p in found], pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays(columns, ["tree", "block", "above"])

    above = upper.select("tree", "slots", "whole", "above").mapInArrow(paths, "tree string, block long, above array<string>")
    joined = join_keys(blocks, materialize(above), ["tree", "block"], "left")
    return tops.unionByName(upper_tops), joined.withColumn("above", F.coalesce("above", F.array().cast("array<string>")))


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slot: what its received leaf leads to or, if several rows share the id, its path."""
    for sizes, blocks, found in _slot_paths(batches):
        once = [s["copies"] == 1 for s, _ in found]
        columns = {
            "source": _repeat(blocks.column("tree"), sizes),
            "doc_id": pa.array([s["doc_id"] for s, _ in found], pa.int64()),
            "leaf": pa.array([s["node"] for s, _ in found], pa.string()),
            "subroot": _repeat(blocks.column("subroot"), sizes),
            "proof_sha256": pa.array([_digest("".join(p)) for _, p in found], pa.string()),
            "folded_root": pa.array([_fold(s["received"], p) if o else None for (s, p), o in zip(found, once, strict=True)], pa.string()),
            "path": pa.array([None if o else p for (_, p), o in zip(found, once, strict=True)], pa.list_(pa.string())),
        }
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _refold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put what each received leaf leads to in the place of ``received`` and ``path``."""
    for batch in batches:
        folded = [_fold(r, p) for r, p in zip(batch.column("received").to_pylist(), batch.column("path").to_pylist(), strict=True)]
        kept = batch.select(["source", "doc_id", "leaf", "subroot", "proof_sha256"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(folded, pa.string())], [*kept.schema.names, "folded_root"])


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check a received copy of each document against it.

    ``leaves`` has doc_id, source, ``leaf`` (see `leaf_digest`) and ``received``, the digest of
    the copy. Returns every row's source, doc_id, leaf, subroot (its source's top), root,
    proof_sha256 (of the digests beside its way, from left to right and level to level),
    folded_root, to which the received leaf leads, and whether that is the root.

    A null source is a source and comes first; a null doc_id is an id and comes first. Of
    different rows with one id in one source, the manifest holds that with the smallest leaf, so that
    only equal rows are verified. An empty table gives an empty result. Other columns are ignored.
    """
    leaves = materialize(leaves.select(F.col("source").cast("string"), F.col("doc_id").cast("long"), "leaf", "received"))
    slots = leaves.groupBy("source", "doc_id").agg(
        F.min("leaf").alias("node"), F.min("received").alias("received"), F.count("*").alias("copies")
    )
    slots = materialize(slots)
    blocks = in_blocks(with_places(slots).withColumnRenamed("source", "tree"))
    subroots, blocks = climb(blocks)
    subroots = materialize(subroots)
    numbered = row_numbers(subroots, [F.col("tree").asc_nulls_first()])
    sources = numbered.select(F.lit("sources").alias("tree"), (F.col("number") - 1).alias("place"), "node", F.col("tree").alias("source"))
    roots, top_blocks = climb(in_blocks(sources))
    root = roots.first()

    def source_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, found in _slot_paths(batches):
            columns = [pa.array([s[c] for s, _ in found], pa.string()) for c in ("source", "node")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([p for _, p in found], pa.list_(pa.string()))], ["tree", "subroot", "_rest"])

    rest = top_blocks.select("slots", "whole", "above").mapInArrow(source_paths, "tree string, subroot string, _rest array<string>")
    blocks = join_keys(blocks, lookup_side(materialize(rest), BROADCAST_PROOFS), ["tree"])
    blocks = blocks.select("tree", "slots", "whole", F.concat("above", "_rest").alias("above"), "subroot")
    schema = "source string, doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"
    proved = blocks.mapInArrow(_prove, schema + ", path array<string>")
    result = proved.filter("path IS NULL").drop("path")
    if not slots.filter("copies > 1").isEmpty():
        paths = lookup_side(materialize(proved.filter("path IS NOT NULL").drop("leaf", "folded_root")), BROADCAST_PROOFS)
        result = result.unionByName(join_keys(leaves, paths, ["source", "doc_id"]).mapInArrow(_refold, schema))
    root = F.lit(root.node if root else None).cast("string")
    return result.withColumn("root", root).withColumn("verified", F.col("folded_root") == root)
