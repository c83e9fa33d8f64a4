"""Merge batches of diary lines into the canonical diary table.

Merging a batch validates its lines as the cleaning job does: invalid lines go to
a quarantine folder of the batch, the others to a folder of the merge, by wave. No
stored line is read or written again for that. The table itself is written when
all waiting batches are merged: each wave that they have lines of is written anew,
once, and holds the latest line of every src_row. Reading lines before that gives
the same rows. A src_row belongs to one wave.

Progress is the set of merge folders, ``merge=<order>-<batch id>``. A batch is
skipped only if it was merged itself, so a batch of an earlier month that
arrives late is merged when it comes. ``table=<order>`` holds the waves that the
merges up to that one touched since the table before. Half-written folders have no
``_SUCCESS`` marker and are written again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amaka.plans.cleaning import canonical_diary_lines, dedupe_copies, diary_reason

MERGED_COLUMNS = [
    "src_row", "hh", "wave", "section", "item_code", "purch_home_value", "own_value", "gift_value", "captured_at",
]


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _done(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


class Merge(NamedTuple):
    """A complete merge: its place in the order, its batch and the waves it wrote."""

    order: int
    batch_id: int
    waves: tuple[int, ...]

    def path(self, store: str) -> str:
        return f"{store}/merge={self.order}-{self.batch_id}"


def _children(spark: SparkSession, path: str, key: str) -> list[str]:
    """What follows ``key=`` in the names of the folders in ``path``."""
    fs, p = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return [n.removeprefix(f"{key}=") for n in names if n.startswith(f"{key}=")]


def merges(spark: SparkSession, store: str) -> list[Merge]:
    """Complete merges in the order in which they were made."""
    found = []
    for name in _children(spark, store, "merge"):
        order, batch_id = map(int, name.split("-", 1))
        if _done(spark, f"{store}/merge={name}"):
            found.append(Merge(order, batch_id, tuple(map(int, _children(spark, f"{store}/merge={name}", "wave")))))
    return sorted(found)


def tables(spark: SparkSession, store: str) -> dict[int, int]:
    """The merge up to which each wave's lines were last written as a table."""
    orders = sorted(int(name) for name in _children(spark, store, "table") if _done(spark, f"{store}/table={name}"))
    return {int(wave): order for order in orders for wave in _children(spark, f"{store}/table={order}", "wave")}


def latest_lines(lines: DataFrame) -> DataFrame:
    """The line of each src_row from its latest merge (``merged``)."""
    # Dealt out first, so that lines are sorted once, next to their copies.
    newest = Window.partitionBy("src_row").orderBy(F.desc("merged"))
    ranked = lines.repartition("src_row").withColumn("__n", F.row_number().over(newest))
    return ranked.where("__n = 1").drop("__n", "merged")


def current_lines(spark: SparkSession, store: str, waves: Iterable[int] | None = None) -> DataFrame | None:
    """The merged lines of ``waves`` (all if None): their tables and what was merged since."""
    written, done = tables(spark, store), merges(spark, store)
    known = written.keys() | {w for m in done for w in m.waves}
    wanted = known if waves is None else known & set(waves)
    folders = [(k, f"{store}/table={k}", {w for w in wanted if written.get(w) == k}) for k in sorted(set(written.values()))]
    waiting = [(m.order, m.path(store), {w for w in wanted & set(m.waves) if m.order > written.get(w, -1)}) for m in done]
    parts, schema = [], None
    for order, path, of in folders + waiting:
        if of:
            lines = (spark.read.schema(schema) if schema else spark.read).parquet(path)
            schema = lines.schema
            parts.append(lines.where(F.col("wave").isin(sorted(of))).withColumn("merged", F.lit(order)))
    if not parts:
        return None
    lines = reduce(DataFrame.unionByName, parts)
    return latest_lines(lines) if any(of for _, _, of in waiting) else lines.drop("merged")


def merge_batch(spark: SparkSession, store: str, batch_id: int, batch: DataFrame) -> None:
    """Merge one batch after all that were merged before."""
    checked = batch.withColumn("reason", diary_reason())
    invalid = dedupe_copies(checked.where(F.col("reason").isNotNull()))
    invalid.write.mode("overwrite").parquet(f"{store}/quarantine/batch={batch_id}")
    lines = canonical_diary_lines(checked.where(F.col("reason").isNull()))
    done = merges(spark, store)
    order = done[-1].order + 1 if done else 0
    lines.write.mode("overwrite").partitionBy("wave").parquet(Merge(order, batch_id, ()).path(store))


def write_merged(spark: SparkSession, store: str) -> None:
    """Write the waves anew that were merged into since their table was written."""
    written = tables(spark, store)
    done = merges(spark, store)
    changed = {w for m in done for w in m.waves if m.order > written.get(w, -1)}
    if changed:
        table = f"{store}/table={done[-1].order}"
        current_lines(spark, store, changed).write.mode("overwrite").partitionBy("wave").parquet(table)


def merge_batches(spark: SparkSession, store: str, batches: Iterable[tuple[int, DataFrame]]) -> DataFrame:
    """Merge each ``(batch id, lines)`` that wasn't merged yet, in increasing id order."""
    done = {m.batch_id for m in merges(spark, store)}
    for batch_id, batch in sorted(batches, key=lambda b: b[0]):
        if batch_id not in done:
            merge_batch(spark, store, batch_id, batch)
    write_merged(spark, store)
    lines = current_lines(spark, store)
    if lines is None:
        raise ValueError("no valid line was merged")
    return lines.select(*MERGED_COLUMNS)
