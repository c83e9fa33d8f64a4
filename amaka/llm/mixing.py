"""Mixing sources to target weights under a cap on repetitions.

Words are shared out by capped water-filling: every source gets words in
proportion to its weight, sources whose share exceeds ``max_epochs`` times
their own size are clamped there, and the excess is shared again by weight
until no source is above its cap. A source is then repeated whole as often as
its target allows; a seeded draw picks the documents of the last, partial pass.

The plan has one row per source and is applied to documents row by row, so
texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amaka.llm.common import SPACE, lookup_side, table
from amaka.session import materialize

#: Weights of the sources in code-point order (null last), repeating.
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SPACE.replace("[", "[^", 1))), F.lit(0)).cast("long")


def draw(seed: int) -> Column:
    """A document's place in its source's seeded order, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def targets(sizes: DataFrame, max_epochs: float, share: float) -> DataFrame:
    """Add ``target`` words to ``sizes`` (source, source_size, weight).

    In ascending order of cap per weight, a source is clamped if the level that
    the sources from it on could reach lies above its cap. The first that isn't
    clamped fixes the level for all that follow.
    """
    everything = Window.partitionBy()
    by_ratio = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(everything) * share
    before = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    free = F.col("reach") * F.col("weight") < F.col("cap")
    return (
        sizes.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumns({"reach": (total - before) / weight, "place": F.row_number().over(by_ratio)})
        .withColumn("level", F.min(F.when(free, F.struct("place", "reach"))).over(everything)["reach"])
        .withColumn("target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap"))
        .drop("cap", "reach", "place", "level")
    )


def mixing_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: float = 3.0,
    share: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """One row per source: its size, target and which documents to repeat how often.

    Documents are repeated ``passes`` times, and once more if their draw is under
    ``cut`` or equals ``extra``. The cut is where the partial pass would exceed
    its words; the extra document is the one that best fills what is left, so a
    source misses its target by less than one document.
    """
    sized = materialize(docs.select("source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw")))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumn("weight", F.get(cycle, (number - 1) % len(weights)))
    plan = targets(sizes, max_epochs, share)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0)).cast("int")
    plan = materialize(
        plan.withColumn("passes", passes)
        .withColumn("left", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0)))
        .withColumn("key", F.xxhash64("source", F.col("source").isNull()))
    )
    keyed = sized.withColumn("key", F.xxhash64("source", F.col("source").isNull())).drop("source")

    # narrow the place of the cut down by 8 bits of the draw at a time
    state = plan.select("key", "left", F.lit(0).cast("long").alias("prefix"))
    for shift in (55, 47, 39):
        inside = keyed.join(lookup_side(state), "key").filter(F.shiftright("draw", shift + 8) == F.col("prefix"))
        bins = inside.groupBy("key", "left", F.shiftright("draw", shift).alias("prefix")).agg(F.sum("size").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("key").orderBy("prefix"))
        state = materialize(
            bins.withColumn("upto", upto)
            .filter("upto > left")
            .groupBy("key")
            .agg(F.min_by(F.struct((F.col("left") - F.col("upto") + F.col("n")).alias("left"), "prefix"), "prefix").alias("s"))
            .select("key", "s.left", "s.prefix")
        )
    inside = keyed.join(lookup_side(state), "key").filter(F.shiftright("draw", 39) == F.col("prefix"))
    upto = F.sum("size").over(Window.partitionBy("key").orderBy("draw"))
    peers = F.sum("size").over(Window.partitionBy("key", "draw"))
    cuts = materialize(
        inside.withColumns({"upto": upto, "peers": peers})
        .filter("upto > left")
        .groupBy("key")
        .agg(F.min(F.struct("draw", (F.col("left") - F.col("upto") + F.col("peers")).alias("left"))).alias("s"))
        .select("key", F.col("s.draw").alias("cut"), F.col("s.left").alias("left"))
    )
    miss = F.abs(F.col("size") - F.col("left"))
    extra = (
        keyed.join(lookup_side(cuts), "key")
        .filter((F.col("draw") >= F.col("cut")) & (miss < F.col("left")))
        .groupBy("key")
        .agg(F.min(F.struct(miss.alias("miss"), "draw"))["draw"].alias("extra"))
    )
    return materialize(
        plan.drop("left").join(cuts.drop("left"), "key", "left").join(extra, "key", "left").drop("key", "weight")
    )


def mix(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """Add ``repeats`` and the source's ``source_size`` and ``target`` to ``docs``.

    ``docs`` has doc_id, text and source. Null texts have size 0; a null source is
    a source. Rows that are equal in all three columns share one draw. An
    empty table stays empty. Columns of ``docs`` with the added names are replaced.
    """
    docs = docs.drop("repeats", "source_size", "target")
    plan = mixing_plan(docs, seed=seed, **settings).withColumnRenamed("source", "_source")
    once_more = F.coalesce((F.col("_draw") < F.col("cut")) | F.coalesce(F.col("_draw") == F.col("extra"), F.lit(False)), F.lit(False))
    return (
        docs.withColumn("_draw", draw(seed))
        .join(lookup_side(plan), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("repeats", F.col("passes") + once_more.cast("int"))
        .drop("_source", "_draw", "passes", "cut", "extra")
    )


def documents_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that a mix of all sources by weight takes."""
    mixed = mix(table(spark, folder, "documents"))
    size = word_count(F.col("text"))
    return mixed.select(
        "doc_id", size.alias("size"), "source_size", "target", (size * F.col("repeats")).alias("taken"), "source", "repeats"
    )
