"""Ids that are linked, directly or through others, brought under one lasting id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amaka.session import materialize


def lasting_ids(ids: DataFrame, links: DataFrame) -> DataFrame:
    """(id, lasting): for each id of ``ids`` (id, rank) the least-ranked one it is linked to.

    ``links`` has columns a and b; ids that it names but ``ids`` doesn't may join
    others without becoming lasting. Ties in rank go to the id that is first in text order.
    Ids compare exactly; null ids and null links are left out. Each pass takes over the
    neighbours' choice and then that choice's own, so long chains need few passes.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.filter("a <> b").distinct())
    first = F.struct("rank", "id").alias("best")
    known = materialize(ids.filter("id IS NOT NULL").groupBy("id").agg(F.min("rank").alias("rank")))
    named = both.select(F.col("a").alias("id")).distinct().join(known, "id", "left")
    # an id without a rank comes after all others
    chosen = materialize(named.withColumn("rank", F.coalesce("rank", F.lit(2**31 - 1))).select("id", first))
    changed = True
    while changed:
        near = both.join(chosen, both.a == chosen.id).groupBy("b").agg(F.min("best").alias("near"))
        stepped = chosen.join(near, chosen.id == near.b, "left").select("id", "best", F.least("best", "near").alias("next"))
        stepped = materialize(stepped)
        jump = stepped.select(F.col("id").alias("_to"), F.col("next").alias("further"))
        after = stepped.join(jump, F.col("next.id") == F.col("_to"), "left")
        after = materialize(after.select("id", "best", F.least("next", "further").alias("next")))
        changed = not after.filter("best <> next").isEmpty()
        chosen = after.select("id", F.col("next").alias("best"))
    linked = chosen.select("id", F.col("best.id").alias("lasting"))
    return known.join(linked, "id", "left").select("id", F.coalesce("lasting", "id").alias("lasting"))
