"""Keyed relational helpers: null-safe joins, first row per key, folded outer joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", null_safe: bool = True
) -> DataFrame:
    """Join on same-named key columns, keeping one copy of each key.

    With ``null_safe`` a missing key matches a missing key (used for grouping
    keys where NULL stands for "all areas"); otherwise it is an ordinary
    equi-join. Neither side is hinted: AQE broadcasts a side whose measured
    size is below the broadcast threshold and sort-merges otherwise.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_keys needs at least one key")
    if not null_safe:
        return left.join(right, on=keys, how=how)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer", "full", "outer", "full_outer"):
        fixed = [F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys]
    else:
        fixed = [F.col(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
    return joined.select(*fixed, *rest)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence, count_as: str | None = None) -> DataFrame:
    """The first row of each key by a total order (file order is ``src_row``).

    Runs as one window partitioned by the key, so each key's rows are sorted
    in one task; keys are households or cells, never a whole population.
    ``count_as`` adds the number of rows of the key.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    out = df.withColumn("__rn", F.row_number().over(w))
    if count_as:
        out = out.withColumn(count_as, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return out.where(F.col("__rn") == 1).drop("__rn")


def first_by_min(df: DataFrame, keys: Sequence[str], order_col: str, count_as: str | None = None) -> DataFrame:
    """First row per key by the smallest ``order_col``, as one aggregation.

    ``min_by`` over a struct keeps partial aggregation on the map side, so a
    key holding a large share of the rows never collects in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    aggs = [F.min_by(F.struct(*payload), F.col(order_col)).alias("__row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"__row.{c}").alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def outer_join_all(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Fold full outer joins over one key list, keeping every key seen anywhere."""
    return reduce(lambda a, b: a.join(b, on=list(keys), how="full"), frames)


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; absent columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def attach_stat(df: DataFrame, by: Sequence[str], few: bool = False, **aggs) -> DataFrame:
    """Put a group statistic on every row (aggregate, then join back on the key).

    Set ``few`` only where the number of groups is fixed by the survey (waves,
    regions): the statistics are then broadcast, so that rows aren't shuffled
    on a handful of keys.
    """
    if by:
        stats = df.groupBy(*by).agg(*[a.alias(n) for n, a in aggs.items()])
        return join_keys(df, F.broadcast(stats) if few else stats, by, "left")
    # A whole-table statistic is one row: attach it by a constant key.
    stats = df.agg(*[a.alias(n) for n, a in aggs.items()]).withColumn("__one", F.lit(1))
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(stats), "__one", "left").drop("__one")


def attach_row(df: DataFrame, one_row: DataFrame, how: str = "left") -> DataFrame:
    """Put the columns of a one-row table (a whole-table statistic) on every row.

    The one row is joined by a constant key and broadcast; its size is fixed
    at one row whatever the data size.
    """
    small = one_row.withColumn("__one", F.lit(1))
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(small), "__one", how).drop("__one")
