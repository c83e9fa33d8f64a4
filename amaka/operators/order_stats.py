"""Exact order statistics that scale: quantiles, Gini coefficients and quantile bins.

Spark's ``percentile`` keeps a whole group's values in one aggregation buffer,
and a window over a wave sorts the wave in one task. Neither survives a group
that holds a large share of a 100 TB table. Everything here goes through one
shared core, :func:`ranked_values`:

1. count rows per distinct value and group (map-side combined, so a hot value
   is one row after the partial aggregate);
2. cut each group's distinct values into ordered slices by a per-row key that
   never decreases with the value (a fine logarithmic grid), so no per-group
   statistic is needed and a huge group still splits into small slices;
3. rank values inside each (group, slice) with a window, and add the slice's
   offset from a prefix sum over the small table of slice totals.

The result is exact: every distinct value gets ``below`` (rows strictly below
it in its group) and ``n`` (rows in the group). Quantiles, Gini and bins are
narrow expressions and small aggregates over that table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amaka.operators.relational import join_keys
from amaka.session import materialize

BUCKETS_PER_OCTAVE = 64
LOG_OFFSET = 1100  # above -log2 of the smallest positive double
SPLIT_ACCURACY = 10000


def _attach(df: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a per-group table (one row per group) onto ``df``."""
    if keys:
        return join_keys(df, small, keys, how)
    # A whole-table statistic is one row: join it by a constant key.
    small = small.withColumn("__one", F.lit(1))
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(small), "__one", how).drop("__one")


def order_bucket(v: Column, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """An integer that never decreases as ``v`` grows: a logarithmic grid of the value.

    Positive values fall in ``per_octave`` slices per power of two, negative
    values mirror them below zero, and 0 is its own slice. ``log2`` is
    monotone in floating point, so equal values share a slice and a smaller
    value never lands in a later slice. Each slice spans about
    100 / ``per_octave`` percent of its values' magnitude, which keeps the
    slices of any realistic distribution small however large the group.
    """
    mag = F.floor(F.log2(F.abs(v)) * per_octave).cast("long") + F.lit(LOG_OFFSET * per_octave)
    return F.when(v > 0, mag + 1).when(v < 0, -(mag + 1)).otherwise(F.lit(0).cast("long"))


def ranked_values(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    per_octave: int = BUCKETS_PER_OCTAVE,
) -> DataFrame:
    """Distinct non-null values per group with ``cnt``, ``below`` and ``n``.

    ``weight`` (an integer column) counts a row that many times. Values are
    ranked inside ordered slices of :func:`order_bucket`, and each slice's
    offset comes from a prefix sum over the small table of slice totals; the
    slicing changes only the balance of the work, never the result.
    """
    keys = list(by)
    v = F.col(value)
    cnt = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight)).cast("long")
    # The group is one column that is never null: missing keys are equal inside it, so ranks,
    # totals and offsets all meet where the values of a slice were dealt to.
    group = F.struct(*keys) if keys else F.lit(1)
    vals = (
        df.where(v.isNotNull())
        .groupBy(*keys, value)
        .agg(cnt.alias("cnt"))
        .select(group.alias("__g"), value, "cnt", order_bucket(v, per_octave).alias("__b"))
    )
    inner = Window.partitionBy("__g", "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    vals = vals.withColumn("__below_b", F.coalesce(F.sum("cnt").over(inner), F.lit(0)))
    # From the ranks, so that the totals read the same shuffled values.
    totals = vals.groupBy("__g", "__b").agg(F.max(F.col("__below_b") + F.col("cnt")).alias("__bt"))
    slices = Window.partitionBy("__g")
    totals = totals.select(
        "__g",
        "__b",
        F.coalesce(
            F.sum("__bt").over(slices.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
        F.sum("__bt").over(slices).alias("n"),
    )
    ranked = vals.join(totals, ["__g", "__b"], "left")
    return ranked.select(
        *[F.col("__g")[k].alias(k) for k in keys], value, "cnt", (F.col("__off") + F.col("__below_b")).alias("below"), "n"
    )


def quantiles_from_ranks(ranked: DataFrame, value: str, ps: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Linear-interpolated quantiles (h = (n-1)p) from :func:`ranked_values` output."""
    keys = list(by)
    v, below, cnt, n = F.col(value), F.col("below"), F.col("cnt"), F.col("n")
    entries = []
    for p in ps:
        h = (n - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        is_lo = (below <= lo) & (lo < below + cnt)
        is_hi = (below <= hi) & (hi < below + cnt)
        entries.append(
            F.when(
                is_lo | is_hi,
                F.struct(F.lit(float(p)).alias("p"), h.alias("h"), is_lo.alias("is_lo"), is_hi.alias("is_hi")),
            )
        )
    hits = ranked.select(*keys, v, n, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    agg = hits.groupBy(*keys, F.col("e.p").alias("p")).agg(
        F.max(F.when(F.col("e.is_lo"), v)).alias("__lo"),
        F.max(F.when(F.col("e.is_hi"), v)).alias("__hi"),
        F.max("e.h").alias("__h"),
        F.max("n").alias("n"),
    )
    frac = F.col("__h") - F.floor(F.col("__h"))
    return agg.select(
        *keys, "p", (F.col("__lo") + frac * (F.col("__hi") - F.col("__lo"))).alias("value"), F.col("n").cast("long")
    )


def exact_quantiles(df: DataFrame, value: str, ps: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact percentiles per group, interpolating linearly between order statistics.

    One row per (group, p) with a non-null value; columns ``by..., p, value, n``
    (n = non-null rows of the group).
    """
    return quantiles_from_ranks(ranked_values(df, value, by), value, ps, by)


def stored_quantiles(df: DataFrame, value: str, ps: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """:func:`exact_quantiles` of rows that are cheap to read twice, such as a written table's.

    A first pass only counts rows per slice of :func:`order_bucket`. The second ranks the
    values of the slices in which a percentile lies, so that few rows are shuffled.
    """
    keys = list(by)
    v, n, off, cnt = F.col(value), F.col("n"), F.col("__off"), F.col("__cnt")
    group = (F.struct(*keys) if keys else F.lit(1)).alias("__g")  # never null, as in ranked_values
    rows = df.where(v.isNotNull()).select(*keys, value, order_bucket(v).alias("__b"))
    slices = rows.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__cnt")).select(group, "__b", "__cnt")
    whole = Window.partitionBy("__g")
    earlier = whole.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumns(
        {"__off": F.coalesce(F.sum("__cnt").over(earlier), F.lit(0)), "n": F.sum("__cnt").over(whole)}
    )
    places = [to_place((n - 1).cast("double") * F.lit(float(p))) for p in ps for to_place in (F.floor, F.ceil)]
    wanted = reduce(Column.__or__, [(off <= place) & (place < off + cnt) for place in places])
    slices = materialize(slices.where(wanted).drop("__cnt"))
    near = rows.select(group, "__b", value).join(slices, ["__g", "__b"])
    near = near.groupBy("__g", "__b", "__off", "n", value).agg(F.count(F.lit(1)).alias("cnt"))
    inner = Window.partitionBy("__g", "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = off + F.coalesce(F.sum("cnt").over(inner), F.lit(0))
    ranked = near.select(*[F.col("__g")[k].alias(k) for k in keys], value, "cnt", below.alias("below"), "n")
    return quantiles_from_ranks(ranked, value, ps, by)


def exact_quantiles_wide(
    df: DataFrame,
    value: str,
    ps: dict[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact percentiles as named columns, one row per group (``{"p50": 0.5}``)."""
    long = exact_quantiles(df, value, list(ps.values()), by).drop("n")
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name) for name, p in ps.items()]
    return long.groupBy(*by).agg(*aggs)


def gini_from_ranks(ranked: DataFrame, value: str, by: Sequence[str] = (), negatives: str = "shift") -> DataFrame:
    """Gini per group from ranked values: sum((2i-n-1) x_i) / (n sum x) over ascending x.

    A distinct value x with c rows and r rows below contributes
    x c (2r + c - n) to the numerator. When the minimum is negative,
    ``negatives="shift"`` adds |min| to every value; ``"add_min"`` adds the
    (negative) minimum itself, a historical variant. A shift moves only the
    denominator, since the weights (2i - n - 1) sum to zero.
    """
    keys = list(by)
    x, c, r, n = F.col(value), F.col("cnt"), F.col("below"), F.col("n")
    agg = ranked.groupBy(*keys).agg(
        F.sum(x * c * (2 * r + c - n)).alias("__num"),
        F.sum(x * c).alias("__sx"),
        F.min(x).alias("__mn"),
        F.max(n).alias("n"),
    )
    mn = F.col("__mn")
    if negatives == "shift":
        shift = F.when(mn < 0, -mn).otherwise(F.lit(0.0))
    elif negatives == "add_min":
        shift = F.when(mn < 0, mn).otherwise(F.lit(0.0))
    else:
        raise ValueError(negatives)
    denom = F.col("n") * (F.col("__sx") + shift * F.col("n"))
    gini = F.when(denom != 0, F.col("__num") / denom)
    return agg.select(*keys, gini.alias("gini"), F.col("n").cast("long").alias("n"))


def gini(df: DataFrame, value: str, by: Sequence[str] = (), negatives: str = "shift") -> DataFrame:
    """Exact Gini coefficient per group over non-null values; columns ``by..., gini, n``."""
    return gini_from_ranks(ranked_values(df, value, by), value, by, negatives)


def bin_expr(below: Column, n: Column, q: int) -> Column:
    """Right-closed quantile bin 0..q-1 for a value with ``below`` rows strictly under it.

    The bin counts the k in 1..q-1 with below * q > (n - 1) * k, so equal
    values share a bin and the lowest value is in bin 0.
    """
    ks = F.sequence(F.lit(1), F.lit(q - 1))
    return F.size(F.filter(ks, lambda k: below * q > (n - 1) * k)).cast("int")


def quantile_bins(
    df: DataFrame,
    value: str,
    q: int,
    by: Sequence[str] = (),
    out: str = "bin",
    weight: str | None = None,
) -> DataFrame:
    """Attach a right-closed quantile bin to every row (NULL value, NULL bin).

    ``value`` must be a stored or materialised column: the bins are joined
    back on (group, value), which needs bit-identical values on both sides.
    """
    keys = list(by)
    ranked = ranked_values(df, value, keys, weight=weight)
    bins = ranked.select(*keys, value, bin_expr(F.col("below"), F.col("n"), q).alias(out))
    return join_keys(df, bins, keys + [value], "left")


def approx_quantiles(
    df: DataFrame, value: str, ps: Sequence[float], by: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles from a bounded sketch per group.

    ``percentile_approx`` returns an actual value whose rank is within
    n / ``accuracy`` of the target rank, and merges fixed-size summaries, so a
    huge group costs memory in proportion to ``accuracy``, not to its rows.
    """
    keys = list(by)
    ps = [float(p) for p in ps]
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(value, ps, accuracy).alias("__q"), F.count(F.lit(1)).alias("n")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("__q").alias("value"))
    return agg.select(*keys, F.explode(pairs).alias("__e"), "n").select(
        *keys, F.col("__e.p").alias("p"), F.col("__e.value").alias("value"), "n"
    )


def approx_gini(df: DataFrame, value: str, by: Sequence[str] = (), slices: int = 1000) -> DataFrame:
    """Gini from a compact summary: exact sums inside approximate quantile slices.

    Values are cut at ``slices`` approximate quantiles; each slice keeps its
    exact count and sum. Treating a slice's values as equal drops only the
    inequality inside slices, which is at most about 1 / ``slices`` of the
    coefficient, so 1000 slices keep the error well under 0.005.
    """
    keys = list(by)
    v = F.col(value)
    data = df.where(v.isNotNull())
    fracs = [i / slices for i in range(1, slices)]
    summary = data.groupBy(*keys).agg(
        F.percentile_approx(v, fracs, SPLIT_ACCURACY).alias("__splits"), F.min(v).alias("__mn")
    )
    tagged = _attach(data, summary, keys).withColumn("__s", F.size(F.filter("__splits", lambda s: s < v)))
    shift = F.when(F.col("__mn") < 0, -F.col("__mn")).otherwise(F.lit(0.0))
    slices_df = tagged.groupBy(*keys, "__s").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(v + shift).alias("__sum"), F.first("__mn").alias("__mn")
    )
    w = Window.partitionBy(*keys).orderBy("__s")
    slices_df = slices_df.select(
        *keys,
        "cnt",
        (F.col("__sum") / F.col("cnt")).alias("__mean"),
        F.coalesce(F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("below"),
        F.sum("cnt").over(Window.partitionBy(*keys)).alias("n"),
    )
    x, c, r, n = F.col("__mean"), F.col("cnt"), F.col("below"), F.col("n")
    agg = slices_df.groupBy(*keys).agg(
        F.sum(x * c * (2 * r + c - n)).alias("__num"), F.sum(x * c).alias("__sx"), F.max(n).alias("n")
    )
    denom = F.col("n") * F.col("__sx")
    return agg.select(*keys, F.when(denom != 0, F.col("__num") / denom).alias("gini"), F.col("n").cast("long"))


def middle_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """The values around the middle of each group, from which `median` and `median_of_others` follow.

    Columns ``by..., n, middle``: ``middle`` holds the values at the 0-based places
    (n-2)/2, (n-1)/2, n/2 and (n+1)/2, rounded down, in ascending order (null where there are none).
    """
    v, below, n = F.col(value), F.col("below"), F.col("n")
    places = [F.floor((n + step) / 2) for step in (-2, -1, 0, 1)]
    at = [F.max(F.when((below <= place) & (place < below + F.col("cnt")), v)) for place in places]
    return ranked_values(df, value, by).groupBy(*by).agg(F.max("n").alias("n"), F.array(*at).alias("middle"))


def median(middle: Column) -> Column:
    """A group's median."""
    return (middle[1] + middle[2]) / 2


def median_of_others(middle: Column, own: Column) -> Column:
    """The median of a group without one row, whose value is ``own``; null if there are no others.

    Taking a row away moves only the places from its own one up, each by one.
    """
    shifted = lambda k: F.when(own > middle[k], middle[k]).otherwise(middle[k + 2])
    return F.when(middle[0].isNotNull() & middle[3].isNotNull(), (shifted(0) + shifted(1)) / 2)
