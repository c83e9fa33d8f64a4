"""Quality rules: fixed limits, then robust multivariate outliers.

Documents that pass the fixed limits are described by a small vector of
transformed text statistics. For each language and source, a minimum
covariance determinant estimate finds the centre and spread of the tightest
`SUPPORT` share of the vectors, and documents whose Mahalanobis distance from
it is improbably large are rejected. A crowd of bad documents can't pull such
an estimate towards itself, as it would pull a mean.

Everything is made of DataFrame functions. Vectors are rounded to fixed point,
so that their sums are exact and a rerun gives the same verdicts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amaka.llm.common import SPACE, lookup_side, table, words_of
from amaka.session import materialize

SYMBOLS = r"[#*$%&|<>]"

#: Words of the windows in which repetition is counted.
WINDOW = 5

#: The vector's parts, and the least standard deviation each is given: most
#: documents have no symbols or repeats at all, so their own spread can be 0.
LEAST_SPREAD = {"word_length": 0.12, "symbols": 0.25, "dup_lines": 0.25, "repeat_words": 0.35}

#: Fixed-point units in 1.
UNITS = 1024

#: Share of the vectors that an estimate is fitted to. With half of them, a group of
#: equal bad documents can't be among them as long as the good ones are the majority.
SUPPORT = 0.5

#: Cells of language and source with fewer documents are judged together.
LEAST_CELL = 100

#: Rounds of concentration.
ROUNDS = 4

#: A document is an outlier if a distance as large as its own is rarer than this.
RARE = 1e-6


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words and the statistics of its words, symbols, lines and repeats to ``docs``.

    ``n_repeat_words`` counts the words in windows of five words that the text
    holds at least twice, the first one included; windows are compared by a 64-bit hash.
    """
    has_word = SPACE.replace("[", "[^", 1)
    lines = F.filter(F.split("_text", "\n"), lambda line: F.regexp_like(line, F.lit(has_word)))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW))),
    )
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # in sorted order, a window that occurs twice has a neighbour with its hash
    twice = F.filter(
        "_placed", lambda x, i: (i > 0) & (F.get("_placed", i - 1)["h"] == x["h"]) | (F.get("_placed", i + 1)["h"] == x["h"])
    )
    covered = F.aggregate(
        F.sort_array(F.transform("_twice", lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n"), (i + WINDOW).alias("end")),
        lambda s: s["n"],
    )
    none = F.array().cast("array<long>")
    return (
        docs.withColumn("_text", F.coalesce("text", F.lit("")))
        .withColumn("_words", words_of(F.col("_text")))
        .withColumn("_lines", lines)
        .withColumn("_windows", F.when(F.size("_words") >= WINDOW, windows).otherwise(none))
        .withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
        .withColumn("_twice", twice)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.regexp_replace("_text", SPACE, "")).cast("long"),
                "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            }
        )
        .drop("_text", "_words", "_lines", "_windows", "_placed", "_twice")
    )


def base_failed() -> Column:
    """Too few words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _vector() -> dict[str, Column]:
    """The transformed statistics in fixed point; rates are per word."""
    rate = lambda name, scale: F.log1p(scale * F.col(name) / F.col("n_words"))
    parts = {
        "word_length": F.log(F.col("word_chars") / F.col("n_words")),
        "symbols": rate("n_symbols", 10),
        "dup_lines": rate("n_dup_lines", 10),
        "repeat_words": rate("n_repeat_words", 10),
    }
    return {k: F.round(v * UNITS).cast("long") for k, v in parts.items()}


def chi_square_tail(x: float, dims: int) -> float:
    """Probability that a chi-square value with an even number of degrees exceeds ``x``."""
    return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dims // 2))


def chi_square_limit(tail: float, dims: int) -> float:
    """The value that is exceeded with probability ``tail``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, dims) > tail else (low, middle)
    return high


def _estimate(vectors: DataFrame, share: float) -> DataFrame:
    """Centre and Cholesky factor of the spread of each cell's ``vectors``.

    ``share`` is the part of all vectors that these are the nearest of; the
    spread is widened by what cutting a normal distribution there takes away.
    """
    names, dims = list(LEAST_SPREAD), len(LEAST_SPREAD)
    limit = chi_square_limit(1 - share, dims)
    widen = share / (1 - chi_square_tail(limit, dims + 2))
    sums = {f"s_{a}": F.sum(a) for a in names}
    sums |= {f"q_{a}_{b}": F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[: i + 1]}
    found = vectors.groupBy("cell").agg(F.count("*").alias("n"), *(v.alias(k) for k, v in sums.items()))
    found = found.withColumns({f"m_{a}": F.col(f"s_{a}") / F.col("n") / UNITS for a in names})
    for i, a in enumerate(names):  # the factor L of the spread L L', row by row
        for j, b in enumerate(names[: i + 1]):
            spread = (F.col(f"q_{a}_{b}") / F.col("n") / UNITS**2 - F.col(f"m_{a}") * F.col(f"m_{b}")) * widen
            rest = spread + (LEAST_SPREAD[a] ** 2 if i == j else 0.0)
            for c in names[:j]:
                rest = rest - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            least = F.lit(LEAST_SPREAD[a] ** 2 / 4)
            found = found.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(rest, least)) if i == j else rest / F.col(f"l_{b}_{b}"))
    return materialize(found.drop("n", *sums))


def _distances(vectors: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` of each vector from its cell's estimate."""
    names = list(LEAST_SPREAD)
    joined = vectors.join(lookup_side(estimate), "cell")
    for i, a in enumerate(names):
        rest = F.col(a) / UNITS - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        joined = joined.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    return joined.withColumn("distance", sum(F.col(f"z_{a}") ** 2 for a in names)).select(*vectors.columns, "distance")


def _medians(vectors: DataFrame) -> DataFrame:
    """An estimate of each cell from the medians of its ``vectors`` and of their deviations."""
    names = list(LEAST_SPREAD)
    centre = materialize(vectors.groupBy("cell").agg(*(F.median(a).alias(f"m_{a}") for a in names)))
    apart = vectors.join(lookup_side(centre), "cell")
    found = apart.groupBy("cell").agg(
        *(F.first(f"m_{a}").alias(f"c_{a}") for a in names),
        *(F.median(F.abs(F.col(a) - F.col(f"m_{a}"))).alias(f"d_{a}") for a in names),
    )
    columns = {f"m_{a}": F.col(f"c_{a}") / UNITS for a in names}
    for i, a in enumerate(names):
        # a normal distribution's standard deviation is 1.4826 times its median deviation
        columns[f"l_{a}_{a}"] = F.sqrt((1.4826 * F.col(f"d_{a}") / UNITS) ** 2 + LEAST_SPREAD[a] ** 2)
        columns |= {f"l_{a}_{b}": F.lit(0.0) for b in names[:i]}
    return materialize(found.select("cell", *(v.alias(k) for k, v in columns.items())))


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimate of each ``cell`` of ``vectors``.

    The first centre and spread are medians. Each round fits both to the `SUPPORT` share
    of vectors that is nearest by the round before; this can only lower the determinant. The share
    is cut at the edge of a bin of distances about 3% wide, so that no cell is
    sorted. A last fit takes in all vectors within the 97.5% limit.
    """
    estimate = _medians(vectors)
    for _ in range(ROUNDS):
        near = _distances(vectors, estimate).withColumn("bin", F.floor(32 * F.log(F.col("distance") + 1e-6)))
        bins = near.groupBy("cell", "bin").agg(F.count("*").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("cell").orderBy("bin"))
        total = F.sum("n").over(Window.partitionBy("cell"))
        edge = (
            bins.withColumns({"upto": upto, "total": total})
            .filter(F.col("upto") >= SUPPORT * F.col("total"))
            .groupBy("cell")
            .agg(F.min("bin").alias("edge"))
        )
        estimate = _estimate(near.join(lookup_side(materialize(edge)), "cell").filter("bin <= edge"), SUPPORT)
    limit = chi_square_limit(0.025, len(LEAST_SPREAD))
    return _estimate(_distances(vectors, estimate).filter(F.col("distance") <= limit), 0.975)


def judge(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, distance (null if base_failed) and kept. Null texts have no
    words and fail. Null languages and sources form cells of their own. Repeated
    rows are judged alike. Cells with fewer than `LEAST_CELL` documents share one
    estimate. Other columns are ignored.
    """
    cell = F.xxhash64("lang", F.col("lang").isNull(), "source", F.col("source").isNull())
    counted = text_statistics(docs.select("doc_id", "text", cell.alias("cell"))).drop("text")
    counted = materialize(counted.withColumn("base_failed", base_failed()))
    fit = counted.filter("not base_failed")
    small = materialize(fit.groupBy("cell").count().filter(F.col("count") < LEAST_CELL).select("cell", F.lit(True).alias("small")))
    cells = counted.join(lookup_side(small), "cell", "left").withColumn("cell", F.when(F.col("small"), 0).otherwise(F.col("cell")))
    vectors = cells.drop("small").withColumns({k: F.when(~F.col("base_failed"), v) for k, v in _vector().items()})
    estimate = robust_estimates(vectors.filter("not base_failed").select("cell", *LEAST_SPREAD))
    passed = _distances(vectors.filter("not base_failed"), estimate)
    failed = vectors.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    limit = chi_square_limit(RARE, len(LEAST_SPREAD))
    kept = F.coalesce(F.col("distance") <= limit, F.lit(False))
    return passed.unionByName(failed).withColumn("kept", kept).drop("cell", *LEAST_SPREAD)


def documents_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents and whether the quality rules keep them."""
    return judge(table(spark, folder, "documents"))
