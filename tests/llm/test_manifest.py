"""The manifest against a plain Merkle tree; all texts and damages are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from amaka.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int, root string, path string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def beside(levels, k):
    """(left, right) digests of place k at each level."""
    for level in levels[:-1]:
        start = k // 3 * 3
        yield "".join(level[start:k]), "".join(level[k + 1 : start + 3])
        k //= 3


def plain(rows, damaged):
    """What the manifest should say of each row."""
    held = {}
    for row in rows:
        ids = held.setdefault(row[1], {})
        ids[row[0]] = min(leaf(row), ids.get(row[0], "~"))
    first = lambda v: (v is not None, v if isinstance(v, int) else (v or "").encode())
    sources = sorted(held, key=first)
    trees = {s: levels_of([held[s][i] for i in sorted(held[s], key=first)]) for s in sources}
    top = levels_of([trees[s][-1][0] for s in sources])
    for row in rows:
        ids = sorted(held[row[1]], key=first)
        path = [*beside(trees[row[1]], ids.index(row[0])), *beside(top, sources.index(row[1]))]
        folded = leaf(damaged(row))
        for left, right in path:
            folded = digest(left, folded, right)
        proof = digest(*(s for pair in path for s in pair))
        yield row[0], row[1], leaf(row), trees[row[1]][-1][0], top[-1][0], proof, folded, folded == top[-1][0]


def check(spark, rows):
    damaged = lambda r: (*r[:4], r[4].replace("\n", "") if r[4] and r[0] is not None and r[0] % 2 == 0 else r[4])
    frame = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(5)
    text = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = frame.withColumns({"leaf": manifest.leaf_digest(), "received": manifest.leaf_digest(text=text)})
    columns = ["doc_id", "source", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = manifest.prove(leaves).select(columns).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain(rows, damaged)))
    return found


def test_manifest_equals_plain_tree(spark):
    rng = random.Random(2)
    sources = ["hot"] * 9 + ["é", "z", "Z", "", None]
    ids = [*range(-40, 900), *(rng.randrange(-(1 << 63), 1 << 63) for _ in range(60)), (1 << 63) - 1, -(1 << 63)]
    rows = [(i, rng.choice(sources), rng.choice(["en", None]), rng.choice([3, None]), rng.choice(["a\nb", "", None, "\n", f"{i}é"])) for i in ids]
    found = check(spark, [*rows, (5, "alone", "en", 1, "x\n"), (9, "few", "en", 1, "x"), (7, "few", "en", 1, "x")])
    assert {r.verified for r in found} == {True, False}


def test_rows_that_share_an_id(spark):
    """Only rows equal to the one that the manifest holds are verified."""
    rows = [(k, "a", None, None, "x") for k in range(300)]
    rows += [(4, "a", None, None, t) for t in ("y", "y", "x\n")] + [(None, "a", None, None, t) for t in ("p", "q", "q")]
    check(spark, rows)


def test_one_row_and_no_rows(spark):
    [only] = check(spark, [(1, None, None, None, None)])
    assert only.root == only.leaf and only.proof_sha256 == digest()
    leaves = spark.createDataFrame([], SCHEMA).withColumns({"leaf": manifest.leaf_digest(), "received": manifest.leaf_digest()})
    assert manifest.prove(leaves).count() == 0
