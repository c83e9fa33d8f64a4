"""Importance resampling against a plain version; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from amaka.llm import resampling

SCHEMA = "doc_id long, text string, score string, rank int, n_features string"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, target, percent=10):
    bucket = lambda w: zlib.crc32(w.encode()) % 10_000
    s = Counter(bucket(w) for _, t in docs for w in words(t))
    t = Counter(bucket(w) for text in target for w in words(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, text in docs:
        own = words(text)
        weight = sum(gain(bucket(w)) for w in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = Counter()
    drawn = [(*r, k) for k, r in enumerate(able[: len(able) * percent // 100], 1)]
    ranks.update(r[:4] for r in drawn)
    return sorted(map(str, drawn + [(*r, None) for r in (Counter(rows) - ranks).elements()]))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    known = ["Élan", "x1", "straße", "Of", "the", "a-b", "日本", *("".join(rng.choices("abcde", k=3)) for _ in range(60))]
    docs = [(i, " ".join(rng.choices(known, k=rng.choice([3, 19, 20, 60])))) for i in range(700)]
    odd = [(None, "word " * 30), (701, None), (702, ""), (703, " \n!?"), (704, "long word " * 120_000), docs[5], docs[5]]
    return docs + odd, [" ".join(rng.choices(known[:20], k=40)) for _ in range(9)] + [None]


def rows_of(frame):
    return sorted(str((r.doc_id, r.n_features, r.weight, r.score, r["rank"])) for r in frame.collect())


@pytest.mark.parametrize("percent", [10, 100])
def test_draw_equals_plain_version(spark, corpus, percent):
    docs, target = corpus
    frame = spark.createDataFrame([(i, t, "s", 7, "n") for i, t in docs], SCHEMA).repartition(3)
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert rows_of(found) == plain(docs, target, percent)


def test_ties_go_to_smaller_ids_and_repeats_fill_the_last_places(spark):
    text = "same words here " * 8
    docs = spark.createDataFrame([(1, text)] * 55 + [(2, text)] * 5, "doc_id long, text string")
    found = resampling.resample(docs, docs, 50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 31))
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).filter("rank IS NOT NULL").count() == 6


def test_value_at_equals_sorting(spark):
    rng = random.Random(4)
    values = [rng.choice([-70_000, 3, 3, rng.randint(-90, 5_000_000)]) for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in values], "v long").cache()
    for place in (1, 2, 150, 299, 300):
        value = sorted(values)[place - 1]
        assert resampling.value_at(rows, "v", place) == (value, sum(v < value for v in values))
