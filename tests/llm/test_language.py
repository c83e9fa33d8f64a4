"""The byte network against plain formulas, and held-out texts of three made-up languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from amaka.llm import language

SCHEMA = "doc_id long, text string, lang string, score string, lang_pred int"


def test_answers_equal_a_plain_convolution():
    network = language.untrained(["a", "b"])
    windows = np.random.default_rng(1).integers(0, 256, (3, language.WINDOW)).astype(np.uint8)
    for window, found in zip(windows, language.probabilities(network, windows), strict=True):
        pooled = []
        for k, width in enumerate(language.WIDTHS):
            weights, bias = network.parts[1 + 2 * k : 3 + 2 * k]
            places = range(language.WINDOW - width + 1)
            answers = [np.concatenate([network.parts[0][b] for b in window[p : p + width]]) @ weights + bias for p in places]
            pooled.append(np.maximum(np.max(answers, axis=0), 0))
        raised = np.exp(np.concatenate(pooled) @ network.parts[-2] + network.parts[-1])
        assert found == pytest.approx(raised / raised.sum(), rel=1e-4)


def test_gradients_equal_differences():
    network = language.untrained(["a", "b", "c"])
    network = network._replace(parts=[p.astype(float) for p in network.parts])
    draw = np.random.default_rng(2)
    windows, labels = draw.integers(0, 256, (4, language.WINDOW)).astype(np.uint8), np.array([0, 2, 1, 2])
    loss = lambda: -np.log(language.probabilities(network, windows)[np.arange(4), labels]).mean()
    for part, slopes in zip(network.parts, language.gradients(network, windows, labels), strict=True):
        for at in np.argsort(-np.abs(slopes), axis=None)[[0, 1, 5 % slopes.size]]:
            at = np.unravel_index(at % slopes.size, part.shape)
            before, losses = part[at], []
            for step in (1e-6, -1e-6):
                part[at] = before + step
                losses.append(loss())
            part[at] = before
            assert slopes[at] == pytest.approx((losses[0] - losses[1]) / 2e-6, rel=1e-3, abs=1e-8)


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(5)
    syllables = {"xx": ["ka", "to", "mi"], "yy": ["schl", "eu", "tz"], "zz": ["ão", "lh", "es"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(k, text(lang, rng.choice([6, 80])), lang) for k in range(900) for lang in [rng.choice(["xx", "xx", "xx", "yy", "zz"])]]
    odd = [(None, text("yy", 9), None), (901, None, "xx"), (902, "", "xx"), (903, "12 !\n", "yy"), (904, text("zz", 90_000), None), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows + odd], SCHEMA).repartition(4)
    network = language.fit(language.labelled_texts(docs))
    assert language.identify(docs.limit(0), network).count() == 0
    return language.identify(docs, network).collect(), {r[0]: r[2] for r in rows}


def test_texts_get_their_language(found):
    answers, truth = found
    assert len(answers) == 907
    right = [truth[r.doc_id] == r.lang_pred for r in answers if r.doc_id in truth]
    assert sum(right) > 0.98 * len(right)
    odd = {r.doc_id: r for r in answers if r.doc_id not in truth}
    assert [odd[k].lang_pred for k in (None, 901, 902, 903, 904)] == ["yy", "und", "und", "und", "zz"]
    assert all(0 <= r.score <= 1 for r in answers) and odd[901].score == 0


def test_sample_leaves_out_held_out_rows_and_counts_copies_once(spark):
    rows = [(k, f"text {k % 50}", "xx" if k % 2 else "yy") for k in range(400)]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA)
    texts = language.labelled_texts(docs).collect()
    assert len(texts) == len({(r.text, r.lang) for r in texts}) == 50
    nothing = language.fit(language.labelled_texts(docs.limit(0)))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
