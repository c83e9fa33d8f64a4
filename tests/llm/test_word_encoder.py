"""The word encoder against the tokenizers library on texts put together at random for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from amaka.llm import tokens

PIECES = [
    "a", "B", "É", "İ", "ß", "µ", "ſ", "Σ", "ς", "中", "한", "ᄒ", "ᅡ", "'s", "'", "9", " ", "\n", " ", " ", "é", "!", "...", "_",
    "-", "<|endoftext|>", "ﬁ", "ª", "\x1c", "\x85", "😀", "ख", "्", "x" * 30, "word ", "The ", "\0",
]


@pytest.mark.parametrize("known_bytes", [0, 2000, tokens.KNOWN_BYTES])
def test_equals_the_library_however_much_it_remembers(monkeypatch, known_bytes):
    monkeypatch.setattr(tokens, "KNOWN_BYTES", known_bytes)
    with open(tokens.default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    encoder, library, draw = tokens.WordEncoder(spec), Tokenizer.from_str(spec), random.Random(7)
    for _ in range(12):
        texts = ["".join(draw.choices(PIECES, k=draw.randrange(25))) for _ in range(400)]
        found = library.encode_batch_fast(texts, add_special_tokens=False)
        assert encoder.encode(pa.array(texts)).to_pylist() == [np.array(f.ids, encoder.dtype).tobytes() for f in found]
        assert encoder.recent.words.nbytes <= known_bytes + 2_000_000
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []
    assert encoder.encode(pa.array(["", " \n"])).to_pylist() == [b"", b""]


def test_other_tokenizers_keep_all_their_steps():
    """Only steps that can't change lower-case Latin words are left out."""
    split, last = {"type": "Split", "pattern": {"Regex": "x"}}, {"type": "ByteLevel"}
    spec = {"normalizer": {"normalizers": [{"type": "NFC"}, {"type": "Lowercase"}]}, "pre_tokenizer": {"pretokenizers": [split, last]}}
    assert tokens.without_idle_steps(spec)["normalizer"] is None
    assert tokens.without_idle_steps(spec | {"normalizer": {"normalizers": [{"type": "StripAccents"}]}}) is None
    assert tokens.without_idle_steps(spec | {"pre_tokenizer": {"type": "Whitespace"}}) is None
