"""Any text reads back from a formatted conversation; the texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from amaka.llm import chat

PIECES = ["<", "[", "/", "\\", "|", ">", "]", "s", "end", "INST", "SYS", "<|end|>", "<|turn|>", "</s>", "[/INST]", "<<SYS>>", "<|body|>", " ", "\n", "é"]


def test_texts_in_parts_read_back(spark):
    rng = random.Random(6)
    text = lambda: "".join(rng.choices(PIECES, k=rng.randint(0, 9)))
    turns = [(c, t, text(), [("text", text(), None, None) for _ in range(rng.randint(1, 5))]) for c in range(300) for t in range(3)]
    turns += [(300, 0, "user", [("text", "a <", None, None), ("text", "|end|>", None, None), ("text", " b" * 500_000, None, None)])]
    frame = spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    frame = frame.withColumns({"segments": F.lit(1), "attachments": F.lit(2), "text": F.lit("clash")})
    formatted = chat.format_conversations(frame)
    found = {r.conv_id: r for r in formatted.select("conv_id", "text", chat.read_turns(F.col("text")).alias("turns")).collect()}
    assert len(found) == 301
    for conv in found:
        own = [(role, "".join(p[1] for p in parts)) for c, _, role, parts in turns if c == conv]
        assert [(t.role, t.text) for t in found[conv].turns] == own
        assert not any(c in found[conv].text for c in ("</s>", "[/INST]", "<<SYS>>", "[INST]"))
        assert found[conv].text.count("<|") == 3 * len(own)
    assert chat.conversation_digests(frame.limit(0)).count() == 0
