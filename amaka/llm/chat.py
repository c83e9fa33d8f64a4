"""Chat formatting: conversations of typed content parts as training text.

A turn's parts (text, image, audio, document) are visited in order and
flattened into one string, where each attachment becomes a placeholder; its
reference and the tokens that the placeholder expands to are recorded. Turns
are framed by control strings, and control strings inside texts are escaped, so
that no text can open or close a turn and every text can be read back.

Everything is made of DataFrame functions. One conversation is one row of the
result, so it must fit into a row (2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"

#: What begins a control string, here or in common templates (</s>, [INST], <<SYS>>): the first
#: character, if the text after it goes on like one, ends before that can be told, or is a backslash.
CONTROL = r"<(?=\\|\||<|/?s?\z|/?s>)|\[(?=\\|/?\z|/?I)"

#: Tokens that one unit of an attachment expands to: a tile of an image, a
#: second of audio, a page of a document.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}

PART = "struct<type:string,text:string,ref:string,units:double>"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string.

    No other < or [ is followed by a backslash then, so every text can be read back, also after
    it was joined to others.
    """
    return F.regexp_replace(text, f"(?:{CONTROL})", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\", "$1")


def text_part(text: Column) -> Column:
    """The parts of a turn that has only a text."""
    return F.array(F.struct(F.lit("text"), text, F.lit(None), F.lit(None)).cast(PART))


def _visit(part: Column) -> Column:
    """A part's place in the flattened text."""
    kind = F.coalesce(part["type"], F.lit("text"))
    return F.when(kind == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), F.when(kind.isin(*UNIT_TOKENS), kind).otherwise("document"), F.lit("|>"))
    )


def _expanded(part: Column) -> Column:
    """Tokens that an attachment's placeholder expands to; one unit if unknown."""
    rate = F.lit(UNIT_TOKENS["document"])
    for kind, tokens in UNIT_TOKENS.items():
        rate = F.when(part["type"] == kind, tokens).otherwise(rate)
    return F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate).cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts).

    Returns conv_id, ``text``, ``segments`` (the text in pieces, each with whether
    it is learned: the assistant's contents are), ``attachments`` (turn, part, type,
    ref and expanded tokens, in order) and ``expanded_tokens``, their sum.

    Turns are ordered by number, null first; turns that share a number by role
    and content. Repeated rows are turns of their own. Null parts and texts are
    empty, a null role is the empty role, a part of unknown type counts as a
    document. Rows with a null conv_id form one conversation. Other columns are ignored.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    listed = F.transform(
        parts,
        lambda p, i: F.struct(
            F.col("turn").alias("turn"), i.alias("part"), p["type"].alias("type"), p["ref"].alias("ref"), _expanded(p).alias("tokens")
        ),
    )
    visited = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.array_join(F.transform(parts, _visit), "").alias("content"),
            F.filter(listed, lambda a: F.coalesce(a["type"], F.lit("text")) != "text").alias("attachments"),
        ).alias("visited"),
    )
    piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    framed = lambda t: F.array(
        piece(F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY)), F.lit(False)),
        piece(t["content"], t["role"] == "assistant"),
        piece(F.lit(END), F.lit(False)),
    )
    return (
        visited.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("visited")).alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", framed)).alias("segments"),
            F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
        )
        .select(
            "conv_id",
            F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"),
            "segments",
            "attachments",
            F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    framed = F.filter(F.split(text, END.replace("|", r"\|")), lambda t: t != "")
    return F.transform(
        framed,
        lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, len(TURN) + 1, 2**31 - 1), BODY, 1)).alias("role"),
            unescape(F.substring_index(t, BODY, -1)).alias("text"),
        ),
    )


def learned_text(segments: Column) -> Column:
    """All text that the loss covers, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) and digest what reads back.

    ``turns_sha256`` covers the role, a newline, the text and a newline of every
    turn, ``loss_sha256`` all text under the loss.
    """
    formatted = format_conversations(conversations.withColumn("parts", text_part(F.col("text"))))
    read = formatted.select(
        "conv_id", "text", read_turns(F.col("text")).alias("turns"), learned_text(F.col("segments")).alias("learned")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
