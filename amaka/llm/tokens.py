"""Token-id shards: raw little-endian ids with a perfect-hash index of documents.

A shard is one file. The ids of its documents stand one after another in
ascending doc_id order, each document closed by the end id, and nothing between
them, so a trainer can map the file and read ids at any offset. An index
follows the ids. A minimal perfect hash sends each document key to a slot of its own, which
holds a fingerprint of the key and the number of its first record; looking a
key up takes one hash and one comparison however many documents there are.

Spark's text writer writes the shards, with the end id as record separator, so
they can go to any file system that Spark reaches, and a lost task leaves no half
file behind.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from amaka.llm.common import kept_in_worker, lookup_side, table
from amaka.session import materialize, run_folder

#: Text bytes that make up a shard: they grow with the input, so that there are no more than
#: some thousand shards until they reach the upper limit.
SHARD_BYTES = 8 << 20, 128 << 20
SHARDS = 4096

#: Bytes of words and ids that a worker learns before it forgets those not met since it last forgot.
KNOWN_BYTES = 8 << 20

#: Texts that are encoded together.
TEXTS = 1024

#: Words of more bytes are forgotten after the texts in which they stand.
REPEATED = 24

#: Unknown words that are encoded together.
LINE = 64

#: A null doc_id is stored as this key.
NULL_KEY = -(1 << 63)

#: Letters and the ASCII marks after them (no apostrophe), encoded apart. The dotted capital I
#: isn't among them: its lower case ends with a mark.
LETTERS_AND_MARKS = r"^(?P<letters>[^\P{L}\x{130}]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"

#: Words whose lower case is a matter of single letters.
LATIN = r"^[A-Za-z\x{AA}\x{B5}\x{BA}\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}]+$"

TRAILER = 6  # int64 fields that close an index


class Words(NamedTuple):
    """Distinct words and the ids of each as little-endian bytes."""

    words: pa.StringArray
    ids: pa.BinaryArray

    @classmethod
    def none(cls) -> Words:
        return cls(pa.array([], pa.string()), pa.array([], pa.binary()))

    def and_also(self, *others: Words) -> Words:
        return Words(*map(pa.concat_arrays, zip(self, *others, strict=True)))

    def where(self, mask: pa.BooleanArray) -> Words:
        return Words(self.words.filter(mask), self.ids.filter(mask))

    def known(self, words: pa.StringArray) -> tuple[Words, pa.StringArray]:
        """Those of ``words`` that are here, and the others."""
        at = pc.index_in(words, value_set=self.words)
        here = at.is_valid()
        return Words(words.filter(here), self.ids.take(at.drop_null())), words.filter(pc.invert(here))


def without_idle_steps(spec: dict) -> dict | None:
    """The tokenizer without the steps that leave words of lower-case Latin letters as they are.

    None if it may have other steps.
    """
    normal = (spec.get("normalizer") or {}).get("normalizers", [])
    before = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    idle = all(step["type"] in ("NFC", "Lowercase") or step.get("pattern") == {"Regex": r"\s+"} for step in normal)
    if not idle or [step["type"] for step in before] != ["Split", "ByteLevel"]:
        return None
    steps = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, before[1]]}
    return spec | {"normalizer": None, "pre_tokenizer": steps, "added_tokens": []}


class WordEncoder:
    """Encodes texts with a tokenizer that never joins letters to marks or white space.

    Such a tokenizer gives a text the ids of its words one after another, so
    the library encodes each distinct word once. Words are kept in Arrow arrays,
    which take a fraction of the memory of Python strings.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core has a task of its own, and threads hold memory
        self.tokenizer = Tokenizer.from_str(spec)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.recent = Words.none()
        self.older = Words.none()
        parts = json.loads(spec)
        self.lowers = '"Lowercase"' in json.dumps(parts.get("normalizer"))
        short = without_idle_steps(parts) if self.lowers else None
        self.latin_tokenizer = Tokenizer.from_str(json.dumps(short)) if short else self.tokenizer
        suffix = parts["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _learn(self, words: pa.StringArray) -> Words:
        """Encode new words, each as its letters and the marks after them if it has no other parts."""
        split = pc.extract_regex(words, LETTERS_AND_MARKS)
        simple = split.is_valid()
        letters, marks = split.filter(simple).flatten()
        if self.lowers:
            letters = pc.if_else(pc.match_substring_regex(letters, LATIN), pc.utf8_lower(letters), letters)
        parts, new = self.recent.known(pc.unique(letters))
        latin = pc.match_substring_regex(new, LATIN)
        parts = parts.and_also(
            self._encode_lines(self.latin_tokenizer, new.filter(latin)),
            self._encode_lines(self.tokenizer, new.filter(pc.invert(latin))),
        )
        ends = self._encode_each(pc.unique(marks))
        ids = pc.binary_join_element_wise(
            parts.ids.take(pc.index_in(letters, value_set=parts.words)), ends.ids.take(pc.index_in(marks, value_set=ends.words)), b""
        )
        return Words(words.filter(simple), ids).and_also(self._encode_each(words.filter(pc.invert(simple))))

    def _encode_each(self, words: pa.StringArray) -> Words:
        found = self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
        return Words(words, pa.array([np.array(f.ids, self.dtype).tobytes() for f in found], pa.binary()))

    def _encode_lines(self, tokenizer: Tokenizer, words: pa.StringArray) -> Words:
        """Encode words of letters many at a time.

        Each word has at least one id that ends a word. If a line has just one for
        each of its words, they tell where its words end; other lines are encoded word by word.
        """
        lines = [" ".join(words[k : k + LINE].to_pylist()) for k in range(0, len(words), LINE)]
        found = [np.array(f.ids, self.dtype) for f in tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        sizes = np.minimum(LINE, len(words) - LINE * np.arange(len(lines)))
        clear = np.array([np.count_nonzero(self.ends_word[ids]) for ids in found], int) == sizes
        ids = np.concatenate([np.zeros(0, self.dtype), *itertools.compress(found, clear)])
        ends = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1).astype(np.int32) * np.int32(self.dtype.itemsize)
        coded = pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(ids.tobytes())])
        told = pa.array(np.repeat(clear, sizes), pa.bool_())
        return Words(words.filter(told), coded).and_also(self._encode_each(words.filter(pc.invert(told))))

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """The ids of each text as little-endian bytes."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        if self.recent.words.nbytes + self.recent.ids.nbytes > KNOWN_BYTES:
            self.recent, self.older = Words.none(), self.recent
        recent, missing = self.recent.known(coded.dictionary)
        met, new = self.older.known(missing)
        fresh = met.and_also(self._learn(new))
        here = recent.and_also(fresh)
        self.recent = self.recent.and_also(fresh.where(pc.less_equal(pc.binary_length(fresh.words), REPEATED)))
        ids = here.ids.take(pc.index_in(coded.dictionary, value_set=here.words)).take(coded.indices)
        first_words = split.offsets.to_numpy() - split.offsets[0].as_py()
        starts = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1)[first_words] if len(ids) else np.zeros(len(texts) + 1, np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(starts.tobytes()), ids.buffers()[2]])


def _mix(keys: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """A well-mixed unsigned hash of int64 keys."""
    step = (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = keys.astype(np.int64).view(np.uint64) + step
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Seeds, one per bucket, that send ``keys`` (distinct) to slots 0..len(keys)-1.

    Buckets are placed from the largest down, each with the first seed that
    finds free slots for all its keys. A bucket of one key names its slot: -1 - slot.
    """
    n = len(keys)
    seeds = np.zeros(max(1, n // 3), np.int64)
    bucket = _mix(keys, 0) % np.uint64(len(seeds))
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=np.uint64(len(seeds))))
    groups = sorted(np.split(keys[order], starts[1:]) if n else [], key=len, reverse=True)
    taken = np.zeros(n, bool)
    free = None
    for group in groups:
        at = int(_mix(group[:1], 0)[0] % np.uint64(len(seeds)))
        if len(group) == 1:
            free = iter(np.flatnonzero(~taken)) if free is None else free
            seeds[at] = -1 - next(free)
            continue
        first = 1
        while not seeds[at]:
            tries = np.arange(first, first + 32)
            slots = np.sort((_mix(group[None, :], tries[:, None]) % np.uint64(n)).astype(np.int64), axis=1)
            good = ~taken[slots].any(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
            if good.any():
                seeds[at] = tries[good.argmax()]
                taken[slots[good.argmax()]] = True
            first += 32
    return seeds


def slots_of(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key in a table of ``n``; any slot for a key that isn't in it."""
    seed = seeds[(_mix(keys, 0) % np.uint64(len(seeds))).astype(np.int64)]
    return np.where(seed < 0, -1 - seed, (_mix(keys, np.maximum(seed, 0)) % np.uint64(max(n, 1))).astype(np.int64))


def build_index(keys: np.ndarray, ends: np.ndarray, width: int) -> bytes:
    """The index of records with ascending ``keys`` that end before id number ``ends``."""
    distinct, first = np.unique(keys, return_index=True)
    seeds = perfect_hash(distinct)
    slots = np.zeros((len(distinct), 2), np.int64)
    slots[slots_of(distinct, seeds, len(distinct))] = np.stack([first, (_mix(distinct, 1 << 20) >> np.uint64(32)).astype(np.int64)], axis=1)
    trailer = [len(seeds), len(distinct), len(keys), int(ends[-1]) if len(ends) else 0, width, 1]
    return b"".join(a.astype("<i8").tobytes() for a in (seeds, slots, keys, ends, np.array(trailer)))


class Record(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray


class Shard:
    """A shard's bytes (or a memory map of them), read without copying."""

    def __init__(self, data: bytes):
        buckets, distinct, records, total, self.width, version = map(int, self._fields(data, TRAILER))
        if version != 1:
            raise ValueError("not a shard of token ids")
        back = TRAILER + buckets + 2 * distinct + 2 * records
        fields = self._fields(data, back)
        self.seeds, slots, self.keys, self.ends, _ = np.split(fields, np.cumsum([buckets, 2 * distinct, records, records]))
        self.slots = slots.reshape(-1, 2)
        self.ids = np.frombuffer(data, f"<u{self.width}", total)

    @staticmethod
    def _fields(data: bytes, n: int) -> np.ndarray:
        """The last ``n`` int64 fields; one separator of 2 or 4 bytes follows them."""
        size = len(data) % 2 or len(data)
        for width in (2, 4):
            tail = np.frombuffer(data, "<i8", TRAILER, size - width - 8 * TRAILER)
            if tail[-1] == 1 and tail[-2] == width:
                return np.frombuffer(data, "<i8", n, size - width - 8 * n)
        raise ValueError("not a shard of token ids")

    def record(self, number: int) -> Record:
        start = int(self.ends[number - 1]) if number else 0
        key = int(self.keys[number])
        return Record(None if key == NULL_KEY else key, start, self.ids[start : int(self.ends[number])])

    def first_records(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's first record, or -1 if the shard doesn't hold it."""
        if not len(self.slots):
            return np.full(len(keys), -1)
        first, mark = self.slots[slots_of(keys, self.seeds, len(self.slots))].T
        return np.where(mark == (_mix(keys, 1 << 20) >> np.uint64(32)).astype(np.int64), first, -1)

    def find(self, doc_id: int | None) -> Record | None:
        """The first record of a document, or None if the shard doesn't hold it."""
        [first] = self.first_records(np.array([NULL_KEY if doc_id is None else doc_id], np.int64))
        return self.record(int(first)) if first >= 0 else None

    def __iter__(self) -> Iterator[Record]:
        """All records, each document looked up by its key; its repeated records follow the first."""
        keys, repeats = np.unique(self.keys, return_counts=True)
        for key, first, n in zip(keys.tolist(), self.first_records(keys).tolist(), repeats.tolist(), strict=True):
            if first < 0 or self.keys[first] != key:
                raise ValueError(f"the index doesn't lead to document {key}")
            yield from map(self.record, range(first, first + n))


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) into shards under ``folder``.

    ``tokenizer`` is the path of a tokenizer file on the submitting machine; it
    must keep letters, marks and white space apart (see `WordEncoder`). Null
    texts count as empty: their record is the end id alone. Repeated doc_ids
    keep all their records, side by side; null ones come first. An empty table
    gives a folder without shards. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    dtype = WordEncoder(spec).dtype
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bytes = min(max(SHARD_BYTES[0], size // SHARDS), SHARD_BYTES[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, sizes = kept_in_worker(WordEncoder, spec), [], []
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                part = batch.slice(start, TEXTS)
                ids = encoder.encode(part.column(1))
                keys += [NULL_KEY if k is None else k for k in part.column(0).to_pylist()]
                sizes += (pc.binary_length(ids).to_numpy() // dtype.itemsize + 1).tolist()
                yield pa.RecordBatch.from_arrays([ids], ["value"])
        if keys:
            index = build_index(np.array(keys, np.int64), np.cumsum(sizes), dtype.itemsize)
            yield pa.RecordBatch.from_arrays([pa.array([index], pa.binary())], ["value"])

    end = int(end_id).to_bytes(dtype.itemsize, "little").decode("latin-1")
    (
        rows.repartitionByRange(int(size // shard_bytes) + 1, "doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(run, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", end)
        .option("encoding", "ISO-8859-1")
        .text(folder)
    )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """(shard, doc_id, first, n_tokens, ids) of every record, end id included.

    ``first`` counts the shard's ids before the record; ``ids`` holds them as
    little-endian unsigned 32-bit integers. Shards are numbered in doc_id order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shard = Shard(content.as_buffer())
                for found in itertools.batched(shard, 512):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([number] * len(found), pa.int64()),
                            pa.array([r.doc_id for r in found], pa.int64()),
                            pa.array([r.start for r in found], pa.int64()),
                            pa.array([len(r.ids) for r in found], pa.int64()),
                            pa.array([r.ids.astype("<u4").tobytes() for r in found], pa.binary()),
                        ],
                        ["shard", "doc_id", "first", "n_tokens", "ids"],
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")
    return files.select(number.alias("shard"), "content").mapInArrow(
        run, "shard long, doc_id long, first long, n_tokens long, ids binary"
    )


def token_table(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write ``docs`` as shards under ``folder`` and list them as read back.

    Returns (doc_id, start, n_tokens, ids_crc32): ``start`` counts the ids of
    all records before this one, and the checksum covers the record's ids as
    little-endian unsigned 32-bit integers. See `write_shards` for odd rows.
    """
    spark = docs.sparkSession
    write_shards(docs, folder, tokenizer, end_id)
    records = materialize(
        read_shards(spark, folder).select("shard", "doc_id", "first", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    )
    before = F.sum("total").over(Window.orderBy("shard")) - F.col("total")  # one row per shard
    shards = records.groupBy("shard").agg(F.sum("n_tokens").alias("total")).select("shard", before.alias("before"))
    return records.join(lookup_side(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )


def documents_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into token-id shards and list each document's place and checksum."""
    return token_table(table(spark, folder, "documents"), run_folder(spark, "token-shards"), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
