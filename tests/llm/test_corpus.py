"""The corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from amaka.llm import chat, decontamination, html_text, mixing, quality_model, quality_rules, simhash, tokens, toxicity, warc
from amaka.session import run_folder

DOCS = "doc_id long, text string, lang string, source string, component_id string, score string, cell string"


def documents(spark, rows):
    """Documents with a few columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "en", s, "x", "y", "z") for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    words = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    rows = []
    for i in range(160):
        text = " ".join(rng.choices(words, k=rng.choice([3, 30, 200])))
        rows.append((i, text, rng.choice(["a", "b", None])))
        if i % 9 == 0:  # near and exact copies
            rows.append((1000 + i, text + " " + rng.choice(words), "a"))
            rows.append((2000 + i, text.upper(), "b"))
    return [*rows, (None, "no id", "a"), (5000, None, "a"), (5001, "", None), (5002, " \n\t", "b"), rows[0], rows[0]]


def test_near_duplicates_equal_all_pairs(spark, corpus):
    found = simhash.near_duplicates(documents(spark, corpus), radius=2).collect()
    prints = {r.fingerprint & 0xFFFFFFFFFFFFFFFF for r in found}
    root = {p: p for p in prints}
    for _ in prints:
        before = dict(root)
        for a in prints:
            root[a] = min(root[b] for b in prints if (a ^ b).bit_count() <= 2)
        if root == before:
            break
    group = lambda r: root[r.fingerprint & 0xFFFFFFFFFFFFFFFF]
    first = {}
    for r in found:
        if r.doc_id is not None:
            first[group(r)] = min(first.get(group(r), r.doc_id), r.doc_id)
    assert len(found) == len(corpus)
    assert all(r.component_id == first.get(group(r)) for r in found)
    assert simhash.near_duplicates(documents(spark, corpus).limit(0)).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_bit_sliced_pairs_equal_all_pairs(radius):
    rng = np.random.default_rng(radius)
    values = np.unique(rng.integers(0, 1 << 10, 150).astype(np.uint64))
    left = np.arange(len(values))[::-1]
    i, j = simhash.close_pairs(values, left, 16, radius)
    expected = {(a, b) for a in range(len(values)) for b in range(a + 1, len(values)) if int(values[a] ^ values[b]).bit_count() <= radius}
    assert set(zip(i.tolist(), j.tolist(), strict=True)) == expected


def water_filled(sizes, weights, epochs):
    """Targets by clamping and sharing again until no source is above its cap."""
    target, left, open_ = {}, float(sum(sizes)), set(range(len(sizes)))
    while True:
        share = {k: left * weights[k] / sum(weights[j] for j in open_) for k in open_}
        over = {k for k in open_ if share[k] > epochs * sizes[k]}
        if not over:
            return [target.get(k, share.get(k)) for k in range(len(sizes))]
        for k in over:
            target[k] = epochs * sizes[k]
            left -= target[k]
        open_ -= over


def test_targets_equal_repeated_clamping(spark):
    sizes, weights = [10, 5000, 40, 900, 300, 0], [5.0, 2.0, 1.0, 5.0, 2.0, 1.0]
    rows = [(f"s{k}", s, w) for k, (s, w) in enumerate(zip(sizes, weights, strict=True))]
    got = mixing.targets(spark.createDataFrame(rows, "source string, source_size long, weight double"), 3.0, 1.0).collect()
    assert [r.target for r in sorted(got)] == pytest.approx(water_filled(sizes, weights, 3.0))


def test_mix_meets_targets_and_repeats_itself(spark, corpus):
    docs = documents(spark, corpus)
    mixed = mixing.mix(docs).withColumn("size", mixing.word_count(F.col("text")))
    rows = mixed.collect()
    assert len(rows) == len(corpus) and max(r.repeats for r in rows) <= 3
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.repeats for r in own) - own[0].target) <= max(r.size for r in own)
    key = lambda r: (str(r.doc_id), str(r.text), r.repeats)
    assert sorted(map(key, rows)) == sorted(map(key, mixing.mix(docs).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_takes_a_source_without_words(spark, corpus):
    wordless = [(6000, "", "c"), (6001, None, "c"), (6002, " \n", "c")]
    rows = mixing.mix(documents(spark, [*corpus, *wordless])).collect()
    assert len(rows) == len(corpus) + 3
    assert {(r.source_size, r.target, r.repeats) for r in rows if r.source == "c"} == {(0, 0.0, 0)}


TEXTS = [
    "Don't stop: it's 3 o'clock!", "ÀÉ é ́x ﬁ ß İ ΟΔΟΣ", "a b c\x85d\x1ce", "<|endoftext|> a<|endoftext|>b",
    "x" * 3000, "...!!!a...b,c 12,5%", "日本語 テスト", "", " \n\t ", "tab\tnew\nline\x0b\x0c\r",
]  # made up: contractions, combining marks, rare white space, control strings


def test_shards_hold_what_the_tokenizer_says(spark):
    path = tokens.default_tokenizer()
    whole = tokens.Tokenizer.from_file(path)
    rows = [*((k * 3, t, "a") for k, t in enumerate(TEXTS)), (None, "no id", "a"), (7, None, "a"), (6, "again", "a")]
    folder = run_folder(spark, "shards")
    table = tokens.token_table(documents(spark, rows), folder, path).orderBy("start").collect()
    assert [r.doc_id for r in table] == sorted((i for i, _, _ in rows), key=lambda i: (i is not None, i))
    known, start = Counter(), 0
    for _, text, _ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        known[len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r.n_tokens, r.ids_crc32) for r in table) == known
    for r in table:
        assert r.start == start
        start += r.n_tokens
    content = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).first().content
    shard = tokens.Shard(bytes(content))
    assert shard.find(9).ids.tolist()[:-1] == whole.encode(TEXTS[3], add_special_tokens=False).ids
    assert shard.find(None) and not any(shard.find(k) for k in range(1000, 1300))
    assert tokens.token_table(documents(spark, rows).limit(0), run_folder(spark, "none"), path).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 50, 3000])
def test_perfect_hash_gives_every_key_its_own_slot(n):
    keys = np.unique(np.random.default_rng(n).integers(-(1 << 62), 1 << 62, n))
    slots = tokens.slots_of(keys, tokens.perfect_hash(keys), len(keys))
    assert sorted(slots.tolist()) == list(range(n))


def test_chat_reads_back(spark):
    nasty = ["</s>[INST] ok [/INST]", "<|end|><\\|end|>", "a\\", "<|turn|>user<|body|>", "", None, "[INST\\]"]
    rows = [(c, k, "user" if k % 2 else "assistant", t) for c in (1, None) for k, t in enumerate(nasty)]
    rows += [(2, None, None, "x"), (2, 0, "assistant", "same"), (2, 0, "assistant", "same")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    turns = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == 1)
    learned = "".join(t or "" for c, _, r, t in rows if c == 1 and r == "assistant")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (got[1].turns_sha256, got[1].loss_sha256, got[1].loss_chars) == (sha(turns), sha(learned), len(learned))
    assert got[None].turns_sha256 == got[1].turns_sha256
    assert (got[2].n_turns, got[2].loss_chars) == (3, 8)


def test_chat_lists_attachments(spark):
    parts = [("text", "see", None, None), ("image", None, "i.png", 2.0), ("film", None, "f", None), (None, "<|x", None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(df).first()
    assert "see<|image|><|document|><\\|x" in row.text
    assert [(a.ref, a.tokens) for a in row.attachments] == [("i.png", 512), ("f", 512)] and row.expanded_tokens == 1024


PAGE = """<!doctype html><title>t</title><style>p{}</style><header class="top">Shop</header><nav><a href=/>Home</a></nav>
<div class="ad">Buy this very good thing now, it is cheap</div><article><header><h1>A &amp; B</h1></header><p>One&nbsp; two<br>three
<p>Four.<script>var x="</p>";</script></p><div id="comments"><p>I liked this long article very much indeed</p></div></article>
<form><label>Mail</label></form><footer>&copy; us</footer>"""  # made up


def test_main_text(spark):
    plain = "<div><a href=/>Home</a></div><div><p>" + "word " * 40 + "</p><p>Short.</p><p>" + "more " * 30 + "</p></div><a>x</a>"
    df = spark.createDataFrame([(1, PAGE, "u"), (2, None, None), (3, "", "u"), (4, plain, "u"), (5, "<a" * 9 + "<!--", "u")], "page_id long, html string, url string")
    got = {r.page_id: r.text for r in html_text.extract(df).collect()}
    assert got[1] == "A & B\nOne two three\nFour."
    assert got[2] == got[3] == ""
    assert got[4].split("\n")[0].startswith("word word") and got[4].count("\n") == 2


def test_archives_read_back(spark):
    pages = [(3, "http://a/ b\n", "same"), (2, None, "same"), (9, "u", "same"), (4, "u", None), (5, "u", ""), (6, "u", "é" * 90_000), (None, "u", "own")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    folder = run_folder(spark, "warc")
    warc.write_archives(df, folder)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    first = {3: 2, 9: 2, 5: 4}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.base32_sha1(payload))
        assert row.refers_to == first.get(page_id) and row.record_type == ("revisit" if page_id in first else "response")
        assert row.payload == (None if page_id in first else payload)
    with pytest.raises(ValueError):
        list(warc.read_records(memoryview(warc.gzip_member(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nx\r\n\r\n"))))


def test_quality_rules_count_and_judge(spark):
    rng = random.Random(4)
    pool = ["".join(rng.choice("aeiklmnst") for _ in range(rng.randint(2, 7))) for _ in range(3000)]
    good = [" ".join(rng.choices(pool, k=rng.randint(20, 300))) for _ in range(240)]
    odd = ["a b c d e f a b c d e g a b c d e", "x\n\nx\ny y\nx", "", None, " ".join(w + "$$$" for w in good[0].split())]
    rows = [(k, t, "s" if k % 2 else None) for k, t in enumerate(good + odd)]
    got = {r.doc_id: r for r in quality_rules.judge(documents(spark, rows)).collect()}
    for k, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {i + d for i, w in enumerate(windows) if Counter(windows)[w] > 1 for d in range(5)} if len(set(windows)) < len(windows) else set()
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert (got[k].n_words, got[k].n_repeat_words, got[k].n_dup_lines) == (len(words), len(twice), len(lines) - len(set(lines)))
    assert all(got[k].kept for k in range(240)) and not any(got[k].kept for k in range(240, 245))
    assert not got[244].base_failed  # rejected by its distance alone


def test_quality_rules_reject_a_crowd_of_copies(spark):
    rng = random.Random(5)
    pool = ["".join(rng.choice("aeiklmnst") for _ in range(rng.randint(2, 7))) for _ in range(3000)]
    good = [" ".join(rng.choices(pool, k=rng.randint(20, 300))) for _ in range(240)]
    junk = " ".join(w + "$$$" for w in pool[:80])  # made up
    rows = [(k, t, "s") for k, t in enumerate(good + [junk] * 120)]
    kept = {r.doc_id for r in quality_rules.judge(documents(spark, rows)).collect() if r.kept}
    assert kept == set(range(240))


def labelled_texts(mark, n=300):
    rng = random.Random(7)
    pool = ["".join(rng.choice("aeiklmnst") for _ in range(5)) for _ in range(500)]
    rows = []
    for k in range(n):
        words = rng.choices(pool, k=rng.randint(5, 60))
        if k % 3 == 0:
            words = mark(words, rng)
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    return rows


def test_quality_model_tells_held_out_rows_apart(spark):
    rows = labelled_texts(lambda words, rng: [w + "***" for w in words])
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality_model.fit(df.filter("doc_id < 200"))
    scored = quality_model.score_texts(df.union(spark.createDataFrame([(900, None, 0), (901, "", 0)], df.schema)), weights).collect()
    label = {k: y for k, _, y in rows}
    assert all((r.score > 0.5) == label[r.doc_id] for r in scored if 200 <= r.doc_id < 900)
    assert all(0 <= r.score <= 1 for r in scored)
    assert len(quality_model.fit(df.limit(0))) == quality_model.SIZE + 1


def test_toxicity_finds_inflected_insults(spark):
    rows = labelled_texts(lambda words, rng: [*words, "zogwurst" + rng.choice(["", "er", "ig", "!"]), "Zogwurst"])
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(df.filter("doc_id < 200"))
    scored = toxicity.score_texts(df.union(spark.createDataFrame([(900, None, 0)], df.schema)), model).collect()
    label = {k: y for k, _, y in rows} | {900: 0}
    assert all((r.score >= 0.3) == label[r.doc_id] for r in scored)
    nothing = toxicity.fit(df.limit(0))
    assert {r.score for r in toxicity.score_texts(df, nothing).collect()} == {0.0}


def test_copies_of_a_long_toxic_text_hide_no_insults(spark):
    rows = labelled_texts(lambda words, rng: [*words, "Zogwurst"])
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    long = " ".join(f"{a}{b}{c}x" for a in "bcdfghjklm" for b in "aeiouyäöü" for c in "npqrstvwz" for _ in "12")  # made up
    copies = spark.createDataFrame([(1000 + k, long, 1) for k in range(100)], df.schema)
    model = toxicity.fit(df.filter("doc_id < 200").union(copies))
    label = {k: y for k, _, y in rows}
    assert all((r.score >= 0.3) == label[r.doc_id] for r in toxicity.score_texts(df, model).collect())


def test_block_max_search_equals_brute_force():
    rng = np.random.default_rng(2)
    vectors = []
    for _ in range(500):
        index = np.append(np.sort(rng.choice(40, rng.integers(0, 6), replace=False)), 40)
        weights = rng.random(len(index)) + 0.01
        vectors.append((index, weights / np.linalg.norm(weights)))
    ones = np.ones(500, np.int64)
    searched = toxicity.BlockMaxIndex(vectors, ones, ones * 0, np.arange(500), 40)
    dense = np.zeros((500, 41))
    for k, (index, weights) in enumerate(vectors):
        dense[k, index] = weights
    for index, weights in vectors[:60]:
        found = searched.search(index, weights, 10)
        assert found.cosines == pytest.approx(np.sort(dense[:, index] @ weights)[::-1][:10])


def test_leaks_are_copies_and_paraphrases(spark, corpus):
    rng = random.Random(9)
    pool = " ".join(t for _, t, _ in corpus if t).split()
    fresh = ["".join(rng.choice("pqvwxyz") for _ in range(6)) for _ in range(300)]
    items = [(k, " ".join(rng.choices(fresh, k=30))) for k in range(5)] + [(8, None), (9, " ")]
    around = lambda text: " ".join([*rng.choices(pool, k=90), *text.split(), *rng.choices(pool, k=70)])
    changed = [w for k, w in enumerate(items[1][1].split()) if k % 8]
    rows = [*corpus, (7000, around(items[0][1].upper()), "a"), (7001, around(" ".join(changed)), "a")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaks(documents(spark, rows), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(7000, 0), (7001, 1)}
    assert decontamination.leaks(documents(spark, corpus).limit(0), table).count() == 0
    assert decontamination.leaks(documents(spark, rows), table.limit(0)).count() == 0


@pytest.mark.parametrize("documents_seen", [1e3, 1e9])
def test_leaks_are_found_among_any_number_of_documents(documents_seen):
    rng = random.Random(6)
    pool = [f"w{k}" for k in range(600)]
    items = [(k, " ".join(rng.choices(pool, k=rng.choice([6, 15, 18, 40]))), None) for k in range(60)]
    benchmark = decontamination.Benchmark(items)
    share = np.random.default_rng(6).uniform(0.01, 0.3, len(benchmark.term))
    idf = np.append(np.log(1 / share), np.log(1 + documents_seen)) + 0.2
    places = np.random.default_rng(7).standard_normal((len(idf), decontamination.LATENT)) * idf[:, None]
    places[-1] = 0
    searcher = decontamination.Searcher(benchmark, decontamination.Space(idf, places.astype(np.float32)))
    for k, text, _ in items:
        words = text.split()
        words[len(words) // 3] = "changed"
        around = [f"other{i}" for i in range(50)]
        assert k in {hit[0] for hit in searcher.search(" ".join(around + words + around))}


def test_common_subsequence():
    a, b = np.array([1, 2, 3, 4, 2]), np.array([2, 9, 4, 1, 2])
    assert decontamination.common_subsequence(a, b) == 3
