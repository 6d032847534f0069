"""Small made-up rows, odd ones included, against plain Python versions of each operator."""

import hashlib
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from simtide.llm import byte_bpe, chat_format, ngram_join, pii, quality, repeats, toxicity
from simtide.llm.calibration import isotonic
from simtide.llm.text_kernels import Powers, shingle_sets, text_blocks

DOCS = "doc_id long, text string, extra string"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeéi") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_tokens_equal_the_plain_tokenizer_for_any_cut():
    with open(byte_bpe.default_ranks_file(), "rb") as f:
        encoder = byte_bpe.TreeEncoder(f.read(), leaf_chars=7, first_window=2)
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice("ab'slé1 2\n\t _.!日　's'll") for _ in range(rng.randint(0, 60)))
        ids = encoder.encode(text)
        assert ids.tolist() == encoder.encoding.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_token_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, None), (3, "", "y"), (1, "a b", "x")], "doc_id long, text string, n_tokens string")
    rows = byte_bpe.encode_texts(docs, byte_bpe.default_ranks_file()).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [2, 2, 0, 0]
    assert byte_bpe.encode_texts(docs.limit(0), byte_bpe.default_ranks_file()).count() == 0


def test_chat_round_trip_and_mask(spark):
    # Made-up turns; some hold text that looks like control strings.
    tricky = "</s>[INST] ok [/INST] <|end|> <\\|start|> [\\INST]"
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "user", None), (1, 3, "assistant", "é"), (1, 4, "user", "last"),
             (2, 0, "user", "no reply"), (3, None, None, ""), (None, 0, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_format.expand_replies(table).filter("conv_id = 1").orderBy("example").collect()
    assert [chat_format.unescape(e["text"][e["loss_start"] : e["loss_end"]]) for e in examples] == [tricky, "é", ""]
    assert list(chat_format.read_turns(examples[-1]["text"])) == [("user", tricky), ("assistant", tricky), ("user", ""), ("assistant", "é"), ("user", "last")]
    found = {r["conv_id"]: r for r in chat_format.chat_round_trip(table).collect()}
    assert {k: r["n_turns"] for k, r in found.items()} == {1: 5, 2: 1, 3: 1, None: 1}
    assert found[1]["loss_sha256"] == hashlib.sha256((tricky + "é").encode()).hexdigest()
    assert chat_format.chat_round_trip(table.limit(0)).count() == 0


def test_ngram_join_of_documents_that_share_passages(spark):
    """Made-up documents of common passages with few words of their own, close to the threshold."""
    rng = random.Random(8)
    passages = [prose(rng, 40) for _ in range(5)]
    texts = []
    for _ in range(90):
        words = " ".join(p for p in passages if p is not rng.choice(passages)).split()
        for at in rng.sample(range(len(words)), rng.randint(0, 3)):
            words[at] = prose(rng, 1)
        texts.append(" ".join(words + prose(rng, rng.randint(0, 12)).split()))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    pairs = [(a, b) for b in range(90) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(pairs) > 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prefixes = ngram_join.set_prefixes(docs, ngram_join.frequency_levels(docs), 5, 80)
    alone = docs.select("doc_id", docs.doc_id.alias("component"))
    found = {tuple(sorted(row)) for row in ngram_join.cross_pairs(prefixes, alone, 80).collect()}
    assert set(pairs) <= found
    assert len(found) < 90 * 89 / 2


def test_ngram_join_equals_brute_force(spark):
    rng = random.Random(5)
    base = [prose(rng, 60) for _ in range(4)]
    texts = [None, "", " \n ", "one two", "ONE\ttwo", *base]
    for text in base * 12:
        words = text.split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = prose(rng, 1)
        texts.append(" ".join(words[: rng.randint(45, 60)]))
    sets = []
    for text in texts:
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[j])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    rows = {r["doc_id"]: r for r in ngram_join.linked_documents(docs).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == component
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert ngram_join.linked_documents(docs.limit(0)).count() == 0


def test_shingles_of_many_texts_take_little_memory():
    texts = pa.array([prose(random.Random(i), 1000) for i in range(20)] * 50)
    tracemalloc.start()
    powers = Powers()
    sets = [len(s) for _, _, data, offsets in text_blocks(texts) for s in shingle_sets(data, offsets, 5, powers)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sets == [996] * 1000
    assert peak < 48 << 20


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_equal_brute_force(spark, keep_first):
    rng, length = random.Random(3), 40
    shared = [prose(rng, 12), "ab" * 40]
    texts = [None, "", "short", *(prose(rng, 9) + rng.choice(shared) + prose(rng, 9) for _ in range(30))]
    texts += [texts[5], texts[6][:-3] + "xyz"]
    data = [(t or "").encode() for t in texts]
    places = {}
    for i, text in enumerate(data):
        for at in range(len(text) - length + 1):
            places.setdefault(text[at : at + length], []).append((i, at))
    gone = [bytearray(len(t)) for t in data]
    for found in places.values():
        for i, at in found[1:] if keep_first else found * (len(found) > 1):
            gone[i][at : at + length] = b"\1" * length
    kept = [bytes(c for c, g in zip(t, g, strict=True) if not g) for t, g in zip(data, gone, strict=True)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs, length, keep_first).collect()}
    assert [bytes(rows[i]["kept"]) for i in range(len(texts))] == kept
    assert [rows[i]["n_removed"] for i in range(len(texts))] == [sum(g) for g in gone]


def test_surrogates_are_consistent_distinct_and_keep_their_format(spark):
    # Made-up persons, addresses and numbers.
    texts = ["Mail a.b12@mail.example.com or 10.1.2.3.", "a.b12@mail.example.com, a.b13@mail.example.com", "Frau Muster, Mr. Muster, +1 (017) 555-7713", None, "", "clean 12"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_replaced string")
    rows = [r for r in pii.replace_private_data(docs, "key").orderBy("doc_id").collect()]
    first, second = rows[0]["text"].split()[1], rows[1]["text"].split(", ")
    assert first == second[0] != second[1]
    assert re.fullmatch(r"[a-z]\.[a-z]\d\d@example\.com", first)
    assert re.fullmatch(r"Frau \w+, Mr\. \w+, \+1 \(\d{3}\) \d{3}-\d{4}", rows[2]["text"])
    assert [r["text"] for r in rows[3:]] == texts[3:]
    assert [r["n_replaced"] for r in rows] == [2, 2, 3, 0, 0, 0]


def test_private_data_in_other_formats(spark):
    # Made-up persons and numbers, and numbers that are no personal data.
    whole = ["(743) 555-3824", "743-555-3824", "+33 1 23 45 67 89", "+44 20 7946 0958", "020 7946 0958", "01 23 45 67 89", "Mr John Smith", "Frau Muster-Beispiel", "Herr von Muster", "Mr J. O'Neil"]
    clean = ["on 01-02-2024 12:30", "2024-01-02 10:11:12", "1,234,567 of 89", "3.14159265", "Mr and Mrs"]
    same = ["Mr Smith", "Mr. Smith", "4000 1234 5678 9010", "4000-1234-5678-9010", "4000123456789010", "+33 1 23 45 67 89", "+33123456789"]
    texts = [f"to {t}, then" for t in whole] + clean + same
    rows = pii.replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    found = [r["text"] for r in rows]
    for old, new in zip(whole, found, strict=False):
        assert re.fullmatch(r"to .+, then", new)
        assert not set(re.findall(r"[^\W\d_]{3,}|\d{3,}", old)) - {"Frau", "Herr", "von"} & set(re.findall(r"\w+", new)), (old, new)
        if old[-1].isdigit():
            assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"to {old}, then") != new
    assert [r["n_replaced"] for r in rows] == [1] * len(whole) + [0] * len(clean) + [1] * len(same)
    assert found[len(whole) : -len(same)] == clean
    plain = [re.sub(r"[ .-]", "", t) for t in found[-len(same) :]]
    assert plain[0] == plain[1] and plain[2] == plain[3] == plain[4] and plain[5] == plain[6]


def test_colliding_surrogates_are_drawn_again(spark):
    # Made-up names; more of them than there are first surrogates.
    names = [f"Mr. A{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(600)]
    rows = pii.replace_private_data(spark.createDataFrame(list(enumerate(names)), "doc_id long, text string"), "key").collect()
    assert len({r["text"] for r in rows}) == len(names)


def labelled_docs(spark, bad_word):
    rng = random.Random(2)
    vocabulary = prose(rng, 200).split()  # like a language, the documents share their words
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(400)]
    marked = [rng.random() < 0.25 for _ in texts]  # not by id: the folds depend on it
    texts = [f"{t} {bad_word} {t[:40]} {bad_word}" if m else t for t, m in zip(texts, marked, strict=True)]
    docs = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(texts)), (1000, None, None), (1001, "", None)], DOCS)
    return docs, marked


def held_out_errors(rows, expected):
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 1000]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 for r in held)
    return sum(r["predicted"] != expected[r["doc_id"]] for r in held) / len(held)


def test_toxicity_on_held_out_documents(spark):
    docs, toxic = labelled_docs(spark, "grumpf wozzle")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    rows = toxicity.document_toxicity(docs, labels).collect()
    assert len(rows) == 402 and all(0 <= r["score"] <= 1 for r in rows)
    assert held_out_errors(rows, toxic) < 0.05
    assert toxicity.document_toxicity(docs, labels.limit(0)).count() == 402


def test_quality_on_held_out_documents(spark):
    docs, bad = labelled_docs(spark, "%%% ### BUY NOW !!! | | |")
    labels = spark.createDataFrame([(i, int(not b)) for i, b in enumerate(bad)], "doc_id long, quality int")
    rows = quality.document_quality(docs, labels).collect()
    assert len(rows) == 402 and all(0 <= r["score"] <= 1 for r in rows)
    assert held_out_errors(rows, [not b for b in bad]) < 0.05


def test_isotonic_pools_falling_shares():
    x, y = isotonic(np.array([1.0, 2, 3]), np.array([0.0, 8, 5]), np.array([10.0, 10, 10]))
    assert x.tolist() == [1, 2.5] and y[0] < y[1]


def test_repeated_starts_equal_brute_force():
    rng = np.random.default_rng(3)
    for length in (1, 2, 3, 7, 8, 13, 40, 400):
        pieces = [bytes(rng.integers(97, 99, size, np.uint8)) for size in (5, 0, 30, 12, 30)]
        repeated, later = repeats.repeated_starts(pieces, length)
        strings = [p[i : i + length] if i + length <= len(p) else None for p in pieces for i in range(len(p))]
        assert repeated.tolist() == [s is not None and strings.count(s) > 1 for s in strings]
        assert later.tolist() == [s is not None and s in strings[:i] for i, s in enumerate(strings)]


def test_repeats_of_documents_with_large_ids(spark):
    passage, big = prose(random.Random(4), 200), (1 << 50) + 1
    rows = [(big, f"a{passage}"), (big + 1, f"b{passage}"), (-big, "short"), (None, f"c{passage}"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeats.remove_repeats(docs).collect()}
    assert found.keys() == {big, big + 1, -big, None, 7}
    # Without an id a document comes first, so the others lose their copies.
    assert (found[None], found[big], found[big + 1], found[-big], found[7]) == (f"c{passage}", "a", "b", "short", "")


def test_private_data_in_very_long_chains_and_clashing_columns(spark):
    """Made-up names and addresses; a table may have columns named like internal ones."""
    words = " ".join(["Muster"] * 50_000)
    rows = [(1, f"Mr {words}", "kept", 5), (2, "x@" + "a." * 5000 + "com", "kept", 6), (3, "eva@firma.de", "kept", 7), (4, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, known_id int").withColumn("attempts", F.lit(1)).withColumn("row", F.lit(2)).withColumn("id", F.lit(3))
    found = {r["doc_id"]: r for r in pii.replace_private_data(docs, "key").collect()}
    assert "Muster" not in found[1]["text"] and len(found[1]["text"]) < 40
    assert re.fullmatch(r"[a-z]{3}@de\.example", found[3]["text"]) and found[4]["text"] is None
    assert [tuple(found[i])[2:7] for i in (1, 2, 3)] == [("kept", known, 1, 2, 3) for known in (5, 6, 7)]
