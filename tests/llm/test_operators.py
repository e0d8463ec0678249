"""The training-data operators on small made-up rows, odd ones included, against brute force."""

import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat_format, components, language_model, mixing, near_duplicates, pieces, quality_classifier
from tessera.llm import quality_rules, revisits, sharding, top_k

WORDS = [a + b for a, b in itertools.product("ba de ki lo mu ne po ru si ta".split(), "n r s t m ki lo".split())]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, words int, bands string, n string"


def prose(seed, n):
    """Made-up words in random order."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with nulls, blanks, copies, near copies, a long text, and columns whose names might clash."""
    base = prose(1, 120).split()
    near = [*base[:60], "other", *base[61:]]
    texts = [None, "", " \n\t ", " ".join(base), " ".join(base), " ".join(near), prose(2, 120), "one two", "one two", prose(3, 20_000)]
    texts += [prose(s, 60) for s in range(10, 40)]
    rows = [(i, t, None if i == 3 else "en", [None, "a", "b", "b"][i % 4], None, i, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def expected_rules(text):
    words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.split()]
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    covered = {p for at in windows.values() if len(at) > 1 for i in at for p in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_quality_ledger(spark, docs):
    line = "#a b c d e f g h i é\n"
    more = spark.createDataFrame([(100, line * 3 + "x y"), (101, line + line[:18] + "z"), (102, "a " * 9), (None, None)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(more)
    texts = {r["doc_id"]: r["text"] for r in rows.collect()}
    found = quality_rules.quality_ledger(rows).collect()
    assert {r["doc_id"]: tuple(r[m] for m in quality_rules.MEASURES[:5]) for r in found} == {i: expected_rules(t) for i, t in texts.items()}
    kept = quality_rules.keep_good_documents(docs)
    judged = quality_rules.apply_policy(quality_rules.quality_ledger(docs))
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in judged.collect() if r["kept"]}
    assert kept.columns == docs.columns


def test_rule_ablation(spark):
    ledger = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,)], "failed_bits long")
    found = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in quality_rules.rule_ablation(ledger, "v1").collect()}
    assert found == {"too_few_words": (2, 1), "repeated_windows": (3, 2)}


def test_chats_read_back(spark):
    # Made-up turns that hold the template's own marks, escapes and odd roles.
    odd = ["</s>[INST] ok [/INST]", "\\a \\- \\\\", "[IN[INST]ST] <", None, "", " a\n", "<<SYS>>\n\\", "[/ROLE]"]
    roles = ["user", "assistant", "system", "tool\n[ROLE]", None, "user", "assistant", ""]
    rows = [(c, t, roles[(c + t) % 8], odd[(c * 3 + t) % 8]) for c in range(8) for t in range(5)] + [(None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat_format.read_chats(chat_format.format_chats(turns)).collect()
    got = {r["conv_id"]: [(t["role"], t["text"]) for t in r["turns"]] for r in found}
    want = defaultdict(list)
    for c, _, role, text in rows:
        want[c].append((role or "", text or ""))
    assert got == want
    good = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "user", "a"), (2, 1, "user", "b")], turns.schema)
    assert {r["conv_id"]: r["first_bad_turn"] for r in chat_format.format_chats(good).collect()} == {1: None, 2: 1}


def test_mixing(spark, docs):
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(2.5)).alias("s"), mixing.poisson_steps(F.lit(2000.0)).alias("t")).first()
    want = [sum(math.exp(-2.5) * 2.5**i / math.factorial(i) for i in range(k + 1)) for k in range(10)]
    assert steps["s"][:10] == pytest.approx(want) and steps["t"][-1] == pytest.approx(1)
    many = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"), F.when(F.col("id") % 8 > 0, "big").alias("source"))
    counts = Counter(r["source"] for r in mixing.mix_sources(many, {"big": 1, None: 1}).collect())
    assert counts["big"] == pytest.approx(4000, rel=0.1) and counts[None] == pytest.approx(4000, rel=0.15)
    assert mixing.mix_sources(docs).columns == [*docs.columns, "copy"]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_sharding(spark, docs):
    found = sharding.shard_documents(docs, 4).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert len(found) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    rows = spark.range(20_000).select("id", F.lit(5).cast("long").alias("size"), sharding.copy_grouping_key(F.lit("same"), F.col("id")).alias("key"))
    sizes = sharding.shard_by_bytes(rows, 8).groupBy("shard").count().collect()
    assert len(sizes) == 8 and all(abs(r["count"] - 2500) < 25 for r in sizes)
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_top_k(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(6)] if i % 9 else [0.5] * 6) for i in range(400)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    ints = top_k.integer_vectors(table)
    held = {r["vec_id"]: r["v"] for r in ints.collect()}
    assert set(held) == set(range(400))
    want = set()
    for q in range(0, 400, 40):
        scores = sorted((-sum(a * b for a, b in zip(held[q], v, strict=True)), i) for i, v in held.items() if i != q)
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:10])}
    assert {tuple(r) for r in top_k.top_k_products(ints, "vec_id % 40 = 0").collect()} == want
    assert top_k.top_k_products(ints.limit(0), "true").count() == 0


def test_pieces_equal_the_library(spark, docs):
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    rng = random.Random(6)
    odd = ["x\u2581 \u2581y", "\u2581", "  two  spaces ", "tab\tand\nline", "日本 \x00 é", "https://a.b/c?d=1", *("".join(rng.choices("abcdehinorst ,.é中\n", k=40)) for _ in range(200))]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] or "" for r in rows.collect()}
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode_documents(rows, model)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {i: library.encode(t) for i, t in texts.items()}
    assert {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded, model).collect()} == {i: t.replace("\u2581", " ") for i, t in texts.items()}


def test_language_model(spark, docs):
    found = language_model.score_documents(docs).collect()
    texts = {r["doc_id"]: (r["text"] or "").lower().split() + [""] for r in docs.collect()}
    counts = Counter(w for r in found if not r["held_out"] for w in texts[r["doc_id"]])
    n, v = sum(counts.values()), len(counts)
    for r in found:
        words = texts[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_near_duplicates(spark, docs):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    same = {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3, 7: 7, 8: 7}
    assert found == {i: same.get(i, i) for i in found} and len(found) == docs.count()
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(found.values()))


def test_large_groups_of_near_copies_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 25)
    # Made-up copies of one text, each with a word of its own.
    base = prose(5, 500)
    copies = spark.createDataFrame([(i, f"{base} own{i}") for i in range(60)], "doc_id long, text string")
    assert {r["class_id"] for r in near_duplicates.near_duplicate_classes(copies).collect()} == {0}


def test_texts_like_the_middle_are_compared_with_each_other(spark):
    def row(i, changed):
        drawn = np.arange(near_duplicates.SAMPLES, dtype=np.uint32)
        drawn[changed] += 100 + i
        profile = np.full(near_duplicates.PROFILE_PARTS, 1 / near_duplicates.PROFILE_PARTS, np.float16)
        return i, i, drawn.tobytes(), drawn.astype(np.uint8).tobytes(), 100.0, profile.tobytes()

    rows = [row(1, slice(0, 0)), row(2, slice(30, 35)), row(3, slice(31, 36))]
    texts = spark.createDataFrame(rows, "id long, root long, samples binary, brief binary, weight double, profile binary")
    assert {tuple(r) for r in near_duplicates.candidate_pairs(texts, once=False).collect()} == {(1, 2), (1, 3), (2, 3)}


def test_one_document_of_each_class_stays_whatever_its_id(spark):
    texts = [prose(s, 60) for s in (90, 91, 92, 93)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1] + " end"), (7, texts[2]), (7, texts[2]), (7, texts[3])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"].removesuffix(" end") for r in kept) == sorted(texts)


def test_components(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (52, 50), (60, 60)], "a long, b long")
    roots = {r["id"]: r["root"] for r in components.connected_components(chain).collect()}
    assert roots == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50, 52: 50}


def test_classifier_on_held_out_documents(spark):
    # Made-up documents: an invented insult marks the harmful ones, symbols the worthless ones.
    def text(i):
        return prose(i, 80) + (" grumblo" if i % 5 == 0 else "") + (" x%% y%% z%%" * 9 if i % 5 == 1 else "")

    docs = spark.createDataFrame([(i, text(i), "en", f"s{i % 3}") for i in range(900)] + [(None, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 5 != 1), int(i % 5 == 0)) for i in range(600)] + [(601, None, 1)], "doc_id long, quality int, toxic int")
    unseen = [r for r in quality_classifier.classify_documents(docs, labels).collect() if (r["doc_id"] or 0) >= 600]
    assert sum(r["kept"] == (r["doc_id"] % 5 > 1) for r in unseen) >= 0.97 * len(unseen)
    assert quality_classifier.classify_documents(docs, labels.limit(5)).where("kept").count() == 901
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") < 600, F.col("doc_id")))
    kept = quality_classifier.keep_classified(unnamed, labels)
    stay = {r["text"] for r in kept.where("doc_id IS NULL").collect()}
    assert kept.columns == docs.columns and sum((text(i) in stay) == (i % 5 > 1) for i in range(600, 900)) >= 0.97 * 300


def test_words_of_taught_documents_count(spark):
    # Made-up documents: those from one source are harmful, and an invented insult occurs only in unlabelled ones.
    rows = [(i, prose(i, 40) + (" snarfle" if i >= 400 else " grumblo") * (i % 2 == 0), "xy"[i % 2], "en") for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 2 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    learned = quality_classifier.learn(docs, labels).evidence.table()
    marks, _ = quality_classifier.word_marks([b"snarfle", b"elsewhere"])
    assert learned[marks[0, 0], 0] > 1 and learned[marks[1, 0], 0] == 0


def test_word_marks():
    texts = [b" One  two\n", b"", b"ONE \xc3\xa9 inflected inflects", b"x" * 40 + b" " + b"x" * 39]
    marks, owner = quality_classifier.word_marks(texts)
    assert owner.tolist() == [0, 0, 2, 2, 2, 2, 3, 3]
    assert (marks[0] == marks[2]).all() and (marks[4, 1:3] == marks[5, 1:3]).all() and marks[4, 0] != marks[5, 0]
    assert (0 <= marks).all() and (marks < quality_classifier.WORD_SLOTS).all()


def test_labels_are_dealt_evenly(spark):
    docs = spark.range(100).selectExpr("id doc_id", "'a' text", "'s' source", "'en' lang")
    labels = spark.createDataFrame([(i, int(i % 10 != 1), int(i % 10 == 0)) for i in range(100)] + [(5, None, 1)], "doc_id long, quality int, toxic int")
    found = Counter((r["harmful"], r["worthless"], r["fold"]) for r in quality_classifier.labelled_documents(docs, labels).collect())
    assert found == {(h, w, f): n for h, w, n in ((True, False, 5), (False, True, 5), (False, False, 40)) for f in (0, 1)}


def test_revisits(spark):
    # Made-up crawl records.
    rows = [
        (1, "HTTP://A.example:80", 0, "response", 200, {"ETag": '"1"', "Content-Length": "3", "Age": "1"}, "one"),
        (2, "http://a.example/#x", 10, "revisit", 304, {"etag": 'W/"1"', "content-length": "0", "age": "2"}, None),
        (3, "http://a.example/", 200_000, "revisit", 304, {"etag": '"2"'}, None),
        (4, "http://a.example/", 300_000, "revisit", 304, None, None),
        (5, "http://b.example/", 5, "revisit", 304, {"etag": '"1"'}, None),
        (6, None, 5, "revisit", 304, {"etag": '"1"'}, None),
        (None, "http://c.example/", 5, "response", 200, {"etag": '"3"'}, "three"),
        (None, "http://d.example/", 5, "response", 200, {"etag": '"3"'}, "other"),
        (7, "http://c.example/", 6, "revisit", 304, {"etag": '"3"'}, None),
    ]
    rows += rows[:1] + rows[6:7]  # repeated responses
    schema = "record_id long, url string, s long, record_type string, status int, headers map<string,string>, body string"
    records = spark.createDataFrame(rows, schema).withColumn("fetched_at", F.timestamp_seconds("s"))
    resolved = revisits.resolve_revisits(records).collect()
    found = {r["record_id"]: r for r in resolved}
    assert len(resolved) == len(found) and found[7]["body"] == "three"
    assert {i: r["outcome"] for i, r in found.items()} == {
        2: "resolved", 3: "changed", 4: "no_validator", 5: "no_earlier_response", 6: "no_earlier_response", 7: "resolved"
    }
    assert found[2]["body"] == "one" and found[2]["headers"] == {"etag": 'W/"1"', "content-length": "3", "age": "2"}
    assert found[3]["body"] is None
