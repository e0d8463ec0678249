"""Whitening, fingerprint classes and ranked search on small made-up rows, odd ones included, against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import xxhash

from tessera.llm import fingerprints, ranked_search, whitening

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(n, seed=1):
    """Made-up texts of few different words, with blanks, copies and odd characters."""
    rng = random.Random(seed)
    words = ["Alpha", "beta", "gamma,", "DELTA", "é", "Éta", "ñu-ñu", "x1", " y", "中文", "#", "z_z", *(f"w{i}" for i in range(60))]
    some = [rng.choice((" ", "\n", "\t ")).join(rng.choices(words, k=rng.choice((1, 2, 3, 30, 200)))) for _ in range(n - 5)]
    return [None, "", " \n", some[0], some[1], *some]


def test_whitened_vectors_equal_those_from_all_covariances(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 7)) @ np.diag([3, 2, 1.5, 1, 0.5, 0.1, 0]) @ rng.normal(size=(7, 7))
    rows = [(i, v.tolist(), "other") for i, v in enumerate(x)] + [(1000 + i, x[0].tolist(), "again") for i in range(50)]
    odd = [(2000, None, None), (2001, [1.0, None], None), (2002, [float("nan")] * 7, None), (2003, [float("inf")] * 7, None)]
    table = spark.createDataFrame([*rows, (None, x[1].tolist(), None), *odd], "vec_id long, embedding array<float>, n string")
    found = whitening.whiten(table).toPandas()
    assert len(found) == 4 * 551 and found["vec_id"].isna().sum() == 4 and found["vec_id"].max() < 2000

    units = {i: np.floor(np.array(v, np.float32).astype(float) * 256) for i, v, _ in rows}
    fit = np.unique(list(units.values()), axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    got = found.dropna(subset="vec_id").sort_values(["vec_id", "component"])
    want = (np.array([units[i] for i in sorted(units)]) - fit.mean(0)) @ axes / np.sqrt(values)
    signs = np.sign((got["whitened"].to_numpy().reshape(-1, 4) * want).sum(0))
    assert np.allclose(got["whitened"].to_numpy().reshape(-1, 4) * signs, want, atol=1e-9)
    assert np.allclose(got["explained"][:4], values / np.trace(np.cov(fit.T, bias=True)))
    assert (found["n"] == 500).all() and found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9
    sums = fit.astype(int).sum(0)
    assert got["deviation"][::4].tolist() == [int(((500 * units[i].astype(int) - sums) ** 2).sum()) for i in sorted(units)]


def test_vectors_without_variance_have_no_components(spark):
    def count(rows):
        return whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count()

    assert count([]) == count([(1, None)]) == count([(1, []), (2, [])]) == count([(1, [0.5]), (2, [0.5])]) == 0
    assert count([(1, [1e300, 0.0]), (2, [0.0]), (3, [])]) == 3  # shorter ones are filled with zeros


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))


def test_fingerprints(spark):
    rows = list(enumerate(texts(60)))
    docs = spark.createDataFrame([*rows, (None, "a b"), (None, "x Y z"), (70, "x  y Z")], "doc_id long, text string")
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in fingerprints.fingerprint_components(docs).collect()}
    assert {i: found[i][0] for i, _ in rows} == {i: f"{plain_fingerprint(t):016x}" for i, t in rows}
    assert found[0][1] == found[1][1] == found[2][1] == 0 and found[70][1] == 70
    assert fingerprints.fingerprint_components(docs.limit(0)).count() == 0


def test_links_join_all_near_fingerprints(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.integers(0, 1 << 63, 40)
    flips = [sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False)) for _ in range(1500)]
    prints = np.unique([int(c) ^ f for c, f in zip(np.append(np.repeat(centres, 20), np.full(700, centres[0])), flips, strict=True)])
    want = np.arange(len(prints))
    for i, p in enumerate(prints):
        near = np.flatnonzero(np.bitwise_count(prints ^ p) <= 3)
        fingerprints.join_labels(want, near, np.full(len(near), i))
    distinct = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    place = {int(p): i for i, p in enumerate(prints)}
    # With small shards the large ones have several trees; with more fingerprints more blocks are compared.
    for rows, n in ((1 << 12, len(prints)), (100, len(prints)), (1 << 12, 1 << 50)):
        monkeypatch.setattr(fingerprints, "SHARD_ROWS", rows)
        links = fingerprints.fingerprint_links(distinct, n, 3).collect()
        labels = np.arange(len(prints))
        fingerprints.join_labels(labels, np.array([place[r["a"]] for r in links]), np.array([place[r["b"]] for r in links]))
        assert (labels == want).all()


def plain_ranking(docs, queries, k=10):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counts = [(i, Counter(terms(t))) for i, t in docs]
    total, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    out = set()
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * total // length
            weight = {w: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[w] + 1))) for w in set(terms(text)) & set(c)}
            scores.append((-sum(v * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, v in weight.items()), i))
        out |= {(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(s for s in scores if s[0])[:k])}
    return out


def test_ranked_search(spark, monkeypatch):
    docs, queries = list(enumerate(texts(300))), [*enumerate(texts(30, seed=2)), (40, "nowhere"), (None, "beta w1")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string")
    asked = spark.createDataFrame(queries, "item_id int, text string")
    want = plain_ranking(docs, queries)
    assert {tuple(r) for r in ranked_search.rank_documents(documents, asked).collect()} == want
    # Small blocks of documents and of queries give the same result.
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 200)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 4000)
    monkeypatch.setattr(ranked_search, "SPLITS", 3)
    assert {tuple(r) for r in ranked_search.rank_documents(documents.repartition(3), asked).collect()} == want
    assert ranked_search.rank_documents(documents.limit(0), asked).count() == ranked_search.rank_documents(documents, asked.limit(0)).count() == 0


def test_queries_with_one_id_are_one(spark):
    docs = spark.createDataFrame([(None, "a"), (2, "a"), (2, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "a"), ("q", "B"), ("q", "a"), ("q", None)], "item_id string, text string")
    found = ranked_search.rank_documents(docs, queries).collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in sorted(found, key=lambda r: r["rank"])] == [("q", 1, 2), ("q", 2, 2), ("q", 3, None)]
