"""Importance resampling, embedding whitening and URL verdicts on small rows made up here."""

import hashlib
import math
import re
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import importance, queries, url_filter, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _plain_resample(docs, target, buckets=10_000):
    """The same figures by plain Python, one feature at a time."""
    def counts(texts):
        out = [0] * buckets
        for text in texts:
            for word in WORD.findall(_lowered(text)):
                out[zlib.crc32(word.encode()) % buckets] += 1
        return out

    s, t = counts(text for _, text in docs), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        found = [gains[zlib.crc32(w.encode()) % buckets] for w in WORD.findall(_lowered(text))]
        weight = sum(found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(able[: len(able) // 10], 1)}
    return {(*r, ranks.get(r[0])) for r in rows}


def test_resampling_equals_plain_python(spark, tmp_path):
    rng = np.random.default_rng(3)
    words = ["River", "BANK", "loan", "stein", "Äpfel", "über", "x1", "né", "漢字" * 30, "z" * 65, "q" * 64, "a\x00b"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 60)))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "?! ..."), (1003, "né" * 300_000), (1004, "bank " * 50_000), (1005, docs[0][1])]
    target = ["The bank gave a loan", "loan, loan & BANK!", None]
    folder = _write(spark, tmp_path, documents=(docs, "doc_id long, text string"), benchmark=(list(enumerate(target)), "item_id long, text string"))
    got = queries.target_like_documents(spark, folder)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in got.collect()} == _plain_resample(docs, target)


def test_resampling_of_odd_rows(spark):
    schema = "doc_id long, text string, rank string"
    nothing = spark.createDataFrame([], schema)
    assert importance.resample(nothing, nothing).count() == 0
    text = "word " * 30
    docs = spark.createDataFrame([(None, text, "x")] * 5 + [(1, text, "x")] * 20, schema)
    out = importance.resample(docs, nothing).collect()
    assert sorted(r["rank"] for r in out if r["rank"]) == [1, 2]
    assert all(r["score"] is None and r["rank"] is None for r in out if r["id"] is None)


def test_checksums_of_all_lengths():
    rng = np.random.default_rng(1)
    words = [rng.bytes(n) for n in [*range(1, 200), 255, 256, 257, 4096, 70_001] for _ in range(2)]
    offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    assert importance.crc32_of_all(np.frombuffer(b"".join(words), np.uint8), offsets).tolist() == [zlib.crc32(w) for w in words]


def test_runs_of_words_stay_within_a_text():
    texts = ["a b c", "", "d e", "F"]
    found = {}
    for data, begins in importance._pieces(pa.array(texts)):
        for length, (buckets, first) in enumerate(importance.hashed_features(data, begins, 3, 1 << 20), 1):
            found[length] = [buckets[a:b].tolist() for a, b in zip(first, first[1:])]
    code = lambda *runs: [zlib.crc32(run.encode()) % (1 << 20) for run in runs]
    assert found == {1: [code("a", "b", "c"), [], code("d", "e"), code("f")], 2: [code("a b", "b c"), [], code("d e"), []], 3: [code("a b c"), [], [], []]}


def test_cross_products_are_exact():
    rng = np.random.default_rng(2)
    for size in (9, 1 << 12, 1 << 46):
        x = rng.integers(-size, size, (70, 5))
        sums, products = whitening.cross_products(x)
        exact = x.astype(object)
        assert sums.tolist() == exact.sum(0).tolist() and products.tolist() == (exact.T @ exact).tolist()


def test_whitened_vectors_are_uncorrelated(spark, tmp_path):
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(600, 40)) @ rng.normal(size=(40, 40)) / 6
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(mixed)] + [(599, mixed[599].astype(np.float32).tolist())]
    good = np.array([v for _, v in rows], np.float64)
    odd = [(700, None), (701, [None] * 40), (702, [float("nan")] * 40), (703, [float("inf")] * 40), (704, [1.0]), (705, [])]
    folder = _write(spark, tmp_path, embeddings=(rows + odd, "vec_id long, embedding array<float>"))
    out = queries.whitened_embeddings(spark, folder).orderBy("component", "vec_id", "whitened").toPandas()
    assert list(out) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert len(out) == 601 * 32 and set(out.n) == {601} and set(out.vec_id) == set(range(600))

    x = np.floor(64 * good).astype(np.int64) + 1_000_000
    deviation = {i: int(((601 * v - x.sum(0)) ** 2).sum()) for (i, _), v in zip(rows, x)}
    assert all(deviation[i] == d for i, d in zip(out.vec_id, out.deviation))
    variances = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert out.groupby("component").explained.first().to_numpy() == pytest.approx(variances[:32] / variances.sum(), rel=1e-9)
    whitened = out.whitened.to_numpy().reshape(32, -1)
    assert np.abs(np.cov(whitened, bias=True) - np.eye(32)).max() < 1e-9 and out.identity_error.max() < 1e-9


def test_vectors_that_do_not_vary(spark):
    schema = "vec_id long, embedding array<float>, vector int"
    for rows in ([], [(1, [1.0, 2.0], 0)], [(1, [1.0, 2.0], 0), (None, [1.0, 2.0], 0)]):
        out, fitted, error = whitening.whiten(spark.createDataFrame(rows, schema))
        assert [(r["deviation"], r["whitened"]) for r in out.collect()] == [(0, [])] * len(rows)
        assert fitted.rows == len(rows) and error == 0
    line = [(i, [float(i), 2.0 * i, 1.0], 0) for i in range(50)] + [(99, [2.0**39, 0.0, 0.0], 0)]
    out, fitted, error = whitening.whiten(spark.createDataFrame(line[:50], schema))
    assert len(fitted.variances) == 1 and error < 1e-9
    far, _, _ = whitening.whiten(spark.createDataFrame(line, schema))
    x = [[math.floor(64 * v) for v in r[1]] for r in line]
    means = [Fraction(sum(c), 51) for c in zip(*x)]
    assert {r["id"]: int(r["deviation"]) for r in far.collect()} == {r[0]: int(sum((51 * (a - m)) ** 2 for a, m in zip(v, means))) for r, v in zip(line, x)}


def test_host_path_and_rule_of_addresses(spark, tmp_path):
    pages = [
        (1, "https://WWW.Example.NET/en/7?x=1", "www.example.net", "/en/7", "example.net/en/", "allow"),
        (2, "http://example.net/EN/7", "example.net", "/EN/7", "net/", "block"),
        (3, "http://a.example.com/de/", "a.example.com", "/de/", "example.com/de/", "block"),
        (4, "http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        (5, "ftp://b.org/fr/a#/b", "b.org", "/fr/a", "org/fr/", "allow"),
        (6, "http://city-library.net", "city-library.net", "", None, "allow"),
        (7, "http://x.org?u=http://y.net/", "x.org", "", None, None),
        (8, None, "", "", None, None), (9, "", "", "", None, None), (10, "/en/7", "", "", None, None),
        (11, "http://casino-bonus.org/" + "slots/" * 50_000, "casino-bonus.org", "/" + "slots/" * 50_000, None, None),
    ]
    folder = _write(spark, tmp_path, pages=([p[:2] for p in pages], "page_id long, url string"))
    out = {r["page_id"]: r for r in queries.page_url_verdicts(spark, folder).collect()}
    assert len(out) == len(pages)
    for page_id, _, *want, verdict in pages:
        row = out[page_id]
        assert [row["host"], row["path"], row["rule"]] == want
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")


def test_verdicts_on_addresses_held_out(spark):
    labelled = url_filter.read_labelled_urls(spark).toPandas()
    hits = 0
    for part in range(3):
        held = np.arange(len(labelled)) % 3 == part
        model = url_filter.fit(spark.createDataFrame(labelled[~held]))
        asked = spark.createDataFrame(labelled[held]).withColumnRenamed("blocked", "page_id")
        hits += sum((r["verdict"] == "block") == r["id"] for r in url_filter.judge_urls(asked, model).collect())
    assert hits / len(labelled) > 0.75
    unseen = spark.createDataFrame([("http://free-casino-bonus.example/en/4", 1), ("http://river-museum.example/en/4", 0), (None, 0)], "url string, page_id int")
    out = url_filter.judge_urls(unseen, url_filter.fit(url_filter.read_labelled_urls(spark)))
    assert all((r["verdict"] == "block") == r["id"] for r in out.collect())
