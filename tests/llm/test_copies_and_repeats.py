"""Copies, near copies and repeated passages against plain-Python versions on small rows made up here."""

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import byte_repeats, fuse_filter, repeats
from marquee.llm.exact_copies import WHITE_SPACE, exact_copies
from marquee.llm.passages import remove_repeated_passages
from marquee.llm.run_index import RunLengthIndex
from marquee.llm.simhash import fingerprint, keep_one_of_each, near_duplicates

SCHEMA = "doc_id long, text string, anchor string, digest string, size long"


def _texts():
    """Made-up texts with copies, shared passages, repeats within a text, nulls and repeated rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["é", "漢字", "\x00"]
    passage = " ".join(rng.choices(words, k=30))
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 60)))) for i in range(40)]
    rows += [(40 + i, f"{rng.choice(words)} {passage} {rng.choice(words)}") for i in range(15)]
    rows += [(60, passage), (61, passage + " \n"), (62, passage), (62, passage), (63, None), (64, ""), (65, " \t"), (66, "ab" * 90)]
    return rows


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)


def test_repeated_passages(spark):
    rows, window = _texts(), 12
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, i), i)
    expected = collections.Counter()
    for i, text in rows:
        words = (text or "").encode().split()
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < i for j in range(window)}
        expected[i, b" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)] += 1
    out = remove_repeated_passages(_frame(spark, rows), window=window, sketch_bits=16).collect()
    assert collections.Counter((r["id"], bytes(r["kept"]), r["n_units"], r["n_removed"]) for r in out) == expected


@pytest.mark.parametrize("variants", [0, 2000])
def test_repeated_bytes(spark, monkeypatch, variants):
    monkeypatch.setattr(byte_repeats, "INDEX_VARIANTS", variants)
    rows, length = _texts(), 40
    times = collections.Counter(
        t[k : k + length] for t in ((text or "").encode() for _, text in rows) for k in range(len(t) - length + 1)
    )
    expected = collections.Counter()
    for i, text in rows:
        t = (text or "").encode()
        gone = {k + j for k in range(len(t) - length + 1) if times[t[k : k + length]] > 1 for j in range(length)}
        spans = sum(k - 1 not in gone for k in gone)
        expected[i, bytes(b for k, b in enumerate(t) if k not in gone), len(gone), spans] += 1
    out = byte_repeats.remove_repeated_bytes(_frame(spark, rows), length=length, sketch_bits=16).collect()
    assert collections.Counter((r["id"], bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in out) == expected


def test_repeated_bytes_move_texts_once(spark, monkeypatch):
    written, materialize = [], repeats.materialize
    for module in (repeats, byte_repeats):
        monkeypatch.setattr(module, "materialize", lambda df, **options: written.append(df.schema) or materialize(df, **options))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = byte_repeats.remove_repeated_bytes(_frame(spark, _texts()), length=40, sketch_bits=16)
        assert out.agg(F.sum("n_removed")).first()[0] > 0
        out.collect()
        assert "ReusedExchange" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert written and not any(field.dataType.typeName() == "binary" for schema in written for field in schema)


def test_run_index_matches_brute_force():
    rng = random.Random(8)
    for _ in range(60):
        parts = [bytes(rng.choices(b"ab\x00\xff"[: rng.choice([1, 2, 4])], k=rng.randrange(20))) for _ in range(rng.randrange(1, 7))]
        index = RunLengthIndex(parts)
        found, places = index.matching_statistics(), [(p, k) for p, part in enumerate(parts) for k in range(len(part))]
        for p, k in places:
            common = [0]
            for q, m in places:
                n = 0
                while (q, m) != (p, k) and parts[p][k : k + n + 1] == parts[q][m : m + n + 1] and max(k, m - len(parts[q]) + len(parts[p])) + n < len(parts[p]):
                    n += 1
                common.append(n)
            assert found[index.starts[p] + k] == max(common)


@pytest.mark.parametrize("digest", [lambda t: F.sha2(t, 256), lambda t: F.substring(F.sha2(t, 256), 1, 1)])
def test_exact_copies_even_when_digests_clash(spark, digest):
    rows = _texts() + [(None, "only here"), (None, "only  here")]
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate({ord(c): None for c in WHITE_SPACE})].append((-len(text or ""), i is None, i))
    expected = collections.Counter((i, min(g)[2], len(g)) for g in groups.values() for _, _, i in g)
    out = exact_copies(_frame(spark, rows), digest=digest, filter_keys=10).collect()
    assert collections.Counter((r["id"], r["keep_id"], r["group_size"]) for r in out) == expected


def test_fuse_filter_misses_no_key():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 7, 300, 20_000):
        keys = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        built = fuse_filter.build(np.r_[keys, keys[: n // 2]])
        assert fuse_filter.may_contain(built, keys).all()
        assert fuse_filter.may_contain(built, rng.integers(0, 1 << 63, 20_000, dtype=np.uint64)).mean() < 0.02


def test_near_copies(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    rows = _texts() + [(100 + i, " ".join([*base[: i * 9], f"new{i}", *base[i * 9 :]])) for i in range(30)]
    prints = {(i, t): fingerprint((t or "").encode()) for i, t in rows}
    component = {key: key[0] for key in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if ((x ^ y) & (1 << 64) - 1).bit_count() <= 3 and component[a] > component[b]:
                    component[a], changed = component[b], True
    out = near_duplicates(_frame(spark, rows)).collect()
    assert {(r["id"], r["component_id"]) for r in out} == {(key[0], c) for key, c in component.items()}
    kept = keep_one_of_each(_frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "anchor", "digest", "size"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(component.values()))


@pytest.mark.parametrize("operator", [remove_repeated_passages, byte_repeats.remove_repeated_bytes, exact_copies, near_duplicates, keep_one_of_each])
def test_empty_table(spark, operator):
    assert operator(_frame(spark, [])).count() == 0
