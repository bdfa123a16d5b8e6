"""The stages from documents to token files on a small corpus made up here."""

import random

import pytest

import corpus_pipeline

WORDS = {
    "en": "the house with many windows stands near this river and they would often walk there together".split(),
    "de": "das haus mit vielen fenstern steht nahe diesem fluss und sie gingen oft zusammen dorthin über".split(),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(WORDS["en" if i % 2 else "de"], k=60)), None if i % 5 == 0 else "en" if i % 2 else "de", f"s{i % 3}") for i in range(100)]
    item = " ".join(rng.sample(WORDS["en"], 15) + rng.sample(WORDS["de"], 15))
    rows += [(200, rows[7][1], "en", "s1"), (201, "12 + 3", "en", "s1"), (202, None, None, None), (203, f"{rows[9][1]} {item} {rows[11][1]}", "en", "s2")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_predicted_language_fills_missing_labels(spark, corpus):
    docs = corpus_pipeline.read_table(spark, corpus, "documents")
    out = corpus_pipeline.keep_known_languages(spark, docs, corpus)
    assert out.columns == docs.columns
    langs = {r["doc_id"]: r["lang"] for r in out.collect()}
    assert langs == {i: "en" if i % 2 else "de" for i in range(100)} | {200: "en", 203: "en"}


def test_all_stages(spark, corpus):
    out = corpus_pipeline.run(spark, corpus)
    assert out.count() > 100  # smaller sources repeat
    out = out.orderBy("start").collect()
    assert sorted({r["doc_id"] for r in out}) == list(range(100))
    assert [r["doc_id"] for r in out] == sorted(r["doc_id"] for r in out)
    ends = [0, *(r["start"] + r["n_tokens"] for r in out)]
    assert [r["start"] for r in out] == ends[:-1]
