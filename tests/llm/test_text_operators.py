"""Language, toxicity, pages, tokens, mixing and decontamination on small rows made up here."""

import collections
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import decontaminate, language, mixing, toxicity
from marquee.llm.page_text import extract_main_text

# Made-up sentences from common words of each language.
WORDS = {
    "en": "the house with many windows stands near this river and they would often walk there together".split(),
    "de": "das haus mit vielen fenstern steht nahe diesem fluss und sie gingen oft zusammen dorthin über".split(),
    "fr": "la maison avec beaucoup de fenêtres est près de cette rivière et ils marchaient souvent ensemble".split(),
}


def _sentences(count, seed=1):
    rng = random.Random(seed)
    return [(lang, " ".join(rng.choices(words, k=12))) for _ in range(count) for lang, words in WORDS.items()]


def test_language_of_unseen_texts(spark):
    model = language.fit(spark.createDataFrame(_sentences(60) + [(None, "x"), ("en", None)], "lang string, text string"))
    asked = _sentences(20, seed=2) + [("und", None), ("und", ""), ("und", "12 !?"), ("und", "½ ²"), ("en", "thehouse" * 3000)]
    out = language.identify(spark.createDataFrame([(*a, 0.0) for a in asked], "lang string, text string, score double"), model).collect()
    assert [r["lang_pred"] for r in out] == [lang for lang, _ in asked]
    assert all(0 <= r["score"] <= 1 for r in out)


def test_texts_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "the house", None), (2, "12 !?", None), (3, None, None)], "doc_id long, text string, lang string")
    for labelled in (docs, docs.filter("doc_id = 2").withColumn("lang", F.lit("en"))):
        out = language.identify(docs, language.fit(labelled)).collect()
        assert [(r["lang_pred"], r["score"]) for r in out] == [("und", 0)] * 3
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_forward_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    chances = np.array([[0.1], [0.2], [0.3], [0.25], [0.15]])
    numbers, beginnings = language._numbered(pieces)

    def total(word):
        return 1.0 if not word else sum(chances[i, 0] * total(word[len(p) :]) for i, p in enumerate(pieces) if word.startswith(p))

    words = [b"a", b"abab", b"bababa"]
    sums = language.Lattice(words, numbers, beginnings).forward(chances)
    assert [sums[i, len(w), 0] for i, w in enumerate(words)] == pytest.approx([total(w) for w in words])


def test_long_runs_of_letters_are_summed_whole():
    pieces = sorted({bytes([b]) for b in range(256)} | {b"ab", b"ba", b"aba", b"abababababab", "語".encode(), "言語".encode()})
    rng = np.random.default_rng(3)
    model = language.LanguageModel(pieces, ["x", "y"], rng.uniform(0.05, 0.4, (len(pieces), 2)))

    def total(word, column):
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[end - len(p)] * model.chances[i, column] for i, p in enumerate(pieces) if word[:end].endswith(p)))
        return np.log(sums[-1])

    words = [b"a", b"ab" * 16, b"ab" * 16 + b"a", b"aba" * 50, "言語".encode() * 30, b"b" * 64]
    found = language.Scorer(model).log_chances(words)
    assert found == pytest.approx(np.array([[total(w, c) for c in (0, 1)] for w in words]))
    rare = language.LanguageModel(pieces, ["x", "y"], np.full((len(pieces), 2), 1e-8))
    names, scores = language.Scorer(rare).score(["ꙮ" * 5000, "b" * 100_000])
    assert names == ["x", "x"] and scores == pytest.approx([0.5, 0.5])
    assert all(len(part) <= language.BLOCK for part in language.training_words("語" * 50 + " " + "a" * 99))


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(5)
    plain = [f"{a}{b}" for a in ("mar", "sol", "ten", "vi", "ko") for b in ("da", "re", "lo", "mi", "su", "pa")]

    def text(toxic):  # insults are invented words
        words = rng.choices(plain, k=25)
        if toxic:
            for at in rng.sample(range(25), 3):
                words[at] = rng.choice(["grobnik", "grobnak", "flurpid"])
        return " ".join(words)

    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    model = toxicity.fit(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    asked = [(i, text(i % 2), i % 2) for i in range(60)] + [(60, None, 0), (61, "", 0)]
    out = toxicity.score_toxicity(spark.createDataFrame(asked, "doc_id long, text string, features int"), model).collect()
    assert np.mean([(r["score"] >= 0.7) == asked[r["id"]][2] for r in out]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in out)
    nothing = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.score_toxicity(spark.createDataFrame([(1, "a")], "doc_id long, text string"), nothing).first()["score"] == 0


def test_page_text_without_site_template(spark):
    pages = [
        (i, f"https://a.example/{i}", f"<head><title>t</title><body><nav>Menu</nav><div><span>Welcome back</span></div><div>Story &amp;  number<br>{i}"
            f"<p>Second {i}<p class='ad'>Buy<p>Third {i}</div><div class='comments'>First!</div><script>x='<p>'</script>") for i in range(20)
    ]
    pages += [(50 + i, f"https://b.example/{i}", "<article><h1>Copy</h1><p>of a page") for i in range(20)]
    pages += [(90, None, None), (91, "https://a.example/x", ""), (92, "b", "<p>un<b>closed")]
    out = {r["id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(out[i] == f"Story & number {i}\n\nSecond {i}\n\nThird {i}" for i in range(20))
    assert all(out[50 + i] == "Copy\n\nof a page" for i in range(20))
    assert (out[90], out[91], out[92]) == ("", "", "unclosed")


def test_main_text_stays_whatever_its_element_is_called(spark):
    long = "A long story that goes on for a while. " * 8
    forms = [
        "<article class='post category-notices'><header class='entry-header'><h1>Title {i}</h1></header><p>Story {i}</p></article>",
        "<div class='layout with-sidebar'><h1>Title {i}</h1><p>Story {i}</p></div>",
        "<div class='sidebar'><h1>Title {i}</h1><p>Story {i} " + long + "</p></div><article>Teaser {i}</article>",
        "<div><h1>Title {i}</h1><p>Story {i}</p></div><div><article>Teaser {i}</article></div>",
        "<article><h1>Title {i}</h1><p>Story {i}<p class='site-notice'>Log in to reply</p></article><div class='ad'>Buy {i}</div>",
    ]
    pages = [(100 * f + i, f"https://{f}.example/{i}", form.format(i=i)) for f, form in enumerate(forms) for i in range(12)]
    out = {r["id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    ends = ["", "", f" {long.strip()}\n\nTeaser {{i}}", "\n\nTeaser {i}", ""]
    assert out == {100 * f + i: f"Title {i}\n\nStory {i}{end.format(i=i)}" for f, end in enumerate(ends) for i in range(12)}


def test_template_does_not_depend_on_the_size_of_the_host(spark):
    notices = {i: "<div>Rare notice</div>" for i in range(10)} | {i: "<div>Rarer notice</div>" for i in range(10, 19)}
    pages = [(i, f"https://a.example/{i}", f"{notices.get(i, '')}<div>Story {i}</div>") for i in range(400)]
    out = {r["id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert out == {i: f"Rarer notice\n\nStory {i}" if 10 <= i < 19 else f"Story {i}" for i in range(400)}


def test_mixture_moves_little_with_one_document(spark):
    def words(small):
        rows = [(i, "big" if i < 2000 else "middle" if i < 2600 else "small", "word") for i in range(2600 + small)]
        mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"))
        return {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}

    before = words(23)
    for small in (21, 20, 19, 17):  # about a hundredth of the largest source
        after = words(small)
        assert all(abs(after[s] - before[s]) <= 0.02 * before[s] + 12 for s in before)
        before = after


def test_mixture_repeats_small_sources_within_the_limit(spark):
    rows = [(i, "big" if i % 10 else "small", "one two three", 7) for i in range(5000)] + [(9000, None, None, 7), (9001, None, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mix_pass int")
    mixed = mixing.mix_sources(docs.filter("source is not null"), max_repeats=2.0).groupBy("source").agg(F.sum("mix_words"), F.countDistinct("doc_id")).collect()
    words = {r[0]: (r[1], r[2]) for r in mixed}
    assert words["big"] == (13500, 4500)
    assert words["small"][1] == 500 and words["small"][0] == pytest.approx(3000, rel=0.02)
    cut = mixing.mix_sources(docs, max_repeats=2.0, budget=6000).agg(F.sum("mix_words")).first()[0]
    assert cut == pytest.approx(6000, rel=0.03)
    assert mixing.mix_sources(docs).select("doc_id").distinct().count() == 5002
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_default_mixture_evens_out_a_skewed_corpus(spark):
    sizes = {"big": 9500} | {f"s{i}": 1000 for i in range(19)} | {"tiny": 1}
    rows = [(i, source, "one two three") for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    out = {r["source"]: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.first("mix_weight").alias("weight")).collect()}
    assert out["big"]["n"] == 9500 and out["tiny"]["n"] == 4
    assert out["big"]["weight"] == pytest.approx(9500 / 85504, rel=0.001)
    assert all(out[f"s{i}"]["n"] == pytest.approx(4000, rel=0.001) for i in range(19))


def test_entropy_target(spark):
    shares = spark.createDataFrame([(0.9,), (0.1,)], "share double")
    exponent = mixing.find_exponent(shares, entropy=0.5)
    weights = np.array([0.9, 0.1]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.5, abs=1e-4)


def test_benchmark_items_in_documents(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    items = [" ".join(rng.choices(words, k=30)) for _ in range(6)] + [None, "too short"]
    edited = items[1].split()
    edited[-1] = "changed"
    docs = [
        (1, f"before it {items[0].upper()}, after it"), (2, " ".join(["a"] * 50 + edited)), (3, " ".join(rng.choices(words, k=200))),
        (4, items[2][: len(items[2]) // 2]), (5, None), (6, ""), (7, items[3]), (7, items[3]), (None, items[4]),
    ]
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["id"], r["item_id"], r["start"]) for r in decontaminate.find_benchmark_items(docs, benchmark).collect()}
    assert found == {(1, 0, 2), (2, 1, 50), (7, 3, 0), (None, 4, 0)}
    assert {r["doc_id"] for r in decontaminate.without_benchmark_items(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontaminate.find_benchmark_items(docs.limit(0), benchmark).count() == 0


def test_only_texts_with_benchmark_items_are_removed(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, item), (None, "clean"), (1, f"see {item}"), (1, "clean too"), (2, None)], "doc_id long, text string")
    left = decontaminate.without_benchmark_items(docs, spark.createDataFrame([(0, item)], "item_id long, text string")).collect()
    assert {tuple(row) for row in left} == {(None, "clean"), (1, "clean too"), (2, None)}


def test_benchmark_item_with_its_halves_swapped(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    item, around = rng.sample(words, 60), [f"x{i}" for i in range(100)]
    docs = [(1, around + item[30:] + item[:30] + around), (2, around + item[30:] + around + item[:30]), (3, item[:50])]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in docs], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(item))], "item_id long, text string")
    found = decontaminate.find_benchmark_items(docs, benchmark).collect()
    # 52 of 56 shingles are shared; the first 46 of the item are all that document 3 has.
    assert {(r["id"], r["item_id"], r["start"], round(r["similarity"], 6)) for r in found} == {
        (i, item, start, round(near, 6)) for i, start, near in ((1, 100, 52 / 60), (3, 0, 46 / 56)) for item in (0, 1)
    }


def test_every_similar_window_is_found(spark):
    """Against a comparison of every window with every item, on short texts of few words with many repeats."""
    rng = random.Random(9)
    words = [f"w{i}" for i in range(6)]
    items = [rng.choices(words[:2 + i % 5], k=rng.randrange(5, 40)) for i in range(25)]
    texts = []
    for i in range(80):
        text = rng.choices(words, k=rng.randrange(0, 40)) + list(rng.choice(items)) + rng.choices(words, k=rng.randrange(0, 40))
        for _ in range(i % 3):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(text)

    def shingles(text):
        return [tuple(text[i : i + 5]) for i in range(len(text) - 4)]

    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            all_of_text, wanted = shingles(text), collections.Counter(shingles(item))
            n = wanted.total()
            for start in range(max(0, len(all_of_text) - n) + 1):
                held = all_of_text[start : start + n]
                window = collections.Counter(held)
                near = (window & wanted).total() / (window | wanted).total()
                if near >= 0.8:
                    in_place = sum(a == b for a, b in zip(held, shingles(item)))
                    expected[d, i] = max(expected.get((d, i), (0,)), (near, in_place, -start))
    docs = spark.createDataFrame([(d, " ".join(text)) for d, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_benchmark_items(docs, benchmark).collect()
    assert len(expected) > 60
    assert {(r["id"], r["item_id"]): (r["similarity"], -r["start"]) for r in found} == {pair: (near, back) for pair, (near, _, back) in expected.items()}
