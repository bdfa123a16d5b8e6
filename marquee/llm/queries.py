"""The operators of this package over whole tables, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    byte_repeats, decontaminate, exact_copies, importance, language, mixing, page_text, passages, simhash, toxicity,
    url_filter, whitening,
)
from marquee.sources.landed import read_table


def _held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents, chosen by id, that models never learn from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(3)) == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit(docs.filter(~_held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    texts = page_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts: doc_id, keep_id, group_size, kept, text_sha256."""
    rows = exact_copies.exact_copies(read_table(spark, data_dir, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups: doc_id, fingerprint, component_id."""
    rows = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return rows.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves: doc_id, n_words, n_removed, kept_sha256."""
    rows = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return rows.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed training stream by document: doc_id, source, mix_pass, mix_order, mix_words, mix_weight."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a document is toxic: doc_id, held_out, score, predicted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~_held_out())
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs.join(labels, "doc_id")))
    return scored.select(
        F.col("id").alias("doc_id"), _held_out("id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated byte strings leaves: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    rows = byte_repeats.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return rows.select(
        F.col("id").alias("doc_id"), F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, start, n_shingles, bits, similarity."""
    found = decontaminate.find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")



def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like the benchmark's texts, drawn by weight: doc_id, n_features, weight, score, rank."""
    rows = importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return rows.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding by whitened component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``deviation`` is null where it is beyond a long.
    """
    rows, fitted, error = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    parts = rows.select("id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return parts.select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


# Sites whose pages are judged by hand.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is wanted: page_id, host, path, rule, verdict, score."""
    model = url_filter.fit(url_filter.read_labelled_urls(spark))
    judged = url_filter.judge_urls(read_table(spark, data_dir, "pages"), model, URL_RULES)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")
