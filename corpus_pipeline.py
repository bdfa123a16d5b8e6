"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again before the next one starts.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontaminate, language, mixing, simhash, token_files
from marquee.session import materialize
from marquee.sources.landed import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Label documents that have no language, and drop those in none: null text, or not one letter.

    The model learns from the documents that carry a label, judges every text,
    and fills ``lang`` where it is null.  Without any label no language can be
    told, and every document with a letter stays as it is.
    """
    judged = language.identify(docs.select(F.struct("*").alias("_row"), "text"), language.fit(docs))
    known = F.col("lang_pred") != language.UNDETERMINED
    lang = F.coalesce(F.col("_row.lang"), F.when(known, F.col("lang_pred"))).alias("lang")
    return judged.filter(known | F.col("text").rlike(r"\p{L}")).select(*[lang if c == "lang" else F.col(f"_row.`{c}`") for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return decontaminate.without_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources towards even weights; every document stays at least once."""
    return mixing.mix_sources(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and return each row's place in them: doc_id, start, n_tokens, ids_crc32.

    Documents that the mixture repeats are written as often as it holds them, each time at a place of its own;
    compression keeps the repeats from taking as much disk again.
    """
    folder = token_files.token_folder(spark)
    files = token_files.write_token_files(docs, folder, share_repeats=True, compression="zstd")
    return token_files.read_token_files(files, folder)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of ``data_dir`` and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
