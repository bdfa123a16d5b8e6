"""An archive of landed responses that stores each distinct body once.

Layout under the root: one folder per run with ``bodies`` (new bodies by their
SHA-256), ``listing_pages`` and ``credit_responses`` (new responses, with the key
of their body instead of the body), and ``committed``, the list of runs that
count.  A run is listed there only after both tables were restored from it and
agreed with what had landed, so an interrupted run leaves nothing that is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.plans.publish import dataset_root
from marquee.schemas import columns
from marquee.session import materialize
from marquee.sources import tables
from marquee.sources.landed import CREDIT_KEY, CREDIT_RESPONSES, LISTING_PAGES, PAGE_KEY, Catalog

KEYS = {LISTING_PAGES: PAGE_KEY, CREDIT_RESPONSES: CREDIT_KEY}
BODIES = columns("body_sha256 string, body string")
RUNS = columns("run string")


def _light(schema: StructType) -> StructType:
    """A response's columns with its body's key in the place of the body."""
    return StructType([BODIES["body_sha256"] if f.name == "body" else f for f in schema.fields])


def _read(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    runs = [r["run"] for r in tables.read_or_empty(spark, f"{root}/committed", RUNS).collect()]
    # With limit(0) Spark sees that the table is empty and leaves out joins with it, which would move every body.
    return spark.read.schema(schema).parquet(*[f"{root}/{r}/{name}" for r in runs]) if runs else spark.createDataFrame([], schema).limit(0)


def _with_bodies(light: DataFrame, bodies: DataFrame, order: list[str]) -> DataFrame:
    return light.join(bodies, "body_sha256", "left").select(*order)


def restore(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """A landed table as it was, each response once; ``schema`` is the landed table's."""
    return _with_bodies(_read(spark, root, name, _light(schema)), _read(spark, root, "bodies", BODIES), schema.fieldNames())


def _digests(df: DataFrame, key: list[str]) -> DataFrame:
    whole_row = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns]))
    return df.select(*key, F.sha2(whole_row, 256).alias("row"))


def _lacking(df: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """The responses of ``df`` that are not ``known``."""
    return df.join(known.select(*key), key, "left_anti").select(*df.columns)


def archive(landed: dict[str, DataFrame], root: str) -> None:
    """Add the responses of ``landed`` that the archive at ``root`` lacks; raises if they can't be restored."""
    spark = next(iter(landed.values())).sparkSession
    run = uuid.uuid4().hex[:16]
    new, bodies = {}, None
    for name, df in landed.items():
        new[name] = _lacking(df, _read(spark, root, name, _light(df.schema)), KEYS[name])
        sums = new[name].filter(F.col("body").isNotNull()).select(F.sha2("body", 256).alias("body_sha256"), "body")
        bodies = sums if bodies is None else bodies.unionByName(sums)
    stored = _read(spark, root, "bodies", BODIES)
    # Distinct whole rows are found by hash tables that hold each body once; one row for each key would sort all bodies.
    bodies.join(stored.select("body_sha256"), "body_sha256", "left_anti").distinct().write.parquet(f"{root}/{run}/bodies")
    bodies = stored.unionByName(spark.read.schema(BODIES).parquet(f"{root}/{run}/bodies"))
    for name, df in new.items():
        light = df.select(*[F.sha2("body", 256).alias("body_sha256") if c == "body" else c for c in df.columns])
        light.dropDuplicates(KEYS[name]).write.parquet(f"{root}/{run}/{name}")
        back = _with_bodies(spark.read.schema(_light(df.schema)).parquet(f"{root}/{run}/{name}"), bodies, df.columns)
        landed_rows, restored = materialize(_digests(df, KEYS[name]).distinct()), materialize(_digests(back, KEYS[name]))
        if landed_rows.exceptAll(restored).union(restored.exceptAll(landed_rows)).limit(1).count():
            raise ValueError(f"{name}: restored responses differ from the landed ones")
    spark.createDataFrame([(run,)], RUNS).coalesce(1).write.mode("append").parquet(f"{root}/committed")


def archive_responses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archive everything landed and return each stored body's size and the responses that have it.

    Columns: body_sha256, bytes, listing_responses, credit_responses.  Failed
    and unreadable responses are kept too; '' is a body, NULL is none.  What is
    archived already is not written again.
    """
    cat = Catalog(spark, data_dir)
    root = root or dataset_root(spark, data_dir, "archive")
    landed = {LISTING_PAGES: cat.listing_pages, CREDIT_RESPONSES: cat.credit_responses}
    archive(landed, root)
    uses = None
    for name, df in landed.items():
        rows = _read(spark, root, name, _light(df.schema)).select("body_sha256", F.lit(name).alias("table_name"))
        uses = rows if uses is None else uses.unionByName(rows)
    counts = uses.groupBy("body_sha256").agg(
        F.count_if(F.col("table_name") == LISTING_PAGES).alias("listing_responses"),
        F.count_if(F.col("table_name") == CREDIT_RESPONSES).alias("credit_responses"),
    )
    sizes = _read(spark, root, "bodies", BODIES).select("body_sha256", F.octet_length("body").cast("bigint").alias("bytes"))
    return sizes.join(counts, "body_sha256").select("body_sha256", "bytes", "listing_responses", "credit_responses")
