"""Jobs that publish: poll snapshots, the stored movie table, exports.

Snapshot layout under a root folder::

    movies/ cast/ crew/ rejects/   partitioned by run_id, in the order of poll_id
    runs/                          one summary row per published run

A run writes its four tables into fresh ``run_id`` partitions and appends its
summary row to ``runs`` last.  Readers only follow runs listed in ``runs``, so
a snapshot becomes visible whole or not at all, and a failed run leaves the
previous snapshot readable.  Parquet has no multi-table transaction; the
``runs`` row is the commit record.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators import history, listing, people
from marquee.operators.repair import RepairedLoad
from marquee.operators.snapshot import SUMMARY_COLUMNS, PollLoad, poll_summaries
from marquee.schemas import columns
from marquee.session import materialize, warehouse_dir
from marquee.sources import tables
from marquee.sources.buckets import BucketedTables, buckets_for
from marquee.sources.landed import Catalog

MOVIES_SCHEMA = columns(
    "poll_id bigint, run_id string, id bigint, title string, release_date string, "
    "popularity double, vote_average double, vote_count int"
)
CAST_SCHEMA = columns(
    "poll_id bigint, run_id string, id bigint, movie_id bigint, cast_id int, name string, "
    "character string, `order` int"
)
CREW_SCHEMA = columns(
    "poll_id bigint, run_id string, id bigint, movie_id bigint, department string, job string, name string"
)
REJECTS_SCHEMA = columns(
    "poll_id bigint, run_id string, kind string, page int, pos int, movie_id bigint, occ int, reason string"
)
RUNS_SCHEMA = columns(
    "poll_id bigint, occurrences bigint, duplicates bigint, variants bigint, movies bigint, "
    "cast_rows bigint, crew_rows bigint, rejected_movies bigint, rejected_lists bigint, "
    "with_both bigint, cast_only bigint, crew_only bigint, neither bigint, "
    "run_id string, polled_at timestamp, published_at timestamp"
)
# Publishing reads the candidates and stored movies once per written table.
PUBLISH_KEEP = ("elements", "signed", "labelled", "candidates", "stored", "offsets")

# Ends the name of a run that holds the polls which outlast the others of their batch.
KEPT_APART = "-kept"

SNAPSHOT_TABLES = {
    "movies": MOVIES_SCHEMA,
    "cast": CAST_SCHEMA,
    "crew": CREW_SCHEMA,
    "rejects": REJECTS_SCHEMA,
}


def dataset_root(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """A folder under the warehouse for one data folder's published tables, named from its full path."""
    full = data_dir.rstrip("/")
    slug = re.sub(r"[^A-Za-z0-9._-]+", "_", full.split("/")[-1]) or "data"
    return f"{warehouse_dir(spark)}/{slug}-{hashlib.sha256(full.encode()).hexdigest()[:12]}/{purpose}"


def new_run_id(prefix: str = "run") -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def create_tables(spark: SparkSession, root: str) -> None:
    """Create the snapshot tables and the run log when they are absent."""
    for name, schema in SNAPSHOT_TABLES.items():
        tables.ensure_table(spark, f"{root}/{name}", schema, ["run_id"])
    tables.ensure_table(spark, f"{root}/runs", RUNS_SCHEMA)


EXPIRED_SCHEMA = columns("poll_id bigint, expired_at timestamp")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_or_empty(spark, f"{root}/runs", RUNS_SCHEMA)


def read_snapshot_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_or_empty(spark, f"{root}/{name}", SNAPSHOT_TABLES[name])


def published_runs(spark: SparkSession, root: str) -> DataFrame:
    """The newest published run of every poll whose snapshot has not expired since."""
    expired = tables.read_or_empty(spark, f"{root}/expired", EXPIRED_SCHEMA).groupBy("poll_id").agg(F.max("expired_at").alias("expired_at"))
    runs = read_runs(spark, root).join(expired, "poll_id", "left").filter("expired_at is null or published_at > expired_at").drop("expired_at")
    latest = runs.groupBy("poll_id").agg(F.max(F.struct("published_at", "run_id")).alias("r"))
    return latest.select("poll_id", F.col("r.run_id").alias("run_id")).join(
        runs, ["poll_id", "run_id"]
    )


def current_snapshot(spark: SparkSession, root: str, name: str = "movies") -> DataFrame:
    """A table of the newest published poll (greatest polled_at, then poll_id)."""
    runs = published_runs(spark, root)
    newest = runs.orderBy(F.col("polled_at").desc(), F.col("poll_id").desc()).limit(1).collect()
    table = read_snapshot_table(spark, root, name)
    if not newest:
        return table.limit(0)
    return table.filter(
        (F.col("poll_id") == newest[0]["poll_id"]) & (F.col("run_id") == newest[0]["run_id"])
    )


def publish(load: PollLoad, root: str, run_id: str, polls: DataFrame, apart: DataFrame | None = None) -> DataFrame:
    """Write the snapshot of every poll in ``polls`` under ``run_id``; returns the summaries.

    ``polls`` has poll_id and polled_at.  Movies, cast, crew and rejects go
    first; the summary rows are appended to ``runs`` only after all four
    writes succeeded.  Each attempt writes under a name of its own that begins
    with ``run_id``: what a failed attempt left is never read, and a run that
    is already published is returned as it is.

    Polls share files, so their number adds no work.  Those in ``apart`` (a
    frame of poll_id) get a run of their own, whose name ends with
    ``KEPT_APART``, so that the others' files can be removed without them.
    """
    spark = load.listing_pages.sparkSession
    create_tables(spark, root)
    done = read_runs(spark, root).filter(F.col("run_id").startswith(f"{run_id}."))
    if done.limit(1).count():
        return done.select(*SUMMARY_COLUMNS)
    run_id = f"{run_id}.{uuid.uuid4().hex[:8]}"

    def tagged(df: DataFrame) -> DataFrame:
        if apart is None:
            return df.withColumn("run_id", F.lit(run_id))
        found = df.join(F.broadcast(apart.select("poll_id", F.lit(KEPT_APART).alias("_apart"))), "poll_id", "left")
        return found.withColumn("run_id", F.concat(F.lit(run_id), F.coalesce("_apart", F.lit("")))).drop("_apart")

    outputs = {
        "movies": load.snapshot_movies,
        "cast": load.snapshot_cast,
        "crew": load.snapshot_crew,
        "rejects": load.load_rejects,
    }
    for name, df in outputs.items():
        out = tagged(df).select(*SNAPSHOT_TABLES[name].fieldNames()).hint("rebalance", F.col("poll_id"))
        # In order of the polls, so that a reader of one poll skips most of each file.
        out.sortWithinPartitions("run_id", "poll_id").write.mode("append").partitionBy("run_id").parquet(f"{root}/{name}")
    summary = poll_summaries(polls, load.labelled, load.stored, load.reject_bad_movies, load.list_rejects)
    record = tagged(summary.join(polls.select("poll_id", "polled_at"), "poll_id", "left")).select(
        *SUMMARY_COLUMNS, "run_id", "polled_at", F.current_timestamp().alias("published_at")
    )
    record.write.mode("append").parquet(f"{root}/runs")
    return spark.read.schema(RUNS_SCHEMA).parquet(f"{root}/runs").filter(F.col("run_id").startswith(run_id)).select(
        *SUMMARY_COLUMNS
    )


def _poll_starts(pages: DataFrame) -> DataFrame:
    return pages.groupBy("poll_id").agg(F.min("polled_at").alias("polled_at"))


def run_etl(spark: SparkSession, data_dir: str, poll_id: int | None = None,
            allow_empty: bool = False, root: str | None = None) -> DataFrame:
    """Load one poll end to end and publish it as one complete snapshot.

    By default the poll is the newest (greatest polled_at, then poll_id).  A
    poll without a good page publishes nothing unless ``allow_empty``; its
    figures are still returned.  Returns the run's summary row.
    """
    cat = Catalog(spark, data_dir)
    root = root or dataset_root(spark, data_dir, "snapshots")
    if poll_id is None:
        newest = history.newest_polls(cat.listing_pages, 1)
        if not newest:
            return spark.createDataFrame([], RUNS_SCHEMA).select(*SUMMARY_COLUMNS)
        poll_id = newest[0]
    pages = cat.listing_pages.filter(F.col("poll_id") == poll_id)
    responses = cat.credit_responses.filter(F.col("poll_id") == poll_id)
    load = PollLoad(pages, responses, materialize=materialize, keep=PUBLISH_KEEP)
    polls = _poll_starts(pages)
    good = load.pages.filter(F.col("outcome") == "ok").limit(1).count() > 0
    if good or allow_empty:
        return publish(load, root, new_run_id(f"poll{poll_id}"), polls)
    return poll_summaries(polls, load.labelled, load.stored, load.reject_bad_movies, load.list_rejects)


def rebuild_all_snapshots(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild and publish the snapshot of every landed poll in one batch."""
    cat = Catalog(spark, data_dir)
    root = root or dataset_root(spark, data_dir, "snapshots")
    load = PollLoad(cat.listing_pages, cat.credit_responses, materialize=materialize, keep=PUBLISH_KEEP)
    polls = _poll_starts(cat.listing_pages)
    return publish(load, root, new_run_id("rebuild"), polls)


def expire_snapshots(spark: SparkSession, data_dir: str, keep: int = 1, root: str | None = None) -> DataFrame:
    """Rebuild every poll's snapshot, then remove all but the newest ``keep`` that hold a movie.

    Readers first stop following the removed snapshots, then their files go,
    so the kept ones can be read throughout.  Only files that this run wrote
    are removed: what earlier runs left, finished or not, is no longer followed
    but stays on disk.  Returns (poll_id, polled_at, movies, kept) for every
    landed poll; empty snapshots never displace one with movies.
    """
    cat = Catalog(spark, data_dir)
    root = root or dataset_root(spark, data_dir, "snapshots")
    run_id = new_run_id("rebuild")
    load = PollLoad(cat.listing_pages, cat.credit_responses, materialize=materialize, keep=PUBLISH_KEEP)
    polls = _poll_starts(cat.listing_pages)
    with_movies = polls.join(load.stored.select("poll_id"), "poll_id", "left_semi")
    usable = materialize(with_movies.orderBy(F.desc("polled_at"), F.desc("poll_id")).limit(keep).select("poll_id"))
    summaries = publish(load, root, run_id, polls, apart=usable).select("poll_id", "movies").join(polls, "poll_id")
    judged = materialize(
        summaries.join(usable.withColumn("kept", F.lit(True)), "poll_id", "left")
        .select("poll_id", "polled_at", "movies", F.coalesce("kept", F.lit(False)).alias("kept"))
    )
    removed = judged.filter(~F.col("kept")).select("poll_id", F.current_timestamp().alias("expired_at"))
    removed.coalesce(1).write.mode("append").parquet(f"{root}/expired")
    for name in SNAPSHOT_TABLES:
        for child in tables.list_children(spark, f"{root}/{name}"):
            if child.startswith(f"run_id={run_id}.") and not child.endswith(KEPT_APART):
                tables.remove(spark, f"{root}/{name}/{child}")
    return judged


def repair_failed_credits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish every poll's snapshot with failed credits fetches filled from the nearest good response.

    Returns each listed occurrence with the response it used and its outcome.
    """
    cat = Catalog(spark, data_dir)
    root = root or dataset_root(spark, data_dir, "repaired_snapshots")
    load = RepairedLoad(cat.listing_pages, cat.credit_responses, materialize=materialize, keep=(*PUBLISH_KEEP, "credits"))
    publish(load, root, new_run_id("repair"), _poll_starts(cat.listing_pages))
    return load.repaired


def assign_person_ids(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the stored cast and crew with person ids added; returns every name's id."""
    cat = Catalog(spark, data_dir)
    root = root or dataset_root(spark, data_dir, "identified")
    assigned = materialize(people.assign_person_ids(people.identified_members(cat.credit_responses), cat.cast, cat.crew))
    tables.write_version(people.with_person_ids(cat.cast, assigned), f"{root}/cast")
    tables.write_version(people.with_person_ids(cat.crew, assigned), f"{root}/crew")
    return assigned


MOVIE_TABLE_SCHEMA = columns(
    "id bigint, title string, release_date string, popularity double, vote_average double, vote_count int"
)
INSERT_LOG_SCHEMA = columns("run_id string, poll_id bigint, inserted bigint, skipped bigint")


def movie_table(spark: SparkSession, table: str) -> BucketedTables:
    """The stored movies at ``table`` and the ``log`` of inserts into them, which change together."""
    return BucketedTables(spark, table, {"movies": (MOVIE_TABLE_SCHEMA, "id"), "log": (INSERT_LOG_SCHEMA, "poll_id")})


def insert_new_movies_into(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Add the newest poll's stored movies to the movie table at ``table``.

    Candidates whose id already exists there are skipped.  The new rows and
    the counts of both become visible by one commit.  Returns the rows
    inserted by this call, so a rerun returns (and inserts) nothing.
    """
    cat, kept = Catalog(spark, data_dir), movie_table(spark, table)
    if kept.record() is None:
        stored = cat.movies.select(*MOVIE_TABLE_SCHEMA.fieldNames())
        kept.commit({"movies": stored}, buckets=buckets_for(stored.count()))
    newest = history.newest_polls(cat.listing_pages, 1)
    load = PollLoad(cat.listing_pages.filter(F.col("poll_id") == newest[0]) if newest else cat.listing_pages.limit(0),
                    cat.credit_responses.filter(F.col("poll_id") == newest[0]) if newest else cat.credit_responses.limit(0),
                    materialize=materialize)
    candidates = materialize(load.snapshot_movies.drop("poll_id"))
    existing = kept.read("movies", kept.buckets_of(candidates.select("id"))).select("id")
    inserted = materialize(candidates.join(existing, "id", "left_anti"))
    added, total = inserted.count(), candidates.count()
    counts = [(new_run_id("insert"), newest[0] if newest else None, added, total - added)]
    kept.commit({"movies": inserted, "log": spark.createDataFrame(counts, INSERT_LOG_SCHEMA)})
    return inserted


def insert_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the newest poll's movies into the movie table kept for the data folder."""
    return insert_new_movies_into(spark, data_dir, dataset_root(spark, data_dir, "stored/movies"))


def json_records(df: DataFrame, key: str = "id") -> DataFrame:
    """Each row as a JSON object keyed by column name, nulls written as null."""
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return df.select(key, record.alias("record"))


def export_json_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serialise every stored movie and write the records as JSON lines files."""
    movies = Catalog(spark, data_dir).movies.select(*MOVIE_TABLE_SCHEMA.fieldNames())
    records = materialize(json_records(movies))
    out_dir = out_dir or f"{dataset_root(spark, data_dir, 'exports')}/movies-{uuid.uuid4().hex[:12]}"
    records.select("record").write.text(out_dir)
    return records


def json_array(df: DataFrame) -> str:
    """A bounded result (an endpoint's top rows) as one JSON array of records, nulls included.

    Only for results whose size the caller bounds, such as the 100-row read
    endpoints: the array is assembled on the driver.
    """
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    rows = df.select(F.monotonically_increasing_id().alias("_pos"), record.alias("record")).orderBy("_pos")
    return "[" + ",".join(r["record"] for r in rows.collect()) + "]"


def serve_endpoint(df: DataFrame, limit: int = 100) -> str:
    """Serve an endpoint's rows (at most ``limit``) in rank order as a JSON array."""
    bounded = df.orderBy("rank").limit(limit) if "rank" in df.columns else df.limit(limit)
    return json_array(bounded.drop("rank") if "rank" in df.columns else bounded)


STATE_SCHEMA = columns(
    "id bigint, poll_id bigint, polled_at timestamp, title string, release_date string, "
    "popularity double, vote_average double, vote_count int"
)
MOVIE_STATE_SCHEMA = columns(
    "id bigint, poll_id bigint, polled_at timestamp, title string, release_date string, "
    "popularity double, vote_average double, vote_count int, polls_seen bigint"
)


def movie_state_tables(spark: SparkSession, table: str) -> BucketedTables:
    """``sightings``, one row for each poll that lists a movie, and ``movies``, its current row."""
    return BucketedTables(spark, table, {"sightings": (STATE_SCHEMA, "id"), "movies": (MOVIE_STATE_SCHEMA, "id")})


def upsert_movie_state(spark: SparkSession, elements: DataFrame, table: str) -> DataFrame:
    """Merge the first occurrences in ``elements`` into the current state kept at ``table``.

    Only the buckets of the listed movies are rewritten.  There the polls in
    ``elements`` take the place of what was known of them, and the current rows
    are worked out again, so merging the same polls once more changes nothing.
    A poll never loses a movie, however late its pages land.
    """
    kept = movie_state_tables(spark, table)
    firsts = materialize(listing.first_occurrence(elements).select(*STATE_SCHEMA.fieldNames()))
    if kept.record() is None:
        kept.commit({}, buckets=buckets_for(firsts.count()))
    buckets = kept.buckets_of(firsts.select("id"))
    others = kept.read("sightings", buckets).join(firsts.select("poll_id").distinct(), "poll_id", "left_anti")
    sightings = materialize(others.unionByName(firsts))
    kept.commit({"sightings": sightings, "movies": history.latest_movie_state(sightings)}, replaced=buckets)
    return read_movie_state(spark, table)


def read_movie_state(spark: SparkSession, table: str) -> DataFrame:
    """The current row of every listed id, as the last merge left it."""
    return movie_state_tables(spark, table).read("movies")


def latest_movie_state(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge every landed poll into the kept current-state table and return it."""
    table = table or dataset_root(spark, data_dir, "movie_state")
    elements = listing.listing_elements(Catalog(spark, data_dir).listing_pages)
    return upsert_movie_state(spark, elements, table)


def export_catalog_jdbc(movies: DataFrame, cast: DataFrame, crew: DataFrame, url: str,
                        properties: dict[str, str], prefix: str = "") -> None:
    """Replace three relational tables with the stored catalogue.

    Spark commits JDBC writes per partition, so this is an export, not an
    atomic publish; ``truncate`` keeps the target tables' definitions.
    """
    options = {"truncate": "true", "batchsize": "10000", **properties}
    for name, df in (("movies", movies), ("cast", cast), ("crew", crew)):
        df.write.mode("overwrite").options(**options).jdbc(url, f"{prefix}{name}")


def read_movies_jdbc(spark: SparkSession, url: str, properties: dict[str, str], prefix: str = "",
                     partitions: int = 8) -> DataFrame:
    """Read the movies table back in ``partitions`` parallel ranges of id."""
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {prefix}movies) b", properties=properties)
        .collect()[0]
    )
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, f"{prefix}movies", properties=properties)
    return spark.read.jdbc(
        url, f"{prefix}movies", column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=partitions, properties=properties,
    )


def jdbc_export(spark: SparkSession, data_dir: str, url: str, properties: dict[str, str]) -> DataFrame:
    """Export the catalogue to a database reachable at ``url`` and read the movies back."""
    cat = Catalog(spark, data_dir)
    export_catalog_jdbc(cat.movies, cat.cast, cat.crew, url, properties)
    return read_movies_jdbc(spark, url, properties)
