"""Named jobs: each takes a session and a data folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each reads the
tables it needs from ``data_dir`` (see :mod:`marquee.sources.landed`) and
composes operators; jobs that publish or keep tables live in
:mod:`marquee.plans.publish` and :mod:`marquee.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import analytics, approx, chart, credits, dedup, forecast, fuzzy, graph, history, listing, people, quality
from marquee.operators.snapshot import PollLoad
from marquee.session import materialize
from marquee.sources.landed import Catalog


def _catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(spark, data_dir)


def poll_load(spark: SparkSession, data_dir: str) -> PollLoad:
    """The shared load of every landed poll, with its reused frames materialized."""
    cat = _catalog(spark, data_dir)
    return PollLoad(cat.listing_pages, cat.credit_responses, materialize=materialize)


# Landing area: listing pages.

def response_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.response_filter(_catalog(spark, data_dir).listing_pages)


def flatten_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.flatten_listing(_catalog(spark, data_dir).listing_pages)


def group_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.group_occurrences(listing.listing_elements(_catalog(spark, data_dir).listing_pages))


def first_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    elements = listing.listing_elements(_catalog(spark, data_dir).listing_pages)
    return listing.first_occurrence(elements).select(
        "poll_id", "id", "page", "pos", "title", "release_date",
        "popularity", "vote_average", "vote_count", "absent",
    )


def listing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.listing_field_profile(_catalog(spark, data_dir).listing_pages)


# Landing area: credits responses.

def parse_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits.parse_credits(_catalog(spark, data_dir).credit_responses)


def explode_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits.explode_cast(credits.parsed_credits(_catalog(spark, data_dir).credit_responses))


def explode_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits.explode_crew(credits.parsed_credits(_catalog(spark, data_dir).credit_responses))


def reject_bad_credit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits.reject_bad_credit_lists(credits.parsed_credits(_catalog(spark, data_dir).credit_responses))


def credit_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits.credit_field_profile(_catalog(spark, data_dir).credit_responses)


def person_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    members = materialize(people.identified_members(_catalog(spark, data_dir).credit_responses))
    return people.person_directory(members)


# Resolving repeated ids.

def enrich_with_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    load = poll_load(spark, data_dir)
    return dedup.enrich_with_credits(load.enriched)


def credit_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.credit_signatures(poll_load(spark, data_dir).signed)


def dedup_by_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.dedup_by_credits(poll_load(spark, data_dir).labelled)


def allocate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_load(spark, data_dir).new_ids


def dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_load(spark, data_dir).dedup_counts


# Snapshots of every poll.

def snapshot_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_load(spark, data_dir).snapshot_movies


def snapshot_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_load(spark, data_dir).snapshot_cast


def snapshot_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_load(spark, data_dir).snapshot_crew


def reject_bad_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_load(spark, data_dir).reject_bad_movies


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_load(spark, data_dir).load_counts


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_load(spark, data_dir).load_rejects


# Monitoring the landing area and history across polls.

def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return history.fetch_health(cat.listing_pages, cat.credit_responses)


def landing_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return history.landing_replays(cat.listing_pages, cat.credit_responses)


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return history.late_landings(cat.listing_pages, cat.credit_responses)


def listing_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.listing_rank_history(listing.listing_elements(_catalog(spark, data_dir).listing_pages))


def popularity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.popularity_changes(listing.listing_elements(_catalog(spark, data_dir).listing_pages))


def weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    elements = listing.listing_elements(_catalog(spark, data_dir).listing_pages)
    return chart.weekly_chart(listing.first_occurrence(elements))


def forecast_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    elements = listing.listing_elements(_catalog(spark, data_dir).listing_pages)
    # Read twice, for the polls and for the films: landed bodies are parsed once.
    return forecast.forecast_popularity(materialize(listing.first_occurrence(elements).select("poll_id", "polled_at", "id", "popularity")))


def latest_movie_state(spark: SparkSession, data_dir: str) -> DataFrame:
    elements = listing.listing_elements(_catalog(spark, data_dir).listing_pages)
    return history.latest_movie_state(listing.first_occurrence(elements))


def variant_rate_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.variant_rate_by_movie(poll_load(spark, data_dir).labelled)


def credit_changes_between_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.credit_changes_between_polls(poll_load(spark, data_dir).signed)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    compared = F.col("poll_id").isin(history.newest_polls(cat.listing_pages, 2))
    pages = cat.listing_pages.filter(compared)
    load = PollLoad(pages, cat.credit_responses.filter(compared), materialize=materialize)
    return history.snapshot_diff(load.snapshot_movies, pages)


# The stored catalogue: integrity and quality.

def count_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.count_movies(_catalog(spark, data_dir).movies)


def count_movies_with_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.count_movies_with_cast(_catalog(spark, data_dir).cast)


def count_movies_with_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.count_movies_with_crew(_catalog(spark, data_dir).crew)


def movies_with_both(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return quality.movies_with_both(cat.movies, cat.cast, cat.crew)


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return quality.coverage_report(cat.movies, cat.cast, cat.crew)


def distinct_credited_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return quality.distinct_credited_ids(cat.cast, cat.crew)


def orphan_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return quality.orphan_credits(cat.movies, cat.cast, cat.crew)


def data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return quality.data_validation(cat.movies, cat.cast, cat.crew)


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_movies(_catalog(spark, data_dir).movies)


def clean_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_cast(_catalog(spark, data_dir).cast)


def clean_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_crew(_catalog(spark, data_dir).crew)


# The stored catalogue: read endpoints and analyses.

def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_movies(_catalog(spark, data_dir).movies)


def top_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_cast(_catalog(spark, data_dir).cast)


def top_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_crew(_catalog(spark, data_dir).crew)


def rank_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return analytics.rank_by_popularity(cat.movies, cat.cast, cat.crew)


def rank_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return analytics.rank_by_rating(cat.movies, cat.cast, cat.crew)


def cast_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return analytics.cast_analysis(cat.movies, cat.cast)


def crew_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crew_analysis(_catalog(spark, data_dir).crew)


def popularity_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.popularity_by_decade(_catalog(spark, data_dir).movies)


def popularity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.popularity_by_month(_catalog(spark, data_dir).movies)


def director_release_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return analytics.director_release_patterns(cat.movies, cat.crew)


def person_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return analytics.person_filmography(cat.movies, cat.cast, cat.crew)


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.costar_pairs(_catalog(spark, data_dir).cast)


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return analytics.director_actor_pairs(cat.cast, cat.crew)


def movie_dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return analytics.movie_dashboard_feed(cat.movies, cat.cast, cat.crew)


def cast_overlap_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cast_overlap_topk(_catalog(spark, data_dir).cast)


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.costar_components(_catalog(spark, data_dir).cast)


def actor_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.actor_centrality(_catalog(spark, data_dir).cast)


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degrees_of_separation(_catalog(spark, data_dir).cast)


def distinct_people_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return approx.distinct_people_approx(cat.cast, cat.crew)


def popularity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.popularity_quantiles_approx(_catalog(spark, data_dir).movies)


def frequent_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.frequent_names_approx(_catalog(spark, data_dir).cast)


def title_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuzzy.title_variant_groups(_catalog(spark, data_dir).movies)


def fuzzy_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return fuzzy.fuzzy_duplicate_movies(cat.movies, cat.cast, cat.crew)
