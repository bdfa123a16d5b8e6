"""Decide by a page's address alone whether to keep it.

Rules given by hand come first: each names a host, with its subdomains, and the
beginning of a path, and the longest one that fits decides.  All other
addresses are judged by a logistic regression on hashed character n-grams of
host and path, trained from a small labelled table of addresses.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from pathlib import Path

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Made-up addresses of the kinds a text corpus wants and does not want.
LABELLED_URLS = Path(__file__).with_name("labelled_urls.csv")
GRAMS = (3, 4, 5)
FEATURES = 1 << 16
PENALTY = 1e-3
# An address is blocked from this probability on.
THRESHOLD = 0.5
ALLOW, BLOCK = "allow", "block"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path`` of the address; both empty without ``://``."""
    rest = F.substring_index(F.col(url_col), "://", 1)
    after = F.coalesce(F.substring(F.col(url_col), F.char_length(rest) + 4, F.char_length(url_col)), F.lit(""))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, _CAPITALS, _SMALL), "path": path})


def fitting_rule(rules: Iterable[tuple[str, str]]) -> tuple[Column, Column]:
    """Rule and verdict for columns ``host`` and ``path``: the longest rule that fits, or null.

    ``rules`` are pairs of a verdict and a rule such as ``example.net/en/``.
    Of two equal rules the first counts.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(reversed(list(rules)), key=lambda r: len(r[1])):
        host, path = text[: text.index("/")], text[text.index("/") :]
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _grams(chars: Column, mark: str) -> Column:
    """The n-grams of an array of characters, told apart from another text's by ``mark``."""
    places = F.sequence(F.lit(1), F.greatest(F.size(chars) - min(GRAMS) + 1, F.lit(1)))
    at_each = F.transform(places, lambda i: F.array(*[F.concat(F.lit(mark), F.array_join(F.slice(chars, i, n), "")) for n in GRAMS]))
    return F.flatten(at_each)


def _with_features(pages: DataFrame) -> DataFrame:
    marked = {f"_{c}": F.split(F.concat(F.lit("^"), F.col(c), F.lit("$")), "") for c in ("host", "path")}
    grams = pages.withColumns(marked).withColumn("_grams", F.concat(_grams(F.col("_host"), "h"), _grams(F.col("_path"), "p")))
    counted = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_counts").transform(grams)
    return Normalizer(inputCol="_counts", outputCol="_features").transform(counted).drop("_host", "_path", "_grams", "_counts")


def read_labelled_urls(spark: SparkSession, path: Path | str = LABELLED_URLS) -> DataFrame:
    """The small table (url, blocked) that the library brings along, or another of its form."""
    with open(path, newline="") as lines:
        rows = [(row["url"], int(row["blocked"])) for row in csv.DictReader(lines)]
    return spark.createDataFrame(rows, "url string, blocked int")


def fit(labelled: DataFrame) -> LogisticRegressionModel:
    """Learn from ``labelled`` (url, blocked 0/1), a small table; rows without a label are passed over."""
    known = with_host_and_path(labelled.filter("blocked in (0, 1)")).withColumn("blocked", F.col("blocked").cast("double"))
    points = _with_features(known).select("blocked", "_features").coalesce(1).persist()
    model = LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=PENALTY).fit(points)
    points.unpersist()
    return model


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: Iterable[tuple[str, str]] = (),
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, score, verdict) of each row.

    ``score`` is the model's probability that the address is unwanted, also
    where a rule decides.  A null address, or one without ``://``, has an empty
    host and path, which no rule fits.
    """
    rows = with_host_and_path(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    rule, decision = fitting_rule(rules)
    scored = model.setProbabilityCol("_chances").transform(_with_features(rows)).withColumn("score", vector_to_array("_chances")[1])
    guess = F.when(F.col("score") >= THRESHOLD, BLOCK).otherwise(ALLOW)
    return scored.select("id", "host", "path", rule.alias("rule"), "score", F.coalesce(decision, guess).alias("verdict"))
