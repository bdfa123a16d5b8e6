"""Toxicity by boosted trees over dense features of a text.

The features are densities of words from a lexicon learnt from labelled texts,
how near such words stand to a second-person pronoun, and rates of capitals,
punctuation and disguised spellings.  Gradient-boosted trees score them; an
isotonic fit on labelled rows kept apart turns scores into probabilities.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

TRAIN_ROWS = 12_000
LEXICON_TERMS = 3000
# A term joins the lexicon if it follows this many different words in toxic texts
# and turns up this many times as often, by text, as in others.
MIN_CONTEXTS = 6
MIN_LIFT = 25.0
STEM_LENGTHS = (4, 5, 6)
TREES, DEPTH = 20, 4
# The sample is small, and each tree takes several passes over it.
TRAIN_PARTITIONS = 6
NO_LABELS_SCORE = 0.0

# Second-person pronouns of English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros os vuestro ti tuo tua voi vostro você vocês teu sua".split()
)
# Signs and digits that stand in for letters.
LOOKALIKES = str.maketrans("013457@$!|€", "oieastasiie")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_INNER = re.compile(r"[\W\d_]+")
_KNOWN_TOKENS = 400_000
FEATURES = (
    "lexicon_density", "lexicon_hits", "lexicon_terms", "lexicon_weight", "second_person_nearness", "second_person_density",
    "capitals", "capital_words", "exclamations", "punctuation", "disguised_words", "disguised_hits", "length",
)


def terms_of(word: str) -> list[str]:
    """The word itself and its stems; a stem is marked by a star."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n)]


class _Tokens(dict):
    """Row of figures for each white-space-delimited token."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self._lexicon = lexicon
        self.figures = np.zeros((_KNOWN_TOKENS, 10), np.float32)

    def _weight(self, word: str) -> tuple[float, int]:
        found = [(self._lexicon[t], t) for t in terms_of(word) if t in self._lexicon]
        weight, term = max(found, default=(0.0, ""))
        return weight, zlib.crc32(term.encode()) & 0xFFFF

    def __missing__(self, token: str) -> int:
        core = _EDGES.sub("", token)
        lower = core.lower()
        weight, term = self._weight(lower)
        disguised = bool(_INNER.search(core)) and any(c.isalpha() for c in core)
        hidden = 0.0
        if disguised and not weight:
            hidden = max(self._weight(_INNER.sub("", lower.translate(LOOKALIKES)))[0], self._weight(_INNER.sub("", lower))[0])
        letters = sum(map(str.isalpha, token))
        upper = sum(map(str.isupper, token))
        row = self[token] = len(self)
        self.figures[row] = (
            weight or hidden, term, lower in SECOND_PERSON, letters, upper, letters > 1 and upper == letters,
            token.count("!"), len(token) - sum(map(str.isalnum, token)), disguised, hidden > 0,
        )
        return row


def _features(text: str, tokens: _Tokens) -> np.ndarray:
    words = text.split()
    if not words:
        return np.zeros(len(FEATURES))
    rows = tokens.figures[np.fromiter(map(tokens.__getitem__, words), np.int64, len(words))]
    n, hits, second = len(words), np.flatnonzero(rows[:, 0]), np.flatnonzero(rows[:, 2])
    nearness = 0.0
    if len(hits) and len(second):
        after = np.clip(np.searchsorted(second, hits), 0, len(second) - 1)
        distance = np.minimum(np.abs(second[after] - hits), np.abs(second[np.maximum(after - 1, 0)] - hits))
        nearness = 1 / (1 + float(distance.min()))
    _, _, _, letters, upper, capital_words, exclamations, signs, disguised, hidden = rows.sum(0, dtype=np.float64)
    return np.array([
        len(hits) / n, math.log1p(len(hits)), math.log1p(len(np.unique(rows[hits, 1]))), rows[hits, 0].sum() / n,
        nearness, len(second) / n, upper / max(letters, 1), capital_words / n, exclamations / n, signs / n,
        disguised / n, math.log1p(hidden), math.log1p(n),
    ])


def with_features(texts: DataFrame, lexicon: dict[str, float], text_col: str = "text") -> DataFrame:
    """``texts`` with the text replaced by ``features``, an array of doubles in the order of FEATURES."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)
    others = [f for f in texts.schema.fields if f.name not in (text_col, "features")]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _Tokens(shared.value)
        for batch in batches:
            found = []
            for text in batch.column(text_col):
                text = text.as_py() or ""
                if len(tokens) + len(text) // 2 + 1 > _KNOWN_TOKENS:
                    tokens.clear()
                    if len(text) // 2 + 1 > len(tokens.figures):
                        tokens.figures = np.zeros((len(text) // 2 + 1, 10), np.float32)
                found.append(_features(text, tokens))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in others), pa.array(found, pa.list_(pa.float64()))],
                [*(f.name for f in others), "features"],
            )

    return texts.select(*[f.name for f in others], text_col).mapInArrow(
        each, StructType([*others, StructField("features", ArrayType(DoubleType()))])
    )


def learn_lexicon(sample: DataFrame, max_terms: int = LEXICON_TERMS) -> dict[str, float]:
    """Words and stems that mark toxic texts in ``sample`` (text, toxic), with the log of their lift.

    Evidence counts different preceding words, so copies of one text weigh no
    more than the text.  At most ``max_terms`` terms reach the driver.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, (text, toxic) in enumerate(zip(batch.column("text"), batch.column("toxic"))):
                words = [_EDGES.sub("", w).lower() for w in text.as_py().split()]
                seen = {(term, before) for before, word in zip(["", *words], words) if word.isalpha() for term in terms_of(word)}
                if not toxic.as_py():
                    seen = {(term, "") for term, _ in seen}
                rows.extend((term, before, toxic.as_py()) for term, before in seen)
            terms, contexts, marks = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), pa.array(contexts, pa.string()), pa.array(marks, pa.int32())],
                ["term", "before", "toxic"],
            )

    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    schema = "term string, before string, toxic int"
    marked = (
        sample.filter("toxic = 1").mapInArrow(pairs, schema).groupBy("term", "before").count()
        .groupBy("term").agg(F.count(F.lit(1)).alias("contexts")).filter(F.col("contexts") >= MIN_CONTEXTS)
    )
    clean = sample.filter("toxic = 0").mapInArrow(pairs, schema).groupBy("term").agg(F.count(F.lit(1)).alias("others"))
    share = (F.coalesce("others", F.lit(0)) + 0.5) / (sizes.get(0, 0) + 1)
    lift = (F.col("contexts") / (sizes.get(1, 0) + 1)) / share
    top = (
        marked.join(clean, "term", "left").withColumn("lift", lift).filter(F.col("lift") >= MIN_LIFT)
        .orderBy(F.desc("contexts"), "term").limit(max_terms).collect()
    )
    return {r["term"]: math.log(r["lift"]) for r in top}


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def fit(labelled: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn from ``labelled`` (text, toxic 0/1): about ``rows`` of them, chosen by text hash.

    Rows without text or label are passed over.  A quarter of the sample is
    kept from the trees and calibrates their scores.  Without both kinds of
    label there is nothing to learn and every text scores 0.
    """
    known = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("text is not null and toxic in (0, 1)")
    total = known.count()
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sample = known.filter(place <= 1_000_000 * rows / max(total, 1)).withColumn("apart", F.pmod(F.crc32("text"), F.lit(4)) == 0).repartition(TRAIN_PARTITIONS).persist()
    if sample.select("toxic").distinct().count() < 2:
        sample.unpersist()
        return ToxicityModel({}, None, None)
    lexicon = learn_lexicon(sample.filter(~F.col("apart")))
    points = with_features(sample, lexicon).select("toxic", "apart", array_to_vector("features").alias("features")).persist()
    trees = GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, seed=7).fit(points.filter(~F.col("apart")))
    margins = trees.transform(points.filter("apart")).select("toxic", _margin().alias("margin"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(margins)
    points.unpersist()
    sample.unpersist()
    return ToxicityModel(lexicon, trees, calibration)


def _margin():
    return vector_to_array("rawPrediction")[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, features, score) for each row of ``docs``: the chance, 0 to 1, that the text is toxic.

    Null text counts as empty and is scored like any other.  Ids, null or
    repeated, only label the rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    points = with_features(texts, model.lexicon)
    if model.trees is None:
        return points.withColumn("score", F.lit(NO_LABELS_SCORE))
    scored = model.trees.transform(points.withColumn("listed", F.col("features")).withColumn("features", array_to_vector("features")))
    scored = scored.select("id", F.col("listed").alias("features"), _margin().alias("margin"))
    calibrated = model.calibration.transform(scored)
    return calibrated.select("id", "features", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))
