"""Mix sources of very different size towards even weights, within a token budget.

Source weights are token shares raised to an exponent between 0 (all alike) and
1 (as they come) and normalised.  The exponent is bisected until the corpus is
read as often as allowed on average, or until the weights reach a target
entropy; a source that would repeat more often than allowed by itself stops at
the limit.  An average moves little with any one document, and so do the weights.  Each
source is cut into blocks; every pass over it takes them in an order of its own,
and the last pass stops at the block in which the source's budget runs out.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marquee.session import materialize

BLOCKS = 4096
# Text read up to four times teaches a model nearly as much as new text.
MAX_REPEATS = 4.0
_GRID = 32
_ROUNDS = 4


def word_count(text: Column) -> Column:
    """Words of a text, at least 1 so that every row has a place in its source."""
    return F.greatest(F.lit(1), F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))).cast("long")


def _figures(shares: DataFrame, exponents: list[float]) -> list:
    """Entropy of the weights, and passes over an average word for one over the largest source, at each exponent."""
    power = F.pow("share", "exponent")
    return (
        shares.withColumn("exponent", F.explode(F.array(*map(F.lit, exponents)))).groupBy("exponent").agg(
            (F.log(F.sum(power)) - F.sum(power * F.col("exponent") * F.log("share")) / F.sum(power)).alias("entropy"),
            (F.sum(power) * F.pow(F.max("share"), 1 - F.col("exponent"))).alias("repeats"),
        ).orderBy("exponent").collect()
    )


def find_exponent(shares: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> float:
    """The exponent, to a millionth, at which the limit holds just so.

    With ``entropy`` (in nats) the largest exponent that reaches it, else the
    smallest at which an average word is read at most ``max_repeats`` times as
    often as one of the largest source.  Where no exponent does, the nearest end of 0 to 1.
    """
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        step = (high - low) / _GRID
        rows = _figures(shares, [low + i * step for i in range(_GRID + 1)])
        if not rows:
            return 1.0
        # Both figures fall as the exponent grows.
        wanted = [r["exponent"] for r in rows if (r["entropy"] < entropy if entropy is not None else r["repeats"] <= max_repeats)]
        edge = min(wanted, default=high)
        low, high = max(low, edge - step), edge
    return low if entropy is not None else high


def mix_sources(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                max_repeats: float = MAX_REPEATS, entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """``docs`` in the mixture, with (mix_pass, mix_order, mix_words, mix_weight) added.

    A row appears once for each pass over its source that reaches its block;
    sorted by pass and order the result is the stream to train on.  The default
    budget is the smallest with which every row appears; with a smaller one the
    heaviest sources are cut short.  Without ``entropy`` no source is passed over
    more than ``max_repeats`` times as often as the largest.  A source overshoots its budget by less
    than one of its blocks.  Rows without a source form one source; rows that
    repeat a whole row share its block.  Columns of ``docs`` with the added
    names are replaced.
    """
    added = ["mix_pass", "mix_order", "mix_words", "mix_weight"]
    row = F.xxhash64(id_col, text_col)
    name = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    marks = {"_mix_source": name, "_mix_block": F.pmod(row, F.lit(BLOCKS)), "mix_words": word_count(F.col(text_col))}
    marked = docs.drop(*added).withColumns(marks)

    blocks = materialize(marked.groupBy("_mix_source", "_mix_block").agg(F.sum("mix_words").alias("words")))
    sources = blocks.groupBy("_mix_source").agg(F.sum("words").alias("source_words"))
    total = blocks.agg(F.sum("words")).collect()[0][0] or 1
    shares = materialize(sources.withColumn("share", F.col("source_words") / F.lit(total)))
    largest = shares.agg(F.max("share")).collect()[0][0] or 1.0
    exponent = find_exponent(shares.select("share"), max_repeats, entropy)

    # Passes over a source for one over the largest.
    repeats = F.pow(F.col("share") / F.lit(largest), F.lit(exponent - 1))
    if entropy is None:
        repeats = F.least(repeats, F.lit(float(max_repeats)))
    growth = shares.agg(F.sum(F.col("share") * repeats)).collect()[0][0] or 1.0
    words = budget or total * growth
    weight = F.col("share") * repeats / F.lit(growth)
    passes = weight * F.lit(float(words)) / F.col("source_words") + F.lit(1e-9)
    plan = shares.select("_mix_source", "source_words", weight.alias("mix_weight"), F.floor(passes).alias("whole"), (passes % 1).alias("part"))

    # The last, partial pass takes blocks in its own order while words are left.
    order = _order(F.col("whole"))
    before = F.sum("words").over(Window.partitionBy("_mix_source").orderBy("order").rowsBetween(Window.unboundedPreceding, -1))
    last = (
        blocks.join(plan, "_mix_source").withColumn("order", order).withColumn("before", F.coalesce(before, F.lit(0)))
        .filter(F.col("before") < F.col("part") * F.col("source_words") - 1e-6 * F.col("source_words"))
        .groupBy("_mix_source").agg(F.max("order").alias("last_order"))
    )
    plan = materialize(plan.join(last, "_mix_source", "left").select("_mix_source", "mix_weight", "whole", "last_order"))

    in_last = F.coalesce(_order(F.col("whole")) <= F.col("last_order"), F.lit(False)).cast("int")
    times = F.col("whole") + in_last
    numbers = F.when(times > 0, F.sequence(F.lit(0).cast("long"), times - 1)).otherwise(F.array().cast("array<long>"))
    return (
        marked.join(plan, "_mix_source").withColumn("mix_pass", F.explode(numbers))
        .withColumn("mix_order", _order(F.col("mix_pass")))
        .select(*[c for c in docs.columns if c not in added], *added)
    )


def _order(number: Column) -> Column:
    """Place of a source's block in the given pass."""
    return F.xxhash64("_mix_source", "_mix_block", number.cast("long"))
