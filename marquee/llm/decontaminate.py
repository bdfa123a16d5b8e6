"""Find benchmark items in documents, to the size of the item.

A window of a document has as many word shingles as an item.  A window that is
similar enough shares a known number of shingles with the item, so it has one of
the item's few rarest.  Those point to stretches of a document; there every
window with enough shared shingles is compared with the item, each shingle with
its number as weight.  No window that reaches the similarity is left out, in
whatever order it has the item's parts.  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Tables up to this number of rows (some 100 MB) are sent to every task.
BROADCAST_ROWS = 3_000_000


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often and wherever ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def with_shingles(texts: DataFrame, text: str = "text") -> DataFrame:
    """``texts`` with the text replaced by ``shingles``, hashes of each five consecutive words.

    Words are runs of letters and digits in lower case; fewer than five give no shingle.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")

    def each(hashed: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(hashed) - SHINGLE_WORDS)
        shingles = F.transform(at, lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(SHINGLE_WORDS)]))
        return F.when(F.size(hashed) >= SHINGLE_WORDS, shingles).otherwise(F.array().cast("array<long>"))

    return texts.withColumn("shingles", _bound(F.transform(words, lambda word: F.xxhash64(word)), each)).drop(text)


def simhash(shingles: Column) -> Column:
    """64 bits, each set if it is set in over half of the hashes."""
    bits = F.sequence(F.lit(0), F.lit(63))

    def bit(hashes: Column, number: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, number).cast("int"))
        return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), number)).otherwise(0)

    return _bound(shingles, lambda hashes: F.aggregate(
        bits, F.lit(0).cast("long"), lambda found, number: found.bitwiseOR(bit(hashes, number))
    ))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lists in which each shingle weighs as often as it occurs."""
    times = lambda values, one: F.size(F.filter(values, lambda v: v == one))
    both = F.array_intersect(a, b)
    repeated = F.aggregate(both, F.lit(0), lambda n, one: n + F.least(times(a, one), times(b, one)))
    shared = F.when(F.size(F.array_distinct(b)) == F.size(b), F.size(both)).otherwise(repeated)
    return _bound(shared, lambda n: n / (F.size(a) + F.size(b) - n))


def _least(value: Column) -> Column:
    """The smallest whole number that reaches ``value``, rounding errors aside."""
    return F.ceil(value - 1e-9).cast("int")


def _sent_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _rarest_shingles(items: DataFrame, similarity: float) -> DataFrame:
    """(shingle, item_key, n): so many of each item's shingles that every similar window has one of them."""
    each = items.select("item_key", "n", F.explode("item_shingles").alias("shingle"))
    counted = each.join(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")), "shingle")
    place = F.row_number().over(Window.partitionBy("item_key").orderBy("times", "shingle"))
    return (
        counted.withColumn("place", place).filter(F.col("place") <= F.col("n") - _least(F.col("n") * similarity) + 1)
        .select("shingle", "item_key", "n").distinct()
    )


def _closest_window(similarity: float) -> Column:
    """(similarity, in_place, -start, window) of the closest window that starts in the first ``n`` places of ``stretch``.

    Of equally similar windows the one with most shingles at the item's own places wins.  Null if none is similar.
    """
    n, size, item = F.col("n"), F.col("size"), F.col("item_shingles")
    needed = _least((n + F.least(n, size)) * (similarity / (1 + similarity)))
    last = F.least(n - 1, F.greatest(F.lit(0), size - n) - F.col("first"))

    def enough(held: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), last), lambda at: F.size(F.filter(F.slice(held, at + 1, n), lambda one: one)) >= needed)

    def in_place(window: Column) -> Column:
        return F.size(F.filter(F.zip_with(window, item, lambda a, b: a == b), lambda same: same))

    def compared(at: Column) -> Column:
        return _bound(F.slice("stretch", at + 1, n), lambda window: F.struct(
            weighted_similarity(window, item).alias("similarity"), in_place(window).alias("in_place"),
            (-(F.col("first") + at)).alias("back"), window.alias("window"),
        ))

    starts = _bound(F.transform("stretch", lambda one: F.array_contains(item, one)), enough)
    return F.array_max(F.filter(F.transform(starts, compared), lambda found: found["similarity"] >= similarity))


def _items_in_texts(texts: DataFrame, benchmark: DataFrame, similarity: float) -> DataFrame:
    """(text_key, item_id, start, n_shingles, bits, similarity) for ``texts`` of (text_key, text)."""
    items = materialize(
        with_shingles(benchmark).filter(F.size("shingles") > 0).withColumnRenamed("shingles", "item_shingles")
        .withColumn("n", F.size("item_shingles")).withColumn("item_key", F.xxhash64("item_shingles"))
    )
    distinct_items = items.select("item_key", "item_shingles", "n").dropDuplicates(["item_key"])

    # Cell c of a text holds the windows that start at c * n up to the next cell; a shared shingle is in windows of two cells at most.
    rarest = materialize(_rarest_shingles(distinct_items, similarity))
    shared = with_shingles(texts).select("text_key", F.size("shingles").alias("size"), F.posexplode_outer("shingles").alias("at", "shingle")).join(
        _sent_if_small(rarest), "shingle"
    )
    ends = [F.greatest(F.lit(0), F.col("at") - F.col("n") + 1), F.least(F.col("at"), F.greatest(F.lit(0), F.col("size") - F.col("n")))]
    cell = F.explode(F.array(*[F.floor(end / F.col("n")).cast("int") for end in ends]))
    cells = materialize(shared.select("text_key", "item_key", "n", cell.alias("cell")).distinct())

    # Each text once, cut into the stretches that its cells' windows cover.
    by_text = materialize(cells.groupBy("text_key").agg(F.collect_list(F.struct("item_key", "n", "cell")).alias("cells")))
    held = texts.join(_sent_if_small(by_text.select("text_key")), "text_key", "left_semi").dropDuplicates(["text_key"])
    stretch = F.explode_outer(F.transform("cells", lambda c: F.struct(
        c["item_key"].alias("item_key"), (c["cell"] * c["n"]).alias("first"),
        F.slice("shingles", c["cell"] * c["n"] + 1, 2 * c["n"] - 1).alias("stretch"),
    )))
    stretches = with_shingles(held).join(by_text, "text_key").select("text_key", F.size("shingles").alias("size"), stretch.alias("cut"))
    found = (
        stretches.select("text_key", "size", "cut.*").join(_sent_if_small(distinct_items), "item_key")
        .select("text_key", "item_key", _closest_window(similarity).alias("best")).filter(F.col("best").isNotNull())
        .groupBy("text_key", "item_key").agg(F.max("best").alias("best"))
    )
    bits = F.bit_count(simhash(F.col("best.window")).bitwiseXOR(simhash(F.col("item_shingles"))))
    return found.join(items, "item_key").select(
        "text_key", "item_id", (-F.col("best.back")).alias("start"), F.col("n").alias("n_shingles"), bits.alias("bits"), "best.similarity"
    )


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(id, item_id, start, n_shingles, bits, similarity): each document's closest window for each item it holds.

    ``start`` is the window's first word.  Every window that reaches
    ``similarity`` counts; ``bits`` tells in how many of 64 bits its SimHash
    fingerprint differs from the item's.
    Null and short texts, and items under five words, match nothing.  Rows of
    equal id count as one document; documents without id are reported under a
    null id.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    found = materialize(_items_in_texts(rows.select("text_key", "text"), items, similarity))
    best = F.max_by(F.struct("start", "n_shingles", "bits", "similarity"), F.struct("similarity", -F.col("start")))
    held = rows.select("id", "text_key").join(_sent_if_small(found), "text_key")
    return held.groupBy("id", "item_id").agg(best.alias("best")).select("id", "item_id", "best.*")


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, all columns kept; what else has their id changes nothing."""
    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = _items_in_texts(texts, benchmark.select("item_id", "text"), SIMILARITY)
    leaking = materialize(found.select(F.col("text_key").alias("_leaking_text")).distinct())
    return docs.join(_sent_if_small(leaking), F.xxhash64(docs[text_col]) == F.col("_leaking_text"), "left_anti")
