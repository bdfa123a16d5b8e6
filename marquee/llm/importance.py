"""Draw the documents of a corpus that look most like a target corpus.

Features are runs of words, hashed into buckets by CRC-32.  A bucket that the
target uses more than the corpus does has a gain; a document's weight is the
mean gain of its features.  Drawing goes by weight plus a random number that
depends on the document's id alone, so documents are drawn without replacement
in proportion to their likeness, and a repeated run draws the same ones.

Checksums are computed for all distinct features of equal length at once: they
form a matrix of bytes, and each column moves every checksum one byte on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.session import materialize

BUCKETS = 10_000
RUN_LENGTH = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
# Text of this many bytes is worked on at a time; a longer document on its own.
_PIECE = 4 << 20
# Features longer than this are cut into blocks of this size.
_BLOCK = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Digits, small letters and every byte of a character beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _crc_table()


def _advance(crcs: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Move every checksum on by its byte of each column."""
    for column in columns:
        crcs = _TABLE[(crcs ^ column) & 255] ^ crcs >> 8
    return crcs


def _moved(crcs: np.ndarray, moves: np.ndarray) -> np.ndarray:
    return moves[0][crcs & 255] ^ moves[1][crcs >> 8 & 255] ^ moves[2][crcs >> 16 & 255] ^ moves[3][crcs >> 24]


def crc32_of_all(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """CRC-32 of each stretch ``data[offsets[i]:offsets[i + 1]]``, those of equal length together."""
    sizes, crcs = np.diff(offsets), np.zeros(len(offsets) - 1, np.uint32)
    # Long stretches share a length once zeros in front fill them up to a power of two of blocks.
    folds = np.ceil(np.log2(np.maximum(sizes, _BLOCK) / _BLOCK)).astype(np.int64)
    widths = np.where(sizes > _BLOCK, _BLOCK << folds, sizes)
    order = np.argsort(widths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(widths[order])) + 1) if len(order) else ():
        width = int(widths[rows[0]])
        if width <= _BLOCK:
            columns = data[offsets[rows] + np.arange(width)[:, None]]
            crcs[rows] = ~_advance(np.full(len(rows), 0xFFFFFFFF, np.uint32), columns)
        else:
            crcs[rows] = _crc32_of_long(data, offsets, rows, width)
    return crcs


def _crc32_of_long(data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    filled = np.zeros((len(rows), width), np.uint8)
    for line, row in zip(filled, rows):
        stretch = data[offsets[row] : offsets[row + 1]]
        line[width - len(stretch) :] = stretch
        # Turning the first four bytes over stands for a start from all ones, and zeros before them change nothing.
        line[width - len(stretch) :][:4] ^= 255
    parts = _advance(np.zeros(filled.size // _BLOCK, np.uint32), np.ascontiguousarray(filled.reshape(-1, _BLOCK).T))
    parts = parts.reshape(len(rows), -1)
    # ``moves`` carries a checksum past one block; applied to itself, past two, and so on.
    moves = _advance(np.arange(256, dtype=np.uint32) << np.uint32(8) * np.arange(4, dtype=np.uint32)[:, None], np.zeros(_BLOCK, np.uint8))
    while parts.shape[1] > 1:
        parts = _moved(parts[:, ::2], moves) ^ parts[:, 1::2]
        moves = _moved(moves, moves)
    return ~parts[:, 0]


def _pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts and where each text begins in them, a bounded piece at a time."""
    texts = column.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + _PIECE, "right")) - 1)
        yield data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def hashed_features(data: np.ndarray, begins: np.ndarray, run_length: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 ... ``run_length`` words: the bucket of each run, and the first run of each text."""
    lower = _LOWER[data]
    inside = _IN_WORD[lower]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = begins[(begins > 0) & (begins < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(closes) + 1 - starts)])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(lower[inside])]
    ).dictionary_encode()
    distinct, codes = words.dictionary, words.indices.to_numpy()
    first = np.searchsorted(starts, begins)
    yield _bucket_of_each(distinct, buckets)[codes], first
    text_of = np.repeat(np.arange(len(begins) - 1), np.diff(first))
    for length in range(2, run_length + 1):
        count = max(0, len(codes) - length + 1)
        whole = np.flatnonzero(text_of[:count] == text_of[len(text_of) - count :])
        runs, which = np.unique(codes[whole[:, None] + np.arange(length)], axis=0, return_inverse=True)
        known = distinct.to_pylist()
        joined = pa.array([b" ".join(known[code] for code in run) for run in runs], pa.large_binary())
        yield _bucket_of_each(joined, buckets)[which.reshape(-1)], np.searchsorted(whole, first)


def _bucket_of_each(features: pa.LargeBinaryArray, buckets: int) -> np.ndarray:
    if not len(features):
        return np.zeros(0, np.int64)
    offsets = np.frombuffer(features.buffers()[1], np.int64)[features.offset : features.offset + len(features) + 1]
    return crc32_of_all(np.frombuffer(features.buffers()[2], np.uint8), offsets).astype(np.int64) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", run_length: int = RUN_LENGTH, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.  One number per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in _pieces(batch.column(0)):
                for found, _ in hashed_features(*piece, run_length, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more of the target than of the corpus is in each bucket."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = (((t + 1.0) * (all_corpus + buckets)) / ((s + 1.0) * (all_target + buckets)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", run_length: int = RUN_LENGTH) -> DataFrame:
    """(id, n_words, n_features, weight) of each row: the mean gain of its features, rounded down, 0 without any."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((3, 0), np.int64)]
            for data, begins in _pieces(batch.column("text")):
                part = np.zeros((3, len(begins) - 1), np.int64)
                for length, (found, first) in enumerate(hashed_features(data, begins, run_length, len(shared.value)), 1):
                    running = np.concatenate([[0], np.cumsum(shared.value[found])])
                    if length == 1:
                        part[0] = np.diff(first)
                    part[1] += np.diff(first)
                    part[2] += np.diff(running[first])
                part[2] //= np.maximum(part[1], 1)
                parts.append(part)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, np.concatenate(parts, 1))], ["id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    figures = [StructField(name, LongType()) for name in ("n_words", "n_features", "weight")]
    return texts.mapInArrow(each, StructType([texts.schema["id"], *figures]))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
             percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED, run_length: int = RUN_LENGTH,
             buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` words or more, those most like ``target`` first.

    Returns (id, n_words, n_features, weight, score, rank) for every row of
    ``docs``; ``rank`` is 1 for the highest score and null for rows not drawn.
    Null text counts as empty and weighs 0.  Ties go to the smaller id; rows
    that share an id share its random number.  A row without id has no random
    number: its score is null, and it is neither counted nor drawn.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, run_length, buckets), bucket_counts(target, target_col, run_length, buckets))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    luck = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    scored = materialize(weigh(docs, gains, id_col, text_col, run_length).withColumn("score", F.col("weight") + luck))

    entitled = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    # Scores are whole numbers within some 100,000 of zero, so there are few of them however many rows there are.
    sizes = scored.filter(entitled).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"))
    drawn = scored.filter(entitled).count() * percent // 100
    placed = scored.join(F.broadcast(places), "score", "left").withColumn("near", F.coalesce(entitled & (F.col("before") < drawn), F.lit(False)))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    ranked = placed.filter("near").withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = placed.filter(~F.col("near")).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("id", "n_words", "n_features", "weight", "score", "rank")
