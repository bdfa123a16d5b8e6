"""Language identification by unigram pieces, summed over all segmentations.

A fixed public vocabulary gives the pieces.  Each language has a probability
for every piece, learnt by expectation maximisation on labelled texts.  A
word's probability in a language is the sum over all ways to cut it into
pieces, computed by a forward pass; a text's is the product over its words.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
TRAIN_DOCS = 600
TRAIN_WORDS = 15_000
ROUNDS = 4
# Forward sums are brought back to 1 after this many bytes, before they leave floating point.
BLOCK = 32
_KNOWN_BYTES = 30 << 20
_LETTERS = re.compile(r"[^\W\d_]+")


def read_pieces(folder: str | None = None) -> list[bytes]:
    """Pieces of letters, and all single bytes, from the vocabulary in ``folder`` (default TOKENIZER_DIR)."""
    pieces = {bytes([b]) for b in range(256)}
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0]).removeprefix(b" ")
            if piece and not re.search(rb"[\x00-\x40\x5b-\x60\x7b-\x7f]", piece):
                pieces.add(piece.lower())
    return sorted(pieces)


def letter_runs(text: str) -> list[bytes]:
    """The lower-cased runs of letters of a text, in UTF-8."""
    return [word.encode() for word in _LETTERS.findall(text.lower())]


def training_words(text: str) -> list[bytes]:
    """As :func:`letter_runs`, but runs over ``BLOCK`` bytes are cut between letters: for counting only."""
    words = []
    for word in _LETTERS.findall(text.lower()):
        step = len(word) if len(word.encode()) <= BLOCK else BLOCK // 4
        words += [word[i : i + step].encode() for i in range(0, len(word), step)]
    return words


class Lattice:
    """Every way to cut each of some words into pieces: edges (word, start, end, piece) by end.

    With ``begin_before``, only pieces that begin before that byte.
    """

    def __init__(self, words: list[bytes], numbers: dict[bytes, int], beginnings: set[bytes], begin_before: int | None = None):
        edges = []
        for w, word in enumerate(words):
            size = len(word)
            for start in range(size if begin_before is None else min(size, begin_before)):
                for end in range(start + 1, size + 1):
                    part = word[start:end]
                    if part in numbers:
                        edges.append((end, w, start, numbers[part]))
                    if part not in beginnings:
                        break
        table = np.array(edges, np.int64).reshape(-1, 4)
        table = table[np.lexsort((table[:, 1], table[:, 0]))]
        self.ends, self.words, self.starts, self.pieces = table.T
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.longest = int(self.sizes.max(initial=0))
        self._bounds = np.searchsorted(self.ends, np.arange(1, self.longest + 2))

    def forward(self, chances: np.ndarray, entering: np.ndarray | None = None) -> np.ndarray:
        """Sum over all segmentations of each word's first bytes: (word, length, language).

        ``entering`` holds the sums that pieces from before the words bring to their first bytes.
        """
        sums = np.zeros((len(self.sizes), self.longest + 1, chances.shape[1]))
        if entering is None:
            sums[:, 0] = 1
        else:
            width = min(entering.shape[1], self.longest + 1)
            sums[:, :width] = entering[:, :width]
        for a, b, end in zip(self._bounds, self._bounds[1:], range(1, self.longest + 1)):
            if a < b:
                words = self.words[a:b]
                first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
                sums[words[first], end] += np.add.reduceat(sums[words, self.starts[a:b]] * chances[self.pieces[a:b]], first)
        return sums

    def expected_pieces(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used on average over the segmentations of the counted words, one language."""
        ahead = self.forward(chances[:, None])[:, :, 0]
        total = ahead[np.arange(len(self.sizes)), self.sizes]
        behind = np.zeros_like(ahead)
        behind[np.arange(len(self.sizes)), self.sizes] = 1
        order = np.argsort(-self.starts, kind="stable")
        bounds = np.searchsorted(-self.starts[order], -np.arange(self.longest - 1, -2, -1))
        for a, b in zip(bounds, bounds[1:]):
            at = order[a:b]
            np.add.at(behind, (self.words[at], self.starts[at]), behind[self.words[at], self.ends[at]] * chances[self.pieces[at]])
        use = ahead[self.words, self.starts] * chances[self.pieces] * behind[self.words, self.ends]
        use *= (counts / total)[self.words]
        return np.bincount(self.pieces, use, minlength=len(chances))


@dataclass(frozen=True)
class LanguageModel:
    """``chances[piece, language]``, scaled by ``scale`` for each byte to stay within floating point."""

    pieces: list[bytes]
    languages: list[str]
    chances: np.ndarray

    scale = 12.0


def train(word_counts: dict[str, dict[bytes, int]], pieces: list[bytes], rounds: int = ROUNDS) -> LanguageModel:
    """Piece probabilities of each language from its counted words."""
    numbers, beginnings = _numbered(pieces)
    scales = LanguageModel.scale ** np.fromiter(map(len, pieces), np.int64, len(pieces))
    languages, columns = sorted(word_counts), []
    for language in languages:
        words = list(word_counts[language])
        counts = np.array([word_counts[language][word] for word in words], float)
        lattice = Lattice(words, numbers, beginnings)
        chances = np.full(len(pieces), 1 / len(pieces))
        for _ in range(rounds):
            used = lattice.expected_pieces(chances * scales, counts) + 0.01
            chances = used / used.sum()
        columns.append(chances * scales)
    return LanguageModel(pieces, languages, np.stack(columns, 1) if columns else np.empty((len(pieces), 0)))


def _numbered(pieces: list[bytes]) -> tuple[dict[bytes, int], set[bytes]]:
    return {p: i for i, p in enumerate(pieces)}, {p[:k] for p in pieces for k in range(1, len(p) + 1)}


class Scorer:
    """Scores texts by a model; a word met before is looked up."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._numbers, self._beginnings = _numbered(model.pieces)
        self._longest_piece = max(map(len, model.pieces), default=1)
        self._rows: dict[bytes, int] = {}
        self._held = 0
        self._scores = np.empty((0, len(model.languages)))

    def log_chances(self, words: list[bytes]) -> np.ndarray:
        """Logarithm of each word's sum over all segmentations: (word, language).

        Words are worked through block by block; the sums that pieces carry
        over a block's end enter the next one, so no segmentation is left out.
        """
        logs = np.zeros((len(words), len(self._model.languages)))
        going, entering = np.arange(len(words)), None
        for at in range(0, max(map(len, words), default=0), BLOCK):
            parts = [words[w][at : at + BLOCK + self._longest_piece - 1] for w in going]
            lattice = Lattice(parts, self._numbers, self._beginnings, BLOCK)
            sums = lattice.forward(self._model.chances, entering)
            reached = sums[np.arange(len(going)), np.minimum(lattice.sizes, BLOCK)]
            logs[going] += np.log(reached)
            more = lattice.sizes > BLOCK
            entering = sums[more, BLOCK:] / reached[more, None]
            going = going[more]
        return logs

    def _learn(self, words: list[bytes]) -> None:
        parts = [self._scores]
        for first in range(0, len(words), 5000):
            parts.append(self.log_chances(words[first : first + 5000]))
        self._rows.update(zip(words, range(len(self._rows), len(self._rows) + len(words))))
        self._scores = np.concatenate(parts)

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text and its probability among all; ``und`` and 0 without letters or known languages."""
        # Runs of letters may hold numerals such as fractions; those alone are no language.
        known = len(self._model.languages) > 0
        words = [letter_runs(text) if known and text and any(map(str.isalpha, text)) else [] for text in texts]
        new = set().union(*words).difference(self._rows) if words else set()
        size = sum(len(word) + 100 for word in new)
        if self._held + size > _KNOWN_BYTES:
            self._rows, self._scores, self._held = {}, self._scores[:0], 0
            new = set().union(*words)
            size = sum(len(word) + 100 for word in new)
        self._held += size
        if new:
            self._learn(sorted(new, key=lambda word: (len(word), word)))
        names, chances = [], np.zeros(len(texts))
        for i, found in enumerate(words):
            if not found:
                names.append(UNDETERMINED)
                continue
            sums = self._scores[np.fromiter(map(self._rows.__getitem__, found), np.int64, len(found))].sum(0)
            best = int(sums.argmax())
            names.append(self._model.languages[best])
            chances[i] = 1 / np.exp(sums - sums[best]).sum()
        return names, chances


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", folder: str | None = None,
        docs_per_language: int = TRAIN_DOCS, words_per_language: int = TRAIN_WORDS) -> LanguageModel:
    """Learn from labelled texts: about ``docs_per_language`` of each language, chosen by text hash.

    Rows without text or label are passed over.  At most ``words_per_language``
    distinct words of each language, the most frequent ones, reach the driver.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return train({}, read_pieces(folder))
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    wanted = F.lit(False)
    for lang, n in sizes.items():
        wanted = wanted | ((F.col("lang") == lang) & (part <= docs_per_language / n))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(lang.as_py(), word) for lang, text in zip(batch.column("lang"), batch.column("text")) for word in training_words(text.as_py())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.binary())], ["lang", "word"]
            )

    words = rows.filter(wanted).mapInArrow(count, "lang string, word binary").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    words = words.persist()
    counts = {}
    for lang in sizes:
        top = words.filter(F.col("lang") == lang).orderBy(F.desc("n"), "word").limit(words_per_language).collect()
        if top:
            counts[lang] = {bytes(r["word"]): r["n"] for r in top}
    words.unpersist()
    return train(counts, read_pieces(folder))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added, judged by the whole text alone.

    A null text, or one without a letter, gets ``und`` and 0, as does every
    text when the model knows no language.  Columns of ``docs`` that have these
    names already are replaced; the others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop("lang_pred", "score")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            names, chances = [], []
            for start in range(0, batch.num_rows, 512):
                found, score = scorer.score(batch.column(text_col)[start : start + 512].to_pylist())
                names += found
                chances.append(score)
            columns = batch.columns
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names, pa.string()), pa.array(np.concatenate([*chances, np.empty(0)]))],
                [*batch.schema.names, "lang_pred", "score"],
            )

    schema = StructType([*rest.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rest.mapInArrow(each, schema)
