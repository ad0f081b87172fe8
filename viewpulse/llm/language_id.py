"""Language identification by multinomial naive Bayes over hashed character n-grams.

Fitting counts every n-gram of every labelled text; the model is a matrix of log-probabilities with
one row per language and a fixed number of columns, so its size does not depend on the corpus.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.texts import text_slices

BUCKETS = 1 << 16
LENGTHS = (1, 2, 3)  # of the n-grams, in characters
MAX_LANGUAGES = 1000  # more labels than this are not languages
PIECE = 1_000_000  # characters handled at once; a longer text is the sum of its pieces
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point: itself if it is a letter or a mark on one, else 0."""
    return np.array([c if unicodedata.category(chr(c))[0] in "LM" else 0 for c in range(0x110000)], np.uint32)


def ngram_buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index of the text and bucket of every n-gram; n-grams run over lower-case letters, with one
    separator for whatever stands between words, and never join two texts."""
    pieces, total = [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text or ""), PIECE):
            piece = text[start : start + PIECE + max(LENGTHS) - 1].lower()
            pieces.append((i, piece))
            total += len(piece)
            if total >= PIECE:
                yield buckets_of(pieces)
                pieces, total = [], 0
    if pieces:
        yield buckets_of(pieces)


def buckets_of(pieces: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    codes = letter_table()[np.frombuffer("".join([p + "\n" for _, p in pieces]).encode("utf-32-le", "replace"), "<u4")]
    owner = np.repeat([i for i, _ in pieces], [len(p) + 1 for _, p in pieces])
    kept = (codes > 0) | np.append(True, codes[:-1] > 0)
    codes, owner = codes[kept], owner[kept]
    owners, buckets = [], []
    key = np.zeros(len(codes), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        size = len(codes) - n + 1
        if size <= 0:
            break
        key = key[:size] * np.uint32(0x01000193) + codes[n - 1 :]
        if n in LENGTHS:
            mixed = (key ^ (key >> np.uint32(15)) ^ np.uint32(n)) * np.uint32(0x9E3779B1)
            inside = (owner[:size] == owner[n - 1 :]) & (codes[:size] > 0 if n == 1 else True)
            owners.append(owner[:size][inside])
            buckets.append((mixed >> np.uint32(32 - BUCKETS.bit_length() + 1))[inside])
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray  # bucket x language

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its posterior probability; ``und`` and 0 for a text without a letter.
        Ties go to the language that comes first in the alphabet."""
        found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not self.languages:
            return found, scores
        total = np.zeros((len(texts), len(self.languages)))
        for owner, bucket in ngram_buckets(texts):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else owner
            if len(first):
                np.add.at(total, owner[first], np.add.reduceat(self.log_probability[bucket], first))
        for i, text in enumerate(texts):
            if text and (total[i].any() and any(map(str.isalpha, text))):
                odds = total[i] + self.log_prior
                best = int(odds.argmax())
                found[i], scores[i] = self.languages[best], float(1 / np.exp(odds - odds[best]).sum())
        return found, scores


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Fit on all rows whose text and language are not null.

    Tasks count n-grams into arrays of fixed size and emit the buckets they met; sums of these, at
    most languages x buckets rows, come to the Spark driver. No rows give a model that answers ``und``.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}

        def emptied() -> Iterator[pa.RecordBatch]:
            for name, n in sums.items():
                met = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(met), pa.string()), pa.array(met, pa.int32()), pa.array(n[met], pa.int64())], names=["language", "bucket", "n"])
            sums.clear()

        for batch in batches:
            names, start = batch.column(1).to_pylist(), 0
            for texts in text_slices(batch.column(0)):
                own = names[start : start + len(texts)]
                start += len(texts)
                order = {name: k for k, name in enumerate(dict.fromkeys(own))}
                label = np.array([order[name] for name in own])
                for name, k in order.items():
                    sums.setdefault(name, np.zeros(BUCKETS + 1, np.int64))[BUCKETS] += int((label == k).sum())  # texts
                for owner, bucket in ngram_buckets(texts):
                    n = np.bincount(label[owner] * BUCKETS + bucket, minlength=len(order) * BUCKETS).reshape(-1, BUCKETS)
                    for name, k in order.items():
                        sums[name][:BUCKETS] += n[k]
                if len(sums) > 64:
                    yield from emptied()
        yield from emptied()

    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    sums = rows.mapInArrow(counts, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    if rows.select("language").distinct().limit(MAX_LANGUAGES + 1).count() > MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {MAX_LANGUAGES} values")
    table = sums.toArrow()
    languages = sorted(set(table["language"].to_pylist()))
    n = np.zeros((BUCKETS + 1, len(languages)))
    place = {name: k for k, name in enumerate(languages)}
    n[table["bucket"].to_numpy(), [place[x] for x in table["language"].to_pylist()]] = table["n"].to_numpy()
    texts, grams = n[BUCKETS], n[:BUCKETS] + smoothing
    return LanguageModel(languages, np.log(texts / texts.sum()) if languages else texts, np.log(grams / grams.sum(0)).astype(np.float32))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``language`` and ``score`` for each text, from the text alone."""

    @F.arrow_udf("struct<language: string, score: double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for texts in text_slices(column):
                found, scores = model.predict(texts)
                yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["language", "score"])

    return predict(text)
