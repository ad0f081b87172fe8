"""Quality classification of documents with the record of the site they come from.

Evidence from a document's own words is combined with what is known of its site. Sites are judged by
hierarchical empirical Bayes: the share of bad documents of a path shrinks toward that of its host,
and a host's toward the share in the whole corpus, the more so the fewer documents it has.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.texts import text_slices

BUCKETS = 1 << 18
WORD = re.compile(r"[^\W\d_]+")
SHAPE = re.compile(r"[^\w\s.,;]")


def features(text: str | None) -> list[int]:
    """Hashed features of a text: its distinct words, and the ranges that its shares of odd
    characters, capital letters and repeated words lie in."""
    text = text or ""
    words = WORD.findall(text)
    share = lambda part, whole: min(9, int(20 * part / max(1, whole)))
    shape = {f"symbols {share(len(SHAPE.findall(text)), len(words))}", f"capitals {share(sum(map(str.isupper, words)), len(words))}", f"repeats {share(sum(map(str.__eq__, words, words[1:])), len(words))}"}
    return sorted({crc32(f.encode()) % BUCKETS for f in {*map(str.lower, words), *shape}})


@dataclass(frozen=True)
class Evidence:
    bad_share: float  # of labelled documents
    weight: np.ndarray  # log odds that each feature adds for "bad"
    offset: float

    def log_odds(self, text: str | None) -> float:
        """How much the text alone speaks for "bad", over what the share of bad documents says."""
        return float(self.weight[features(text)].sum()) + self.offset


def fit_evidence(labelled: DataFrame, text: str = "text", bad: str = "bad", max_rows: int = 20_000, certainty: float = 4.0, rounds: int = 100, decay: float = 1e-5) -> Evidence:
    """Logistic regression on about ``max_rows`` of the rows whose ``bad`` is not null.

    Only features take part whose share of bad documents lies more than ``certainty`` standard errors
    from the overall one; rare words would be learnt by heart otherwise.

    The sample is drawn by a hash of the text, so that it is the same on every run, and copies of a
    text count once. Its features are all that reaches the Spark driver. Without rows of both kinds
    there is no evidence, and every document is as good as its site.
    """

    @F.arrow_udf("array<int>")
    def hashed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for texts in text_slices(column):
                yield pa.array([features(t) for t in texts], pa.list_(pa.int32()))

    rows = labelled.select(F.col(text).alias("text"), F.col(bad).cast("boolean").alias("bad"), F.xxhash64(text).alias("digest")).where("bad is not null")
    n, n_bad = rows.agg(F.count("*"), F.count_if("bad")).first()
    share = (n_bad + 0.5) / (n + 1)
    if n_bad in (0, n):
        return Evidence(share, np.zeros(BUCKETS), 0.0)
    drawn = F.pmod(F.col("digest"), F.lit(1_000_000)) < math.ceil(1_000_000 * min(1.0, max_rows / n))
    sample = rows.where(drawn).select("bad", "digest", hashed("text").alias("features")).toArrow()
    _, first = np.unique(sample["digest"].to_numpy(), return_index=True)
    sample = sample.take(first).combine_chunks()
    labels, lists = sample["bad"].to_numpy().astype(float), sample["features"].combine_chunks()
    flat, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    starts = np.cumsum(sizes) - sizes
    met, met_bad = np.bincount(flat, minlength=BUCKETS), np.bincount(flat, np.repeat(labels, sizes), BUCKETS)
    telling = (met >= 5) & (np.abs(met_bad - met * share) > certainty * np.sqrt(met * share * (1 - share)))
    weight, offset = np.zeros(BUCKETS), math.log(share / (1 - share))
    steepness, steepness_0 = np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(rounds):  # each feature has a step of its own, smaller the more it has moved
        error = 1 / (1 + np.exp(-np.clip(np.add.reduceat(weight[flat], starts) + offset, -30, 30))) - labels
        slope = telling * (np.bincount(flat, np.repeat(error, sizes), BUCKETS) / len(labels) + decay * weight)
        steepness += slope**2
        steepness_0 += error.mean() ** 2
        weight -= 0.3 * slope / np.sqrt(steepness)
        offset -= 0.3 * error.mean() / math.sqrt(steepness_0)
    return Evidence(share, weight, offset - math.log(share / (1 - share)))


def evidence_of(text: Column, model: Evidence) -> Column:
    @F.arrow_udf("double")
    def log_odds(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for texts in text_slices(column):
                yield pa.array([model.log_odds(t) for t in texts], pa.float64())

    return log_odds(text)


def logit(share: Column) -> Column:
    return F.ln(share / (1 - share))


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-F.greatest(F.least(log_odds, F.lit(30.0)), F.lit(-30.0))))


def classify_quality(documents: DataFrame, model: Evidence, key: str = "doc_id", text: str = "text", host: str = "host", path: str = "path", strength: float = 50.0, threshold: float = 0.5) -> DataFrame:
    """Judge every document: the key, ``evidence`` (log odds of its text), ``host_rate`` and
    ``path_rate`` (shares of bad documents after shrinkage), ``p_bad`` and ``kept``.

    Sites are summed up before anything is shuffled, so one host may have most of the documents.
    Null hosts and paths are sites of their own; null and empty texts are judged by their site and shape.
    """
    scored = documents.select(F.col(key).alias("key"), F.col(host).alias("host"), F.col(path).alias("path"), evidence_of(F.col(text), model).alias("evidence")).checkpoint()
    overall = F.lit(model.bad_share)
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(probability(F.col("evidence") + logit(overall))).alias("bad"))
    shrunk = lambda bad, n, toward: (bad + strength * toward) / (n + strength)
    hosts = paths.groupBy(F.col("host").alias("site")).agg(shrunk(F.sum("bad"), F.sum("n"), overall).alias("host_rate"))
    rates = (paths.join(hosts, F.col("host").eqNullSafe(F.col("site")))
             .select(F.col("host").alias("site"), F.col("path").alias("section"), "host_rate", shrunk(F.col("bad"), F.col("n"), F.col("host_rate")).alias("path_rate")))
    judged = scored.join(rates, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("section")))
    p_bad = probability(F.col("evidence") + logit(F.col("path_rate")))
    return judged.select(F.col("key").alias(key), "evidence", "host_rate", "path_rate", p_bad.alias("p_bad"), (p_bad < threshold).alias("kept"))
