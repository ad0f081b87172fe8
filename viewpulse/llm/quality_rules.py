"""Quality rules in built-in functions: shape counts, repetition, and likeness to trusted text.

Likeness is a log-likelihood ratio. Every word, and every word with the one after it, is a hashed
n-gram; two multinomials over these, one of trusted texts and one of the whole corpus, give each
bucket a log ratio, and a document's score is their mean. Long and short texts are thus held to the
same threshold, and the same text always gets the same verdict.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x09-\x0D\x20]+"
SYMBOLS = r"[^#*$%&|<>]+"
BUCKETS = 1 << 16
WINDOW = 8  # words


def words_of(text: Column) -> Column:
    """Words between ASCII white space; none for null and empty texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def joined(hashes: Column, distance: int) -> Column:
    """The hash of each element with the one ``distance`` further on, or with the end of the text."""
    return F.zip_with(hashes, F.slice(hashes, distance + 1, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def bucket_of(gram: Column) -> Column:
    return F.pmod(gram, F.lit(BUCKETS)).cast("int")


def fit_ratio(corpus: DataFrame, trusted: Column, text: str = "text", smoothing: float = 5.0) -> list[float]:
    """Log ratio of each bucket between the texts where ``trusted`` holds and all texts.

    Counts cover every n-gram of every text; only their sums, one row per bucket, reach the Spark
    driver. ``smoothing`` occurrences are added to each bucket, trusted in the same proportion as the
    whole corpus, so that rare words say little. Without any trusted text all ratios are 0, which keeps
    every document.
    """
    hashed = staged(corpus, F.coalesce(trusted, F.lit(False)).alias("trusted"), F.transform(words_of(F.col(text)), lambda w: F.xxhash64(w)).alias("hashes"))
    grams = hashed.select("trusted", F.explode(F.concat("hashes", joined(F.col("hashes"), 1))).alias("gram"))
    buckets = grams.select("trusted", bucket_of(F.col("gram")).alias("bucket"))
    sums = {r.bucket: r for r in buckets.groupBy("bucket").agg(F.count("*").alias("all"), F.count_if("trusted").alias("good")).collect()}
    total, good = (sum(r[k] for r in sums.values()) for k in ("all", "good"))
    if not good:
        return [0.0] * BUCKETS
    share = good / total
    counts = [(sums[b]["all"], sums[b]["good"]) if b in sums else (0, 0) for b in range(BUCKETS)]
    return [math.log((g + smoothing * share) / (a + smoothing) / share) for a, g in counts]


def staged(documents: DataFrame, *columns: Column) -> DataFrame:
    """Select columns that later expressions use many times: each is computed once per row."""
    return documents.select(F.inline(F.array(F.struct(*columns))))


def repeated_words(pairs: Column) -> Column:
    """Words inside windows that occur twice or more; ``pairs`` holds (hash, start) sorted."""
    same = lambda p, k: F.coalesce(F.get(pairs, k).h == p.h, F.lit(False))
    starts = F.filter(F.transform(pairs, lambda p, k: F.when(same(p, k - 1) | same(p, k + 1), p.i)), lambda i: i.isNotNull())
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = lambda a, i: F.struct((i + WINDOW).alias("end"), (a.n + i + WINDOW - F.greatest(i, a.end)).alias("n"))
    return F.when(F.size(pairs) > 0, F.aggregate(F.array_sort(starts), none, covered, lambda a: a.n)).otherwise(0)


def quality_rules(documents: DataFrame, ratios: list[float], key: str = "doc_id", text: str = "text", min_words: int = 20, max_repeated_percent: int = 30, threshold: float = -0.1) -> DataFrame:
    """Judge every document; one row for each, in which other columns of the input do not appear.

    Returns the key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ``base_failed``
    (too few words, or too many inside repeated windows of 8), ``likeness`` and ``kept``. Null and
    empty texts have no words and fail.
    """
    weights = F.split(F.lit(",".join(f"{r:.5g}" for r in ratios)), ",").cast("array<double>")
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    split = staged(documents, F.col(key).alias("key"), words_of(F.col(text)).alias("words"), lines.alias("lines"), F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SYMBOLS, "")).alias("n_symbols"))
    hashed = staged(split, "key", "n_symbols", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    plain = ["key", "n_symbols", "n_words", "word_chars", "n_dup_lines"]
    paired = staged(hashed, *plain, "hashes", joined(F.col("hashes"), 1).alias("pairs"))
    weight = lambda gram: F.get(weights, bucket_of(gram))
    total = F.aggregate(F.zip_with("hashes", "pairs", lambda word, pair: weight(word) + weight(pair)), F.lit(0.0), lambda a, b: a + b)
    # Windows of 8 words are pairs of pairs of pairs.
    eights = F.slice(joined(joined(F.col("pairs"), 2), 4), 1, F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0)))
    windows = staged(paired, *plain, F.coalesce(F.try_divide(total, 2 * F.col("n_words")), F.lit(0.0)).alias("likeness"), eights.alias("windows"))
    plain.append("likeness")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = staged(windows, *plain, F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).otherwise(F.array().cast("array<struct<h: bigint, i: int>>")).alias("pairs"))
    counted = pairs.select(*plain, repeated_words(F.col("pairs")).alias("n_repeat_words"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.select(F.col("key").alias(key), *[F.col(c).cast("long").alias(c) for c in numbers], failed.alias("base_failed"), "likeness", (~failed & (F.col("likeness") >= threshold)).alias("kept"))
