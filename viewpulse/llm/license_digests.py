"""Licence scans by canonical digests.

A licence is recognised as an entire text: its canonical form, in which case, punctuation, copyright
lines and spellings no longer matter, has the digest of a known licence. A document is looked up as
a whole, and so is each of its lines, which finds notices such as "Released under the MIT licence."
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.license_texts import FULL_TEXTS, NOTICE_NAMES, TEXT_DIGESTS

# Lines that name a year or a holder. Others may begin with the word as the text happens to be wrapped.
COPYRIGHT_LINES = r"(?m)^[^\p{L}\n]*(?:copyright(?=.*\d{4}|\s*(?:\(c\)|©|\[|<|by\b|the regents))|\(c\)|©).*$"
# Patterns over lower-case words, and the one spelling that stands for all of them.
SPELLINGS = [
    (r"\blicen[cs]e([sd]?)\b", "license$1"), (r"\backnowledgement\b", "acknowledgment"), (r"\bnon infringement\b", "noninfringement"),
    (r"\bcreative commons\b", "cc"), (r"\battribution\b", "by"), (r"\bnon ?commercial\b", "nc"), (r"\bshare ?alike\b", "sa"), (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r"\bgnu (lesser |affero )?(?:general public license|gpl)\b", "$1gpl"), (r"\blesser gpl\b", "lgpl"), (r"\baffero gpl\b", "agpl"), (r"\b(?:version |v)(\d)", "$1"), (r"\binternational\b", ""),
    (r"\ball rights reserved\b", ""), (r"\b(\d) 0\b", "$1"), (r"\bor (?:at your option )?(?:any )?later(?: version)?\b", "or later"), (r"(\d) the license$", "$1"),
]
# Every known licence and notice has one of these, so that other texts need no digest.
MARKERS = ("under", "permission", "redistribution", "license", "licence")
NOTICE = r"^(?:this \w+ is )?(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?(.*?)(?: license)?$"


def canonical(text: Column) -> Column:
    """Lower-case words in one spelling, without copyright lines; empty for null."""
    words = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINES, ""), r"[^\p{L}\p{N}]+", " ")
    return F.trim(words)


def spelled_alike(words: Column) -> Column:
    for pattern, spelling in SPELLINGS:
        words = F.regexp_replace(words, pattern, spelling)
    words = F.trim(F.regexp_replace(words, " +", " "))
    return F.regexp_replace(words, NOTICE, "notice $1")


def digest(text: Column) -> Column:
    return F.sha2(spelled_alike(canonical(text)), 256)


def known_licenses(documents: DataFrame) -> DataFrame:
    """Digests of the licences and notices that come with this package, as (license_id, digest).

    A licence is noted by its name, by a sentence that puts a work under it, or by its SPDX identifier;
    those of the GNU licences may add "or later"."""
    names = NOTICE_NAMES + [(f"{name}-or-later", f"{title} or later") for name, title in NOTICE_NAMES if "GNU" in title]
    notices = [(name, form) for name, title in names for form in (f"Licensed under the {title}", f"SPDX-License-Identifier: {name}", *([title] if "License" in title else []))]
    notices += [(name, f"SPDX-License-Identifier: {name}-only") for name, title in NOTICE_NAMES if "GNU" in title]
    spark = documents.sparkSession
    texts = spark.createDataFrame(FULL_TEXTS + notices, "license_id string, text string")
    return texts.select("license_id", digest(F.col("text")).alias("digest")).union(spark.createDataFrame(TEXT_DIGESTS, "license_id string, digest string")).distinct()


def find_licenses(documents: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text", markers: tuple[str, ...] = MARKERS) -> DataFrame:
    """Licences of each document: the key, ``license_id``, ``whole`` (the document is nothing but the
    licence) and ``n_lines`` that are notices of it. Documents without a licence, null and empty texts
    have no row; rows with the same key count as one document. ``known`` is (license_id, digest); each of its texts has one of the ``markers``."""
    lines = F.transform(F.split(F.col(text), "\n"), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("unit")))
    units = documents.select(F.col(key).alias("key"), F.inline(F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col(text).alias("unit"))), lines)))
    low = F.lower("unit")
    units = units.where(reduce(Column.__or__, [F.contains(low, F.lit(m)) for m in markers]))
    found = units.select("key", "whole", digest(F.col("unit")).alias("digest")).join(known, "digest")
    return found.groupBy("key", "license_id").agg(F.bool_or("whole").alias("whole"), F.count_if(~F.col("whole")).alias("n_lines")).withColumnRenamed("key", key)
