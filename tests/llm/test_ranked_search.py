"""Ranked search against a version that scores every document."""

import math
import random
import re
from collections import Counter

import pytest

from viewpulse.llm import ranked_search as module
from viewpulse.llm.ranked_search import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(documents, items, k):
    """(item, rank, doc_id, score) of the k best documents for each item, in one loop."""
    counts = [(key, Counter(words(text))) for key, text in documents]
    n_documents = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    result = []
    for item, text in items:
        found = []
        for key, c in counts:
            m = 25 + 75 * c.total() * n_documents // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[w] + 1))) * (1000000000 * c[w] // (1000 * c[w] + 8 * m)) for w in words(text))
            if score > 0:
                found.append((-score, key is None, key or 0))
        result += [(item, rank, None if null else key, -score) for rank, (score, null, key) in enumerate(sorted(found)[:k], 1)]
    return sorted(result, key=str)


@pytest.mark.parametrize("block_postings", [50, 1_000_000])
def test_equals_scoring_every_document(spark, monkeypatch, block_postings):
    # Small blocks make tasks search several of them, each with the scores of those before.
    monkeypatch.setattr(module, "BLOCK_POSTINGS", block_postings)
    chance = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda: letters[min(int(chance.expovariate(0.15)), 25)] * chance.choice([1, 1, 2])
    documents = [(i, " ".join(word() for _ in range(chance.choice([0, 3, 30, 300])))) for i in range(900)]
    documents += [(1000 + i, "the same Copy of a text, zz") for i in range(300)]  # ties beyond k
    documents += [(None, "q q q"), (None, None), (2000, None), (2001, ""), (2002, "ÄÖ ÄÖ straße 12, 日本語"), (2003, "äö"), (5, "aa bb"), (5, "aa bb"), (2004, "z" * 50_000), (2005, "cc, " * 20_000)]
    chance.shuffle(documents)
    items = [(i, " ".join(word() for _ in range(20))) for i in range(20)] + [(50, "copy of ZZ text"), (51, "ÄÖ 12 日本語"), (52, None), (53, "nowhere"), (None, "q"), (54, "a a a b"), (54, "a a a b")]
    table = spark.createDataFrame([(k, t, "clash", 1) for k, t in documents], "doc_id long, text string, query string, score int").repartition(4)
    found = ranked_search(table, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == scored(documents, items, 10)


def test_many_queries_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(module, "QUERY_CHARACTERS", 10)
    documents = [(i, f"w{i} common") for i in range(20)]
    items = [(i, f"w{i} common") for i in range(7)]
    found = ranked_search(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert sorted(map(tuple, found.collect()), key=str) == scored(documents, items, 3)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(nothing, items).count() == 0
    assert ranked_search(nothing.union(items), items.limit(0)).count() == 0
