"""Operators that compare texts with each other, against brute force on small made-up rows."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from viewpulse.llm import repeated_spans, simhash
from viewpulse.llm.components import connected_components
from viewpulse.llm.decontamination import NAME, NUMBER, benchmark_leaks, template_windows
from viewpulse.llm.suffix_array import suffix_array


def test_suffix_array_equals_sorting():
    draw = np.random.default_rng(0)
    for _ in range(100):
        text = draw.integers(1, draw.integers(2, 6), draw.integers(1, 120)).astype(np.uint8)
        data = text.tobytes()
        assert suffix_array(text, 200).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def without_repeats(texts):
    times = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            gone[i : i + 200] |= times[t[i : i + 200]] > 1
        yield int(gone.sum()), int((np.diff(np.append(False, gone).astype(int)) == 1).sum()), bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])


def test_repeated_text_is_removed(spark, monkeypatch):
    random.seed(3)
    x = "".join(random.choice("abcdefgh é") for _ in range(900))
    texts = ["a" * 450, x[:400], "zz" + x[150:600], None, "", x[:150], x[300:520] * 2, "q" * 200, "q" * 199, x[:400], "abcdefg" * 70]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_spans int")
    expected = list(without_repeats([(t or "").encode() for t in texts]))
    for crowded in (repeated_spans.CROWDED, 1):  # the second compares strings of all anchors by hash first
        monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
        got = {r.doc_id or 0: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_spans.without_repeats(docs).collect()}
        assert [got[i] for i in range(len(texts))] == expected
    assert repeated_spans.without_repeats(docs.limit(0)).count() == 0


def groups(values, distance):
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= distance:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [root(i) for i in range(len(values))]


def test_links_of_fingerprints(spark, monkeypatch):
    random.seed(5)
    values = {0, 1, (1 << 64) - 1}
    for _ in range(12):  # clusters around a pattern, one of them dense
        centre = random.getrandbits(64)
        values |= {centre ^ sum({1 << random.randrange(64) for _ in range(random.randint(0, 5))}) for _ in range(25)}
    values = sorted(values)
    docs = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)], "doc_id long, fingerprint long")
    for crowded in (simhash.CROWDED, 3):  # the second divides nearly all buckets again
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        links = simhash.near_links(docs.select("fingerprint"), 4)
        place = {r.fingerprint: r.doc_id for r in docs.collect()}
        edges = spark.createDataFrame([(place[r.a], place[r.b]) for r in links.collect()], "a long, b long")
        component = {r.node: r.component for r in connected_components(edges).collect()}
        assert [component.get(i, i) for i in range(len(values))] == groups(values, 4)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(3, "A b c d e"), (2, "a B c d e"), (2, "a B c d e"), (9, None), (8, " \t"), (None, "a b c d e"), (7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    found = sorted(((r.doc_id or 0), r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 2), (2, 2), (2, 2), (3, 2), (7, 7), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_leaks_as_they_stand_and_asked_again(spark):
    item = "a farmer named Anna sells 12 apples for 3 euros each and then gives Anna 12 pears, so how many euros does the farmer have at the end of the day"
    again = item.replace("Anna", "Peter").replace("12", "40").replace("3", "8")
    mixed = item.replace("Anna", "Peter", 1).replace("12", "40", 1)  # the same name and number stand for two
    docs = spark.createDataFrame([(1, f"Intro text. {item.upper()}! More."), (2, f"before {again} after"), (3, f"before {mixed} after"), (4, "nothing of the kind is in here at all"), (5, None), (6, ""), (1, "x")], "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.slots_agree) for r in benchmark_leaks(docs, benchmark).collect()}
    assert {(d, i) for d, i, _ in found} == {(1, 10), (2, 10)}, found
    assert benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_template_windows(spark):
    texts = spark.createDataFrame([(1, "Today we gave Anna 12 pears"), (2, "two words"), (3, "..."), (4, None)], "id long, text string")
    windows = template_windows(texts, "id")
    read = sorted((r.id, r.n, r.at, r.reading, r.slots and " ".join(r.slots.template)) for r in windows.collect())
    inside = [f"today we gave {NAME} {NUMBER}", f"we gave {NAME} {NUMBER} pears"]
    assert read == [(1, 2, 0, 0, None), (1, 2, 0, 1, inside[0]), (1, 2, 0, 2, inside[0].replace("today", NAME)),
                    (1, 2, 1, 0, None), (1, 2, 1, 1, inside[1]), (2, 1, 0, 0, None)]
    same = texts.select(F.xxhash64(F.array(*map(F.lit, "we gave anna 12 pears".split()))).alias("window"))
    assert windows.where("at = 1 and reading = 0").join(same.distinct(), "window").count() == 1
    # Functions of array elements are interpreted for every window, which takes most of the time of a long text.
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan


def test_leaks_are_judged_place_by_place(spark):
    # Made-up worksheets that ask one question with several sets of values.
    item = "a farmer named Anna sells 12 apples for 3 euros each and then gives Anna 12 pears, so how many euros does the farmer have at the end of the day"
    asked = [item.replace("Anna", name).replace("12", str(n)).replace("3", str(n + 1)) for name, n in (("Peter", 40), ("Olga", 50))]
    mixed = item.replace("Anna", "Peter", 1).replace("12", "40", 1)
    longer = asked[1].replace("each and", "each day and")  # one more word moves all that follow
    rows = [(1, " ".join(asked)), (2, f"{asked[0]} and {longer}"), (3, f"{mixed} {mixed}"), (None, asked[0]), (None, asked[1]), (4, asked[0] + " a boy sells 7 apples for 9 euros each and then leaves")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = benchmark_leaks(docs, spark.createDataFrame([(10, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 1, 2, 4] and all(r.slots_agree for r in found)


def test_names_that_start_sentences_are_values(spark):
    item = "Anna has 12 apples in her basket. Anna gives 5 apples to a friend at school. Anna then buys 30 more apples. How many apples are there now?"
    again = item.replace("Anna", "Peter").replace("12", "40").replace("30", "70").replace("5", "9")
    docs = spark.createDataFrame([(1, f"Question: {again}"), (2, again.replace("Peter", "Olga", 1)), (3, item.lower())], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item)], "item_id long, text string")
    found = {r.doc_id: r.n_template for r in benchmark_leaks(docs, benchmark).collect()}
    assert 1 in found and 2 not in found and 3 in found, found
    assert found[1] == len(item.split()) - 4, found
