"""SimHash near-duplicate groups through a Gray-ordered hierarchical index.

Texts whose fingerprints differ in few bits are linked, and linked texts form groups. Two
fingerprints within ``distance`` bits agree on one of ``distance + 1`` blocks of bits, so each
fingerprint goes to one bucket per block and pairs are looked for inside buckets only. There they
are sorted by Gray rank, which puts similar bit patterns side by side, under a tree whose nodes hold
the bits that all fingerprints below them share. A search adds up differences on the way down and
leaves a whole branch as soon as they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.components import connected_components
from viewpulse.llm.texts import text_slices
from viewpulse.session import shared_dir

FANOUT = 16  # children of a tree node
SEARCHED_AT_ONCE = 500_000  # pairs of fingerprint and node held in memory
SLAB = 200_000  # fingerprints of whole buckets handled together
CROWDED = 100_000  # a bucket with more is divided again by its remaining bits


def fingerprint(text: str | None, words: int) -> int:
    """Majority of each bit over the XXH64 hashes (seed 42) of all shingles of ``words`` words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.append(0, ends[:-1]).tolist()
    ends = (ends[min(words, len(found)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 100_000):
        ones += np.unpackbits(hashes[start : start + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def simhash(text: Column, words: int = 4) -> Column:
    """The 64-bit fingerprint of a text as a signed long. Words are lower-cased (A-Z) and split at
    ASCII white space; a text with fewer words is one shingle, one without words has fingerprint 0."""

    @F.arrow_udf("long")
    def fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for texts in text_slices(column):
                yield pa.array(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each pattern in the reflected Gray code, where neighbours differ in one bit."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def links(bucket: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints of the same bucket that connect all those within ``distance`` bits.

    A tree node whose fingerprints differ in ``distance`` bits at most is a group by itself: its
    members are linked in a chain, and a search that fits the whole node takes one link and stops.
    """
    order = np.lexsort((gray_rank(bits), bucket))
    bucket, bits = bucket[order], bits[order]
    # Levels of the tree from the leaves up: first member, shared bits and their pattern. Every node
    # lies within one bucket, and each bucket has one root.
    levels = [(np.arange(len(bits)), np.full(len(bits), ~np.uint64(0)), bits)]
    while True:
        first, shared, pattern = levels[-1]
        new = np.append(True, bucket[first][1:] != bucket[first][:-1])
        if new.all():
            break
        place = np.arange(len(first)) - np.maximum.accumulate(np.where(new, np.arange(len(first)), 0))
        heads = np.flatnonzero(place % FANOUT == 0)
        ones, zeros = np.bitwise_and.reduceat(pattern & shared, heads), np.bitwise_and.reduceat(~pattern & shared, heads)
        levels.append((first[heads], ones | zeros, ones))
    found_a, found_b = [], []
    tight = [64 - np.bitwise_count(shared) <= distance for _, shared, _ in levels]
    for level in range(1, len(levels)):  # chains inside tight nodes
        member = np.repeat(np.arange(len(levels[level][0])), np.diff(np.append(levels[level][0], len(bits))))
        near = np.flatnonzero((member[1:] == member[:-1]) & tight[level][member[1:]])
        found_a.append(near)
        found_b.append(near + 1)
    top = len(levels) - 1
    root = np.searchsorted(levels[top][0], np.arange(len(bits)), "right") - 1
    step = SEARCHED_AT_ONCE // FANOUT
    work = [(top, np.arange(s, min(s + step, len(bits))), root[s : s + step], np.zeros(len(bits[s : s + step]), np.int64)) for s in range(0, len(bits), step)]
    while work:
        level, query, node, differ = work.pop()
        first, shared, pattern = levels[level]
        if level == top:
            differ = np.bitwise_count((bits[query] ^ pattern[node]) & shared[node]).astype(np.int64)
        fits = differ + 64 - np.bitwise_count(shared[node]) <= distance
        found_a.append(query[fits])
        found_b.append(first[node[fits]])
        if level == 0:
            continue
        query, node, differ = query[~fits], node[~fits], differ[~fits]
        # Children of a node: those from its first member up to the next node's.
        below, below_shared, below_pattern = levels[level - 1]
        start = np.searchsorted(below, first[node])
        count = np.searchsorted(below, np.append(first, len(bits))[node + 1]) - start
        parent = np.repeat(np.arange(len(node)), count)
        child = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + start[parent]
        query, extra = query[parent], below_shared[child] & ~shared[node[parent]]
        differ = differ[parent] + np.bitwise_count((bits[query] ^ below_pattern[child]) & extra)
        # The later of two fingerprints finds the earlier one.
        left = (differ <= distance) & (below[child] < query)
        query, child, differ = query[left], child[left], differ[left]
        work += [(level - 1, query[s : s + step], child[s : s + step], differ[s : s + step]) for s in range(0, len(query), step)]
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    return spanning(order[a], order[b], len(bits))


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """One link from each node to the smallest one connected with it, for the links a-b of n nodes."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            linked = np.flatnonzero(label != np.arange(n))
            return linked, label[linked]
        label = new


def blocks(bits: int, parts: int) -> list[tuple[int, int]]:
    """Shift and width of ``parts`` blocks that share out the lowest ``bits`` bits."""
    edges = [bits * k // parts for k in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def cut(value: Column, shift: int, width: int) -> Column:
    return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1))


def without(value: Column, shift: int, width: int) -> Column:
    """The value with a block taken out and the bits above it moved down."""
    low = value.bitwiseAND(F.lit((1 << shift) - 1))
    return low if shift + width == 64 else F.shiftleft(F.shiftrightunsigned(value, shift + width), shift).bitwiseOR(low)


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``distance`` bits."""
    value, parts = F.col("fingerprint"), distance + 1
    keys = [F.struct(F.lit(k).alias("block"), cut(value, *block).alias("bits")) for k, block in enumerate(blocks(64, parts))]
    keyed = fingerprints.select("fingerprint", F.inline(F.array(*keys)))
    # Very many fingerprints may agree on one block. Their other bits differ in ``distance`` places at
    # most as well, so these also agree on one block of what is left, which divides them again.
    crowded = keyed.groupBy("block", "bits").count().where(F.col("count") > CROWDED).select("block", "bits", F.lit(True).alias("crowded"))
    one = F.array(F.struct(F.lit(-1).alias("second"), F.lit(0).cast("long").alias("more")))
    again = F.lit(None)
    for k, block in enumerate(blocks(64, parts)):
        rest = without(value, *block)
        divided = F.array(*[F.struct(F.lit(j).alias("second"), cut(rest, *b).alias("more")) for j, b in enumerate(blocks(64 - block[1], parts))])
        again = F.when(F.col("block") == k, divided).otherwise(again)
    buckets = (keyed.join(crowded, ["block", "bits"], "left")
               .select("fingerprint", "block", "bits", F.inline(F.when(F.col("crowded"), again).otherwise(one)))
               .select(F.xxhash64("block", "bits", "second", "more").alias("bucket"), "fingerprint"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, bits in whole_buckets(batches):
            a, b = links(bucket, bits.view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(bits[a]), pa.array(bits[b])], names=["a", "b"])

    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(search, "a long, b long")


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and fingerprints, sorted by bucket, in slabs that never divide a bucket."""
    held = np.empty((2, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]], 1)
        if held.shape[1] >= SLAB and held[0, 0] != held[0, -1]:
            end = np.searchsorted(held[0], held[0, -1])
            yield held[0, :end], held[1, :end].copy()
            held = held[:, end:]
    if held.shape[1]:
        yield held[0], held[1].copy()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``distance`` bits.

    Returns the key, ``fingerprint`` (signed long) and ``component_id``, the smallest key of the
    group, for every row, repeated ones included. Null and empty texts share fingerprint 0. Rows with
    a null key are grouped too, but never name a group. Equal fingerprints count once in the search.
    """
    shared_dir(documents.sparkSession)
    prints = documents.select(F.col(key), simhash(F.col(text), words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    groups = connected_components(near_links(distinct.select("fingerprint"), distance))
    member = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    name = member.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(member.join(name, "component").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")
