"""Removal of long byte strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes is filed under its anchor, the least hash among its ``GRAM``-byte parts,
so equal strings meet wherever they stand. Neighbouring strings share their anchor and travel as one
segment. A segment that occurs again as a whole is a repeat; where different segments share an
anchor, their suffixes are sorted and neighbours with a common prefix of ``LENGTH`` are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.storage import stored
from viewpulse.llm.suffix_array import repeated_windows

LENGTH = 200
GRAM = 64
GRAMS = LENGTH - GRAM + 1  # in a string
SLAB = 4_000_000  # bytes whose suffixes are sorted together
CROWDED = 20_000  # segments of an anchor; those of one with more are compared by their strings' hashes
ODD, ODD_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


@lru_cache(maxsize=8)
def power_table(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(size, base, np.uint64)))


def powers(base: int, n: int) -> np.ndarray:
    return power_table(base, 1 << n.bit_length())[: n + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def sliding(least: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least (or greatest) of every ``width`` neighbouring values, from runs before and after cuts."""
    rows = np.pad(values, (0, -len(values) % width), mode="edge").reshape(-1, width)
    before, after = least.accumulate(rows, 1).ravel(), least.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return least(after[: len(values) - width + 1], before[width - 1 : len(values)])


class Prefixes:
    """Hashes of any part of a text from one pass over it."""

    def __init__(self, text: np.ndarray):
        self.sums = np.append(np.uint64(0), np.add.accumulate((text.astype(np.uint64) + np.uint64(1)) * powers(ODD, len(text))[:-1]))
        self.back = powers(ODD_INVERSE, len(text))

    def hash(self, start: np.ndarray | slice, end: np.ndarray | slice, at: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[at])


def segments(text: bytes) -> tuple[np.ndarray, ...]:
    """Anchor, start, number of strings, content hash, and whether strings inside may be equal."""
    data = np.frombuffer(text, np.uint8)
    prefixes, n = Prefixes(data), len(data)
    grams = prefixes.hash(slice(0, n - GRAM + 1), slice(GRAM, n + 1), slice(0, n - GRAM + 1))
    anchor = sliding(np.minimum, grams, GRAMS)
    start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    count = np.diff(np.append(start, len(anchor)))
    content = prefixes.hash(start, start + count + LENGTH - 1, start)
    # Two equal strings under one anchor need the anchor's part twice.
    greatest = sliding(np.maximum, np.concatenate([np.zeros(GRAMS - 1, np.uint64), anchor, np.zeros(GRAMS - 1, np.uint64)]), GRAMS)
    seen, times = np.unique(grams[greatest == grams], return_counts=True)
    return anchor[start], start, count, content, np.isin(anchor[start], seen[times > 1])


def corpus_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of texts of ``LENGTH`` bytes or more; copies within a batch are sent once."""
    for batch in batches:
        copies: dict[bytes, int] = {}
        texts = {}
        for i in range(batch.num_rows):
            text = batch.column(0)[i].as_buffer()
            if text is not None and text.size >= LENGTH:
                digest = md5(text).digest()
                copies[digest] = copies.get(digest, 0) + 1
                texts.setdefault(digest, i)
        for digest, i in texts.items():
            anchor, start, count, content, inner = segments(batch.column(0)[i].as_buffer())
            constant = [pa.repeat(pa.scalar(digest), len(start)), pa.repeat(pa.scalar(copies[digest]), len(start))]
            yield pa.RecordBatch.from_arrays([constant[0], pa.array(anchor.view(np.int64)), pa.array(start), pa.array(count), pa.array(content.view(np.int64)), pa.array(inner), constant[1]], names=SEGMENT)


SEGMENT = ["key", "anchor", "start", "strings", "content", "inner", "copies"]
SEGMENT_TYPES = "key binary, anchor long, start long, strings long, content long, inner boolean, copies long"


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the segments listed for each text. Segments of crowded anchors are cut into their
    single strings, each an anchor of its own by its hash."""
    for batch in batches:
        place = {key: i for i, key in enumerate(batch.column(0).to_pylist())}  # copies once
        for i in place.values():
            key, text, listed = (batch.column(k)[i] for k in range(3))
            text = text.as_buffer()
            rows = []
            for s in listed.as_py():
                whole = text[s["start"] : s["start"] + s["strings"] + LENGTH - 1].to_pybytes()
                if s["crowded"]:
                    rows += [(int.from_bytes(md5(whole[k : k + LENGTH]).digest()[:8], "little", signed=True), s["start"] + k, whole[k : k + LENGTH]) for k in range(s["strings"])]
                else:
                    rows.append((s["anchor"], s["start"], whole))
            anchors, starts, parts = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.repeat(key, len(rows)), pa.array(anchors, pa.int64()), pa.array(starts, pa.int64()), pa.array(parts, pa.binary())], names=["key", "anchor", "start", "bytes"])


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of segments by suffix arrays over whole anchors. Segments come sorted, with
    copies of a text's segment side by side."""
    rows: list[tuple[bytes, int, int, bytes]] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and row[:3] == rows[-1][:3]:
                continue
            if size >= SLAB and row[1] != rows[-1][1]:
                yield repeats_of(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
    if rows:
        yield repeats_of(rows)


def repeats_of(rows: list[tuple[bytes, int, int, bytes]]) -> pa.RecordBatch:
    text = np.frombuffer(b"".join([r[3] for r in rows]), np.uint8)
    sizes = np.array([len(r[3]) for r in rows])
    ends = np.cumsum(sizes)
    window = np.repeat(ends, sizes) - np.arange(len(text)) >= LENGTH
    found = np.append(False, np.append(repeated_windows(text, window, LENGTH), False)).astype(np.int8)
    first, last = np.flatnonzero(np.diff(found) == 1), np.flatnonzero(np.diff(found) == -1)
    row = np.searchsorted(ends, first, "right")
    shift = np.array([r[2] for r in rows])[row] - (ends - sizes)[row]
    return pa.RecordBatch.from_arrays([pa.array([rows[i][0] for i in row], pa.binary()), pa.array(first + shift), pa.array(last + shift + LENGTH - 1)], names=["key", "start", "end"])


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Byte ranges (key, start, end) covered by strings that start elsewhere too; ``texts`` is
    (key, text), where the key is the MD5 of the text. Ranges may overlap or repeat."""
    found = texts.select("text").mapInArrow(corpus_segments, SEGMENT_TYPES).repartition("anchor")
    same, anchor = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    found = (found.withColumn("times", F.sum("copies").over(same)).withColumn("one", F.min(F.struct("key", "start")).over(same))
             .withColumn("differ", F.min("content").over(anchor) != F.max("content").over(anchor)).withColumn("crowded", F.count("*").over(anchor) > CROWDED)
             .where("times > 1 or differ or inner").select(*SEGMENT, "times", "differ", "crowded", (F.col("one") == F.struct("key", "start")).alias("first")))
    found = stored(found, "segments")
    whole = found.where("times > 1").select("key", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))
    # One of each kind of segment is compared with the others of its anchor.
    listed = (found.where("first and (differ or inner and times = 1)").dropDuplicates(["anchor", "content"])
              .groupBy("key").agg(F.collect_list(F.struct("start", "strings", "anchor", "crowded")).alias("listed")))
    one_text = texts.join(listed, "key").select("key", "text", "listed")
    parts = one_text.mapInArrow(cut_out, "key binary, anchor long, start long, bytes binary")
    partial = parts.repartition("anchor").sortWithinPartitions("anchor", "key", "start").mapInArrow(compared, "key binary, start long, end long")
    return whole.unionByName(partial)


def merged(ranges: list[dict[str, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that a string of 200 bytes covers which starts anywhere else too.

    Texts are bytes in UTF-8, strings never cross documents, and all are judged on the input, so that
    no copy is left. Returns one row for each input row: the key, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept``, the bytes that remain, binary because a cut may
    divide a character. Null texts count as empty; repeated rows are copies, whatever their keys.
    """
    rows = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("key"))
    ranges = repeated_ranges(rows.select("key", "text")).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))

    @F.arrow_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        removed, spans, kept = [], [], []
        for text, ranges in zip(texts, found, strict=True):
            text, at, parts = text.as_buffer().to_pybytes(), 0, []
            own = merged(ranges.as_py() or [])
            for start, end in own:
                parts.append(text[at:start])
                at = end
            removed.append(sum(end - start for start, end in own))
            spans.append(len(own))
            kept.append(b"".join([*parts, text[at:]]))
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names=["n_removed", "n_spans", "kept"])

    joined = rows.join(ranges, "key", "left")
    return joined.select(F.col("id").alias(key), F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "ranges").alias("cut")).select(key, "n_bytes", "cut.*")
