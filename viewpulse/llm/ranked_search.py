"""The best documents of a corpus for each of a set of queries, by their words.

The corpus is indexed in blocks, each with a posting list for every word of the queries: the documents
that hold the word, and its impact on their scores. Over each list a sparse table answers which posting
of a range has the greatest impact. A query is answered best first: the sum of the greatest impacts
bounds every score in an interval of documents. The intervals with the highest bounds are split at the
document with the greatest impact, which is scored, and an interval that cannot improve the best
documents found so far is left out. The result is exact.

A word's weight is floor(1000 ln((2N + 2) / (2 df + 1))). It is multiplied by a share that grows with the
word's count in a document and falls with the document's length. All of it is integer arithmetic, so equal
texts have equal scores on every machine.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.storage import stored
from viewpulse.llm.texts import text_slices

# Words are runs of ASCII letters, ASCII digits and all characters beyond ASCII. Each other byte becomes a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
BLOCK_POSTINGS = 1_500_000  # a block's tables take about 100 bytes of memory for each posting
QUERY_CHARACTERS = 20_000_000  # queries that one pass over the corpus answers; more take further passes
AT_ONCE = 64  # intervals split in one step
BLOCK = ("ids array<bigint>, lengths array<bigint>, terms array<int>, sizes array<int>, documents array<int>, counts array<int>, "
         "n_documents bigint, n_words bigint")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class BlockWriter:
    """Collects the documents of one block: their ids, lengths and counts of the queries' words."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.vocabulary = vocabulary
        self.ids: list[pa.Array] = []
        self.lengths: list[int] = []
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, ids: pa.Array, texts: list[str | None]) -> None:
        words = [words_of(t) for t in texts]
        lengths = list(map(len, words))
        terms = np.fromiter((self.vocabulary.get(w, -1) for ws in words for w in ws), "i8", sum(lengths))
        documents = np.repeat(np.arange(len(self.lengths), len(self.lengths) + len(texts)), lengths)
        pairs, counts = np.unique((documents << 32 | terms)[terms >= 0], return_counts=True)
        self.ids.append(ids)
        self.lengths += lengths
        self.parts.append((pairs, counts))
        self.size += len(pairs)

    def block(self) -> pa.RecordBatch:
        """Documents in ascending order of id, nulls last; postings by term, then document."""
        ids = pa.concat_arrays(self.ids)
        order = pa.compute.array_sort_indices(ids).to_numpy()
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        pairs, counts = (np.concatenate(p) for p in zip(*self.parts))
        documents, terms = place[pairs >> 32].astype("i8"), pairs & 0xFFFFFFFF
        by_term = np.lexsort((documents, terms))
        found, sizes = np.unique(terms, return_counts=True)
        lengths = np.array(self.lengths, "i8")[order]
        lists = [ids.take(pa.array(order)), *(pa.array(c) for c in (lengths, found.astype("i4"), sizes.astype("i4"), documents[by_term].astype("i4"), counts[by_term].astype("i4")))]
        columns = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in lists]
        totals = [pa.array([int(n)], pa.int64()) for n in (np.count_nonzero(lengths), lengths.sum())]
        return pa.RecordBatch.from_arrays(columns + totals, ["ids", "lengths", "terms", "sizes", "documents", "counts", "n_documents", "n_words"])


def index_blocks(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Index (key, text) rows, in blocks of neighbouring rows."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BlockWriter(vocabulary)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                writer.add(batch.column(0).slice(at, len(texts)), texts)
                at += len(texts)
                if writer.size > BLOCK_POSTINGS:
                    yield writer.block()
                    writer = BlockWriter(vocabulary)
        if writer.lengths:
            yield writer.block()

    return documents.mapInArrow(index, BLOCK)


class Block:
    """Posting lists with impacts, and sparse tables over them.

    ``tables[k][i]`` is the posting with the greatest impact, the first of equals, among the 2**k postings
    from i on. All lists lie one behind the other, and no range that is asked for leaves its list."""

    def __init__(self, row: dict[str, np.ndarray], weights: np.ndarray, n_documents: int, n_words: int):
        self.ids, terms, sizes, self.documents = (row[c] for c in ("ids", "terms", "sizes", "documents"))
        self.n = len(row["lengths"])
        ends = np.cumsum(sizes, dtype="i8")
        self.lists = dict(zip(terms.tolist(), zip((ends - sizes).tolist(), ends.tolist())))
        length = 25 + 75 * row["lengths"] * n_documents // max(n_words, 1)
        counts = row["counts"].astype("i8")
        self.impact = np.repeat(weights[terms], sizes) * (1_000_000_000 * counts // (1000 * counts + 8 * length[self.documents]))
        # Postings in order: the list's number, then the document's.
        self.order = np.repeat(np.arange(len(sizes)) * self.n, sizes) + self.documents
        self.list_start = dict(zip(terms.tolist(), (np.arange(len(sizes)) * self.n).tolist()))
        self.tables = [np.arange(len(counts), dtype="i4")]
        while 2 ** len(self.tables) <= max(sizes, default=0):
            last, half = self.tables[-1], 2 ** (len(self.tables) - 1)
            left, right = last[:-half], last[half:]
            self.tables.append(np.where(self.impact[left] >= self.impact[right], left, right))
        self.offsets = np.cumsum([0] + [len(t) for t in self.tables[:-1]])
        self.tables = np.concatenate(self.tables)

    def greatest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each range of postings, the one with the greatest impact; meaningless for empty ranges."""
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        base = self.offsets[level]
        last = np.maximum(end - (1 << level), 0)
        left, right = self.tables[base + np.minimum(start, len(self.impact) - 1)], self.tables[base + last]
        return np.where(self.impact[left] >= self.impact[right], left, right)

    def search(self, query: dict[int, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents with a score of at least ``least``, as (documents, scores), best first;
        of equal scores the first documents."""
        terms = [t for t in query if t in self.lists]
        times = np.array([query[t] for t in terms], "i8")
        row = np.array([self.list_start[t] for t in terms], "i8")
        best, scores = np.empty(0, "i8"), np.empty(0, "i8")

        def bounded(first, start, end):
            """Intervals with their bounds and the document to split them at. Only those that may hold a result."""
            top = self.greatest(start, end)
            impact = np.where(start < end, self.impact[top], 0) * times
            bound = impact.sum(1)
            split = self.documents[top[np.arange(len(top)), impact.argmax(1)]]
            return [x[bound >= least] for x in (bound, first, start, end, split)]

        if not terms:
            return best, scores
        start, end = (np.array([[self.lists[t][side] for t in terms]], "i8") for side in (0, 1))
        intervals = bounded(np.zeros(1, "i8"), start, end)
        while len(intervals[0]):
            bound = intervals[0]
            ahead = np.zeros(len(bound), bool)
            ahead[np.argpartition(-bound, AT_ONCE - 1)[:AT_ONCE] if len(bound) > AT_ONCE else slice(None)] = True
            _, first, start, end, split = (x[ahead] for x in intervals)
            wanted = row + split[:, None]
            at = np.searchsorted(self.order, wanted)
            hit = self.order[np.minimum(at, len(self.order) - 1)] == wanted
            score = (np.where(hit, self.impact[np.minimum(at, len(self.order) - 1)], 0) * times).sum(1)
            best, scores = np.concatenate([best, split]), np.concatenate([scores, score])
            kept = np.lexsort((best, -scores))[:k]
            best, scores = best[kept], scores[kept]
            if len(best) == k:
                least = max(least, int(scores[-1]))
            halves = bounded(np.concatenate([first, split + 1]), np.concatenate([start, at + hit]), np.concatenate([at, end]))
            intervals = [np.concatenate([x[~ahead], y]) for x, y in zip(intervals, halves)]
            # An interval that can only equal the last of k documents matters if it begins before it.
            matters = (intervals[0] > least) | (intervals[0] == least) & ((len(best) < k) | (intervals[1] < best[-1:].sum()))
            intervals = [x[matters] for x in intervals]
        good = scores >= least
        return best[good], scores[good]


def search_blocks(blocks: DataFrame, queries: list[dict[int, int]], weights: np.ndarray, totals: tuple[int, int], k: int) -> DataFrame:
    """The best documents of each task's blocks for every query: (query, doc_id, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The k best scores of each query so far: later blocks of the task need not look for less.
        seen = [np.ones(k, "i8") for _ in queries]
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].values for c in ("ids", "lengths", "terms", "sizes", "documents", "counts")}
                ids = row.pop("ids")
                block = Block({"ids": ids} | {c: v.to_numpy() for c, v in row.items()}, weights, *totals)
                results = []
                for number, query in enumerate(queries):
                    found, scores = block.search(query, k, int(seen[number][0]))
                    seen[number] = np.sort(np.concatenate([seen[number], scores]))[-k:]
                    results.append((np.full(len(found), number), found, scores))
                number, found, scores = (np.concatenate(c) for c in zip(*results))
                yield pa.RecordBatch.from_arrays([pa.array(number.astype("i4")), ids.take(pa.array(found)), pa.array(scores)], ["query", "doc_id", "score"])

    return blocks.select("ids", "lengths", "terms", "sizes", "documents", "counts").mapInArrow(search, "query int, doc_id bigint, score bigint")


def best_documents(documents: DataFrame, queries: list[tuple], item_type: str, k: int) -> DataFrame:
    """Results for one group of (item, text) queries."""
    spark = documents.sparkSession
    counted = [Counter(words_of(text)) for _, text in queries]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*counted)))}
    blocks = stored(index_blocks(documents, vocabulary), "search-index")
    totals = blocks.agg(F.coalesce(F.sum("n_documents"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), "i8")
    lists = blocks.select(F.explode(F.arrays_zip("terms", "sizes")).alias("l")).groupBy("l.terms").agg(F.sum("l.sizes").alias("n"))
    for term, n in lists.collect():  # at most one row for each word of the queries
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * n + 1))) for n in holders.tolist()], "i8")
    found = search_blocks(blocks, [{vocabulary[w]: n for w, n in c.items()} for c in counted], weights, tuple(totals), k)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], f"query int, item_id {item_type}")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", query: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: item_id, rank (from 1), doc_id and score.

    Only scores above 0 count, so a query may have fewer results or none. Equal scores are ordered by
    ascending ``doc_id``, nulls last. Repeated rows, of documents as of queries, count as often as they
    occur. Null and empty texts hold no words. Queries are read in groups of bounded size; each group
    takes one pass over all documents.
    """
    rows = documents.select(F.col(key).cast("bigint"), F.col(text))
    item_type = queries.schema[item].dataType.simpleString()
    groups, size = [], 0
    results = []
    for row in queries.select(item, query).toLocalIterator():
        groups.append(tuple(row))
        size += len(row[1] or "")
        if size > QUERY_CHARACTERS:
            results.append(stored(best_documents(rows, groups, item_type, k), "search-results"))
            groups, size = [], 0
    if groups or not results:
        results.append(best_documents(rows, groups, item_type, k))
    return reduce(DataFrame.union, results)
