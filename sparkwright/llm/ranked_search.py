"""Ranked search for many queries over all documents at once.

Documents are indexed once: each task reads whole texts and stores, for every
document, its length and how often it has each term that any query asks for.
The index is dealt to tasks by documents, so no list of a term's documents is
ever whole in one place.

A task answers every query for its own documents, a term at a time and rarest
terms first. A document gets an accumulator when a term is found in it. Once
all terms that are left can't add as much as the k-th best document has
already, no new accumulator can reach the result and none is made; those that
exist are still summed up to the last term, so their scores are exact. The best
of all tasks are then ranked together.

Scores are integers, so ties are ties on every machine.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.blocks import text_blocks, text_windows
from sparkwright.session import fresh_location

#: Queries whose terms are known to every task at the same time.
QUERIES_AT_ONCE = 2_000
#: Postings that a task holds while it answers the queries.
BLOCK_POSTINGS = 1_000_000
#: A to Z become lower case; other ASCII than letters and digits parts terms.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_NO_ID = np.iinfo(np.int64).max


def term_counts(text: bytes) -> Counter[bytes]:
    """How often a text has each term."""
    counts: Counter[bytes] = Counter()
    for part in text_windows(text.translate(_FOLD)):
        counts.update(part.split())
    return counts


def index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, tf`` per document of ``doc_id, text``: its number of
    terms, repeats included, and the counts of those in ``vocabulary``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(iter(batches), "text", 4 << 20):
            n, terms, tf = [], [], []
            for text in block.column("text").cast(pa.binary()).to_pylist():
                counts = term_counts(text or b"")
                n.append(sum(counts.values()))
                known = [t for t in counts if t in vocabulary]
                terms.append([vocabulary[t] for t in known])
                tf.append([counts[t] for t in known])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").combine_chunks(), pa.array(n, pa.int64()),
                 pa.array(terms, pa.list_(pa.int32())), pa.array(tf, pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "tf"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, tf array<long>")


def weight(df: int, total: int) -> int:
    """A term's weight from the documents that hold it and all that have a term."""
    return math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))


class Postings:
    """The documents of one block by term, with what the term adds to each."""

    def __init__(self, block: pa.Table, weights: np.ndarray, documents: int, length: int):
        self.doc_ids = block.column("doc_id").fill_null(_NO_ID).to_numpy()
        n = block.column("n").to_numpy()
        m = 75 + (25 * n * documents) // max(length, 1)
        lists = block.column("terms").combine_chunks()
        terms, tf = lists.flatten().to_numpy(), block.column("tf").combine_chunks().flatten().to_numpy()
        held_by = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
        order = np.argsort(terms, kind="stable")
        terms, tf, self._rows = terms[order], tf[order], held_by[order]
        self._adds = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * m[self._rows]))
        self._starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        filled = np.flatnonzero(np.diff(self._starts))
        self.most = np.zeros(len(weights), np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self._adds, self._starts[filled])

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self._starts[term], self._starts[term + 1])
        return self._rows[own], self._adds[own]


def best(postings: Postings, terms: list[tuple[int, int]], k: int,
         floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rows and exact scores of the block's documents that can be among the
    best ``k``; ``terms`` are pairs of term and repeats, rarest first.

    ``floor`` is a score that ``k`` documents elsewhere are known to reach.
    """
    left = sum(times * int(postings.most[t]) for t, times in terms)
    sums = np.zeros(len(postings.doc_ids), np.int64)
    rows, growing = np.zeros(0, np.int64), True
    for term, times in terms:
        if growing:
            # Equal scores are ranked by id, so a bound that ties must go on.
            reached = floor if len(rows) < k else max(
                floor, int(np.partition(sums[rows], len(rows) - k)[len(rows) - k]))
            if left < reached:
                growing = False
                has_sum = sums > 0
        found, adds = postings.of(term)
        left -= times * int(postings.most[term])
        if growing:
            rows = np.concatenate([rows, found[(sums[found] == 0) & (adds > 0)]])
        else:
            alive = has_sum[found]
            found, adds = found[alive], adds[alive]
        sums[found] += times * adds
    rows = rows[sums[rows] > 0]
    scores = sums[rows]
    if len(rows) > k:
        top = scores >= np.partition(scores, len(rows) - k)[len(rows) - k]
        rows, scores = rows[top], scores[top]
    return rows, scores


def _answer(queries: list[tuple[int | None, list[tuple[int, int]]]], weights: np.ndarray,
            documents: int, length: int, k: int):
    """The task that returns the best ``k`` of its documents for each query."""
    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows + len(batch.column("terms").flatten())
            if size >= BLOCK_POSTINGS:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for block in blocks(batches):
            postings = Postings(block, weights, documents, length)
            for i, (_, terms) in enumerate(queries):
                ids, scores = kept[i]
                rows, new = best(postings, terms, k, int(scores[-1]) if len(scores) == k else 0)
                ids = np.concatenate([ids, postings.doc_ids[rows]])
                scores = np.concatenate([scores, new])
                order = np.lexsort((ids, -scores))[:k]
                kept[i] = ids[order], scores[order]
        for (name, _), (ids, scores) in zip(queries, kept):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(ids), pa.int64()), pa.array(ids, mask=ids == _NO_ID),
                 pa.array(scores)], names=["item_id", "doc_id", "score"])

    return run


def _search_some(items: list, docs: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    asked = [(item_id, term_counts((text or "").encode())) for item_id, text in items]
    words = sorted(set().union(*(terms for _, terms in asked)))
    vocabulary = {w: i for i, w in enumerate(words)}
    where = fresh_location(spark, "search-index")
    index(docs, vocabulary).write.parquet(where)
    stored = spark.read.parquet(where)
    documents, length = stored.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(words), np.int64)
    for term, n in stored.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        df[term] = n
    weights = np.array([weight(int(n), documents) for n in df], np.int64)
    queries = [(item_id, sorted(((vocabulary[t], n) for t, n in terms.items()),
                                key=lambda term: (df[term[0]], term[0])))
               for item_id, terms in asked]
    return stored.mapInArrow(_answer(queries, weights, documents, length, k),
                             "item_id long, doc_id long, score long")


def search(items: DataFrame, docs: DataFrame, k: int = 20, item_id: str = "item_id",
           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    Both tables have a ``text``; null is empty. Only scores above 0 count, and
    equal ones are ranked by id, a null id last. Repeated documents are ranked
    each. Repeated items share one ranking, so items need ids of their own.
    Items are taken in parts of about ``QUERIES_AT_ONCE``, and the documents
    are read once for each part.
    """
    items = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    parts = items.count() // QUERIES_AT_ONCE + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = None
    for i in range(parts):
        some = _search_some(items.where(part == i).distinct().collect(), docs, k)
        found = some if found is None else found.unionAll(some)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
