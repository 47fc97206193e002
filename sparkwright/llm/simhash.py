"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits. Two that differ in at most ``distance`` bits are
linked. Comparing all pairs isn't possible, so fingerprints are embedded:

1. each half of a fingerprint is cut into segments, and a segment is replaced
   by the number of its set bits. The Manhattan distance of two such vectors
   is never more than the number of differing bits;
2. of two linked fingerprints, one half at least differs in ``distance / 2``
   bits or fewer. The vectors of that half then have a grid point between them
   that is within ``distance / 4`` steps of both, so a fingerprint is sent
   to all grid points around its two vectors and linked ones meet;
3. what meets at a grid point is compared exactly.

Up to ``CROWD`` fingerprints at a grid point are compared, each until it is
reached, so a group of near copies gives a link for each and not one for each
pair. The members of a larger crowd are sent to all 64-bit values within
``distance / 2`` bits instead. Two fingerprints share such a value if, and only
if, they are linked, so nothing is left to compare and the cost of each doesn't
grow with the crowd.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.blocks import text_blocks, text_windows
from sparkwright.llm.components import components
from sparkwright.session import fresh_location

SHINGLE_WORDS = 4
HASH_SEED = 42
DISTANCE = 4
#: Bits whose set ones are counted together.
SEGMENT_BITS = 2
#: Up to so many fingerprints at a grid point are all compared at once.
FEW = 32
#: Up to so many are compared until each is reached from another.
CROWD = 4096
_HALF, _SEGMENTS = 32, 32 // SEGMENT_BITS
_BITS = np.array([[v >> b & 1 for b in range(8)] for v in range(256)])


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of all runs of four words, repeats included, a stretch at a time.
    A shorter text is one run, a text without words none."""
    before: list[bytes] = []
    several = False
    for part in text_windows(text.lower()):
        words = before + part.split()
        if len(words) >= SHINGLE_WORDS:
            joined, several = b" ".join(words), True
            ends = list(accumulate(len(w) + 1 for w in words))
            starts = [0, *ends]
            yield np.array([xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED)
                            for a, b in zip(starts, ends[SHINGLE_WORDS - 1:])], np.uint64)
        before = words[-SHINGLE_WORDS + 1:]
    if before and not several:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(before), HASH_SEED)], np.uint64)


def fingerprint(text: bytes) -> int:
    """A bit is set if it is in over half of the text's shingle hashes."""
    total, ones = 0, np.zeros((8, 8), np.int64)
    for hashes in shingle_hashes(text):
        total += len(hashes)
        for i, column in enumerate(hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T):
            ones[i] += np.bincount(column, minlength=256) @ _BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > total, bitorder="little").tobytes(),
                          "little")


def add_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, print`` for every row; ``print`` is the fingerprint as a long."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(iter(batches), "text", 4 << 20):
            prints = [fingerprint(t or b"")
                      for t in block.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").combine_chunks(),
                 pa.array(np.array(prints, np.uint64).view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(text).alias("text")).mapInArrow(run, "doc_id long, print long")


def grid_points(prints: np.ndarray) -> np.ndarray:
    """The grid points around both half vectors of each fingerprint: a row each.

    A point is written as its coordinates, three bits each, shifted by one so
    that steps below 0 have a place, and the half that it belongs to.
    """
    rows = []
    steps = np.uint64(1) << (np.arange(_SEGMENTS, dtype=np.uint64) * np.uint64(3))
    for half in (0, 1):
        bits = (prints >> np.uint64(half * _HALF))[:, None] >> np.arange(
            0, _HALF, SEGMENT_BITS, dtype=np.uint64)
        counts = np.bitwise_count(bits & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.uint64)
        own = ((counts + np.uint64(1)) * steps).sum(1, dtype=np.uint64)[:, None]
        around = np.concatenate([own, own + steps, own - steps], 1)
        rows.append(around | np.uint64(half << 63))
    return np.concatenate(rows, 1)


def _place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy().view(np.uint64)
        for start in range(0, len(prints), 4000):
            some = prints[start:start + 4000]
            points = grid_points(some)
            yield pa.RecordBatch.from_arrays(
                [pa.array(points.ravel().view(np.int64)),
                 pa.array(np.repeat(some, points.shape[1]).view(np.int64))],
                names=["point", "print"])


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare what lies at the same point. Rows come sorted by point; those of
    the last one wait for the next batch, but never many more than ``CROWD``.

    Linked fingerprints are returned as ``a, b``, those of a crowd without b.
    """
    held_points, held_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        points = np.concatenate([held_points, batch.column("point").to_numpy()])
        prints = np.concatenate([held_prints, batch.column("print").to_numpy().view(np.uint64)])
        last = points == points[-1]
        done = ~last | (np.count_nonzero(last) > CROWD)
        yield _links(points[done], prints[done])
        held_points, held_prints = points[last][-CROWD - 1:], prints[last][-CROWD - 1:]
    yield _links(held_points, held_prints)


def _links(points: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """Enough links to connect each point's fingerprints as all links would."""
    first = np.flatnonzero(np.diff(points, prepend=points[:1] - 1))
    size = np.diff(np.append(first, len(points)))
    each = np.repeat(size, size)
    crowd = prints[each > CROWD]
    found = [(crowd, crowd)]
    for start, n in zip(first, size):
        if FEW < n <= CROWD:
            found += _spanning(prints[start:start + n])
    few = each <= min(FEW, CROWD)
    points, prints = points[few], prints[few]
    for apart in range(1, FEW):
        same = np.flatnonzero(points[apart:] == points[:-apart])
        if not len(same):
            break
        a, b = prints[same], prints[same + apart]
        near = np.bitwise_count(a ^ b) <= DISTANCE
        found.append((a[near], b[near]))
    a, b = (np.concatenate(x) for x in zip(*found))
    low, high = np.minimum(a, b).view(np.int64), np.maximum(a, b).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(low), pa.array(high, mask=low == high)],
                                      names=["a", "b"])


def _spanning(left: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Fewer links than fingerprints: each is reached once, from one before it."""
    found, reached = [], []
    while len(left):
        if reached:
            own = reached.pop()
        else:
            own, left = left[0], left[1:]
        near = np.bitwise_count(left ^ own) <= DISTANCE
        if near.any():
            new, left = left[near], left[~near]
            found.append((np.full(len(new), own), new))
            reached += list(new)
    return found


def _masks() -> list[int]:
    """All 64-bit values with at most half of ``DISTANCE`` bits set, as longs."""
    sets = [c for n in range(DISTANCE // 2 + 1) for c in combinations(range(64), n)]
    return np.array([sum(1 << b for b in c) for c in sets], np.uint64).view(np.int64).tolist()


def crowd_links(crowd: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the fingerprints in column ``a`` as all of
    their links would. At most 2081 of them can share a value."""
    masks = F.array(*[F.lit(m) for m in _masks()])
    near = crowd.select("a", F.explode(masks).alias("mask")).select(
        "a", F.col("a").bitwiseXOR(F.col("mask")).alias("value"))
    before = F.lag("a").over(Window.partitionBy("value").orderBy("a"))
    return near.select("a", before.alias("b")).where("b is not null").distinct()


def print_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``print``) whose
    connected components are those of all pairs within ``DISTANCE`` bits."""
    spark, where = prints.sparkSession, fresh_location(prints.sparkSession, "met-prints")
    (prints.mapInArrow(_place, "point long, print long").repartition("point")
     .sortWithinPartitions("point").mapInArrow(_meet, "a long, b long").distinct()
     .write.parquet(where))
    met = spark.read.parquet(where)
    return met.where("b is not null").unionByName(
        crowd_links(met.where("b is null").select("a")))


def linked_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    id that can be reached over links, the row's own included. Texts without
    words, null ones too, have fingerprint zero and are linked like others.
    Null ids never name a component that has another id. Other columns of
    ``docs`` are left out.
    """
    spark, where = docs.sparkSession, fresh_location(docs.sparkSession, "fingerprints")
    add_fingerprints(docs, doc_id, text).write.parquet(where)
    signed = spark.read.parquet(where)
    prints = signed.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(print_links(prints.select("print")))
    members = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(least, "root").select("print", "component_id")
    return signed.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
