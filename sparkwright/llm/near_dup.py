"""Near-duplicate documents by probability-weighted minhashing.

Every distinct run of five words in a text is an element whose weight grows
with its repetitions. Each element sends arrivals of a Poisson process with
its weight as rate to random places of the signature; a place keeps the
element that arrives first. An element stops as soon as its next arrival is
later than the latest first arrival, so most elements send one or two. Two
signatures agree in a place with the texts' probability Jaccard similarity.

Steps:

1. equal texts are one node, known by a hash of the text;
2. signatures are cut into bands; nodes that share a band are candidates. In
   each such bucket every node is paired with one leader, another one in each
   band, so a bucket of n nodes gives n - 1 pairs and none has to fit a task;
3. each pair's Jaccard similarity is computed exactly from the texts;
4. where a bucket still holds several classes, its texts are joined by their
   rarest elements, which any two similar texts share. Texts that have only a
   template in common don't meet there, so a large group of them stays cheap;
5. classes are the connected components of the pairs that pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.blocks import text_blocks, texts_of
from sparkwright.llm.components import components
from sparkwright.session import fresh_location

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
#: Ids that may be broadcast, 8 bytes each; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Counters for how common elements are; elements that share one look commoner.
COUNTERS = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.array([pow(0x100000001B3, k, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> np.ndarray:
    """A hash for each run of five words, letter case aside. A shorter text is
    one run; a text without words has none."""
    words = text.lower().encode().split()
    codes = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    runs = max(len(codes) - SHINGLE_WORDS + 1, min(len(codes), 1))
    total = np.zeros(runs, np.uint64)
    for power, k in zip(_POWERS, range(min(SHINGLE_WORDS, len(codes)))):
        total += codes[k:k + runs] * power
    return _mixed(total)


def signature(elements: np.ndarray, weights: np.ndarray, places: int) -> np.ndarray:
    """The element that arrives first in each place; all zero without elements."""
    first, winner = np.full(places, np.inf), np.zeros(places, np.uint64)
    active, rate, clock = elements, weights.astype(float), np.zeros(len(elements))
    sent = 0
    while len(active):
        several = max(1, -(-2 * places // len(active)))
        turns = np.arange(sent + 1, sent + several + 1, dtype=np.uint64) * _STEP
        draws = _mixed(active[:, None] + turns)
        waits = -np.log(((draws >> np.uint64(32)).astype(float) + 0.5) / 2.0 ** 32)
        times = clock[:, None] + np.cumsum(waits / rate[:, None], axis=1)
        place = (((draws & np.uint64(0xFFFFFFFF)) * np.uint64(places)) >> np.uint64(32)).ravel()
        late_first = np.argsort(-times.ravel(), kind="stable")
        place = place[late_first].astype(np.int64)
        arrival, who = np.full(places, np.inf), np.zeros(places, np.uint64)
        arrival[place] = times.ravel()[late_first]  # the earliest is written last
        who[place] = np.repeat(active, several)[late_first]
        sooner = arrival < first
        first[sooner], winner[sooner] = arrival[sooner], who[sooner]
        going = times[:, -1] < first.max()
        active, rate, clock = active[going], rate[going], times[going, -1]
        sent += several
    return winner


def bands_of(text: str, bands: int = BANDS, rows: int = ROWS) -> np.ndarray | None:
    """A hash for each band of the text's signature; None without words."""
    elements, counts = np.unique(shingles(text), return_counts=True)
    if not len(elements):
        return None
    places = signature(elements, 1 + np.log(counts), bands * rows).reshape(bands, rows)
    mixed = np.zeros(bands, np.uint64)
    for k in range(rows):
        mixed = _mixed(mixed * _STEP + places[:, k])
    return _mixed(mixed + np.arange(bands, dtype=np.uint64)).view(np.int64)


def led_buckets(nodes: DataFrame) -> DataFrame:
    """``node, leader, bucket`` for each node of a band bucket but its leader.

    ``nodes`` has ``node`` and ``bands``. The leader is the bucket's smallest
    node by a hash that differs from band to band.
    """
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    turn = F.struct(F.xxhash64("node", "bucket").alias("h"), F.col("node").alias("leader"))
    leaders = (members.groupBy("bucket").agg(F.min(turn).alias("first"), F.count("*").alias("n"))
               .where("n > 1").select("bucket", "first.leader"))
    return members.join(leaders, "bucket").where("node <> leader").select("node", "leader", "bucket")


def _pairs(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _jaccard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(both / max(1, len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(found, pa.float64())],
            names=["a", "b", "similarity"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(iter(batches), "text"):
        sets = [np.unique(shingles(t)).tobytes() for t in texts_of(block, "text")]
        yield pa.RecordBatch.from_arrays(
            [block.column("node").combine_chunks(), pa.array(sets, pa.binary())],
            names=["node", "elements"])


def shingle_sets(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, elements`` of each node in ``pairs``; other texts aren't moved."""
    spark = pairs.sparkSession
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    if pairs.count() * 2 <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    where = fresh_location(spark, "shingle-sets")
    (texts.join(wanted, "node", "left_semi").mapInArrow(_sets, "node long, elements binary")
     .dropDuplicates(["node"]).write.parquet(where))
    return spark.read.parquet(where)


def similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The exact Jaccard similarity of each pair ``a, b`` of nodes in ``sets``."""
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("elements").alias("y")), "b")
            .select("a", "b", "x", "y")
            .mapInArrow(_jaccard, "a long, b long, similarity double"))


def _slots(elements: np.ndarray) -> np.ndarray:
    return (elements % np.uint64(COUNTERS)).astype(np.int64)


def _slot_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for elements in batch.column("elements").to_pylist():
            total += np.bincount(_slots(np.frombuffer(elements, np.uint64)), minlength=COUNTERS)
    slots = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])


def rare_element_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a < b`` of nodes with different ``root``, among them every one
    whose Jaccard similarity is at least ``similarity``.

    ``sets`` has ``node, root, elements``. All elements are put in one order,
    rare ones first. Two sets of m and n elements are similar if they share
    ``s / (1 + s) * (m + n)`` or more. None of these comes before the first that
    they share, so that many places must be left from there on in both sets.
    Texts with changes of their own in a common template rarely pass this.
    """
    counts = np.zeros(COUNTERS, np.int64)
    found = sets.select("elements").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot")
    found = found.agg(F.sum("n").alias("n")).toArrow()
    counts[found.column("slot").to_numpy()] = found.column("n").to_numpy()

    def early(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, root, held in zip(*(batch.column(c).to_pylist()
                                          for c in ("node", "root", "elements"))):
                elements = np.frombuffer(held, np.uint64)
                n, common = len(elements), counts[_slots(elements)]
                # The other set may be smaller, but not by more than the similarity allows.
                places = n - int(np.ceil(similarity * n - 1e-6)) + 1
                first = np.lexsort((elements, common))[:places]
                left = n - np.arange(len(first))
                shared = common[first] > 1
                first, left = first[shared], left[shared]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), node)), pa.array(np.full(len(first), root)),
                     pa.array(np.full(len(first), n)), pa.array(elements[first].view(np.int64)),
                     pa.array(left)], names=["node", "root", "n", "element", "left"])

    spark = sets.sparkSession
    where = fresh_location(spark, "rare-elements")
    (sets.mapInArrow(early, "node long, root long, n long, element long, left long")
     .write.parquet(where))
    entries = spark.read.parquet(where)
    # Of two nodes with different roots, one at least isn't in the element's largest class.
    largest = (entries.groupBy("element", "root").agg(F.count("*").alias("n")).groupBy("element")
               .agg(F.max(F.struct("n", "root")).alias("top"), F.count("*").alias("roots"))
               .where("roots > 1").select("element", F.col("top.root").alias("top")))
    x = entries.join(largest, "element").where("root <> top").alias("x")
    needed = f"{similarity / (1 + similarity)} * (x.n + y.n) - 1e-6"  # rounding must lose none
    return (x.join(entries.alias("y"), "element").where("x.root <> y.root")
            .where(f"least(x.left, y.left) >= {needed}")
            .select(*_pairs("x.node", "y.node")).distinct())


def text_node(text: str = "text"):
    """The node of a text: equal texts, and only they, share it."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, node, class_id, class_node``.

    ``class_id`` is the smallest id of the class and ``class_node`` the node of
    that document's text. Equal texts always share a class, null and empty texts
    too. A document like no other is a class by itself. Null ids stay null and
    never name a class that has another id.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                        text_node(text).alias("node"))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(iter(batches), "text"):
            signed = [bands_of(t) for t in texts_of(block, "text")]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").combine_chunks(), block.column("node").combine_chunks(),
                 pa.array(signed, pa.list_(pa.int64()))], names=["doc_id", "node", "bands"])

    where = fresh_location(spark, "signatures")
    named.mapInArrow(sign, "doc_id long, node long, bands array<long>").write.parquet(where)
    signed = spark.read.parquet(where)
    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("first_id"),
                                       F.any_value("bands").alias("bands"))
    where = fresh_location(spark, "buckets")
    led_buckets(nodes).write.parquet(where)
    led = spark.read.parquet(where)
    pairs = led.select(*_pairs("node", "leader")).distinct()
    sets = shingle_sets(pairs, named.select("node", "text"))

    def keep_similar(pairs: DataFrame) -> DataFrame:
        where = fresh_location(spark, "similar")
        similarities(pairs, sets).where(F.col("similarity") >= similarity).write.parquet(where)
        return spark.read.parquet(where)

    similar = keep_similar(pairs)
    roots = components(similar)
    rooted = led.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = (rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
               .where("low <> high").select("bucket"))
    where = fresh_location(spark, "unsettled")
    (rooted.join(several, "bucket", "left_semi").select("node", "root").distinct()
     .join(sets, "node").write.parquet(where))
    unsettled = spark.read.parquet(where)
    if not unsettled.isEmpty():
        similar = similar.union(keep_similar(rare_element_pairs(unsettled, similarity))).distinct()
        roots = components(similar)
    members = (signed.groupBy("node").agg(F.min("doc_id").alias("first_id"))
               .join(roots, "node", "left")
               .select("node", "first_id", F.coalesce("root", "node").alias("root")))
    # A null id sorts last here, so a class is named by a document that has one.
    rank = F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "node")
    heads = members.groupBy("root").agg(F.min(rank).alias("head"))
    classes = members.join(heads, "root").select(
        "node", F.col("head.first_id").alias("class_id"), F.col("head.node").alias("class_node"))
    return signed.select("doc_id", "node").join(classes, "node").select(
        "doc_id", "node", "class_id", "class_node")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One document of each class, that with the smallest id; columns unchanged.

    Of rows equal in id and text one stays, too.
    """
    heads = (near_duplicates(docs, doc_id, text)
             .where("node = class_node and doc_id <=> class_id")
             .select(F.col("doc_id").alias("head_id"), F.col("node").alias("head")).distinct())
    whole = docs.select(F.struct("*").alias("row"), text_node(text).alias("node"),
                        F.col(doc_id).cast("long").alias("id"))
    kept = whole.join(heads, (whole["node"] == heads["head"])
                      & whole["id"].eqNullSafe(heads["head_id"]), "left_semi")
    return kept.dropDuplicates(["node"]).select("row.*")
