"""Scoring documents by a byte-context model learnt from the corpus itself.

Contexts of the model (``ppm``) reach back across words, so passages that the
corpus repeats are cheap. The trie is never in one place:

1. tasks store the texts in the shared folder, compressed and in blocks, with
   counts of their shortest n-grams;
2. each block's distinct words go where equal words meet, and the sums are
   stored for the block;
3. each block's distinct n-grams go where those with the same nearest bytes
   meet, are counted and scored there, and come back to the block;
4. sums and scores are added up along the block's texts.

Words and n-grams move as packed, sorted arrays, a few for each block, and not
as rows. What moves grows with the distinct ones of blocks, not with their length.
Only n-grams of three bytes, at most 2^24, are known to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm import ppm
from sparkwright.llm.blocks import text_blocks, texts_of
from sparkwright.session import fresh_location

#: Text whose words and n-grams are listed together.
BLOCK_BYTES = 12 << 20
#: Text in one stored row.
PIECE_BYTES = 1 << 20
#: Symbols whose n-grams are in memory together.
WINDOW = 1 << 20
#: Symbols of the corpus whose n-grams are scored together, unless more share
#: the nearest bytes.
SCORED_SYMBOLS = 2 << 20
#: Text of the corpus whose words are counted together.
COUNTED_BYTES = 16 << 20
#: The bits of an n-gram below its nearest bytes.
BELOW_NEAR = 8 * (ppm.ORDER - ppm.LOW_ORDER)

STORED = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("learnt", pa.list_(pa.bool_())), ("texts", pa.binary()), ("size", pa.int64()),
                    ("short", pa.int64()), ("n", pa.int64()), ("n_learnt", pa.int64())])
STORED_COLUMNS = ("block long, doc_ids array<long>, learnt array<boolean>, texts binary, "
                  "size long, short long, n long, n_learnt long")
#: Keys are words or n-grams, ``size`` is the length of all words or the number
#: of n-grams.
LISTED = pa.schema([("at", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()),
                    ("size", pa.int64()), ("counts", pa.binary())])
LISTED_COLUMNS = "at long, part long, keys binary, size long, counts binary"


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of the same rank next to each other."""
    ranks = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(ranks.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, kind: type, n: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    ranks = np.frombuffer(pa.decompress(packed, n * width, "zstd"), np.uint8)
    return np.ascontiguousarray(ranks.reshape(width, n).T).view(kind).ravel()


def _spell(text: str) -> bytes:
    """A text's tokens, each but the end followed by one space."""
    return b" ".join([*text.encode().lower().split(), ppm.TEXT_END])


def _starts(symbols: np.ndarray) -> np.ndarray:
    """Where texts begin: after the end of another."""
    ends = np.flatnonzero(symbols == ppm.TEXT_END[0]) + 1
    return np.append(0, ends[:-1])


def _tokens(symbols: np.ndarray) -> pa.LargeBinaryArray:
    """The tokens of texts, words with the space after them."""
    ends = np.flatnonzero((symbols == 0x20) | (symbols == ppm.TEXT_END[0])) + 1
    places = pa.py_buffer(np.append(0, ends))
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, places, pa.py_buffer(symbols)])


def _merge(*parts: np.ndarray) -> np.ndarray:
    """Columns of sorted distinct keys and their summed counts, from sorted parts."""
    keys, *counts = np.concatenate(parts, axis=1)
    order = np.argsort(keys, kind="stable")  # fast where parts are sorted
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return np.stack([keys[first], *(np.add.reduceat(n[order], first) for n in counts)])


def _distinct_grams(symbols: np.ndarray, learnt: np.ndarray, order: int) -> np.ndarray:
    """The distinct n-grams of texts after ``order`` bytes, how often they occur,
    and how often in texts to learn from."""
    starts, parts = _starts(symbols), []
    for at in range(0, len(symbols), WINDOW):
        text, grams = ppm.text_grams(symbols, starts, at, min(at + WINDOW, len(symbols)))
        if order < ppm.ORDER:
            grams = ppm.shorten(grams, order).astype(np.int32)
        # The lowest bit says whether to learn; sorting plain numbers is fast.
        marked = (grams << 1) | learnt[text]
        marked.sort()
        grams = marked >> 1
        first = np.flatnonzero(np.diff(grams, prepend=-1))
        parts.append(np.stack([grams[first], np.diff(first, append=len(grams)),
                               np.add.reduceat(marked & 1, first)]).astype(np.int64))
        if len(parts) == 4:
            parts = [_merge(*parts)]
    return _merge(*parts) if len(parts) > 1 else parts[0]


def _store_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in pieces, and each block's shortest n-grams."""
    first_name = TaskContext.get().partitionId() << 32

    def pieces() -> Iterator[tuple[int, pa.Table, bytes]]:
        done = 0
        for piece in text_blocks(iter(batches), "text", PIECE_BYTES):
            spelled = b"".join(map(_spell, texts_of(piece, "text")))
            yield first_name + done // BLOCK_BYTES, piece, spelled
            done += len(spelled)

    for block, of_block in groupby(pieces(), itemgetter(0)):
        parts = []
        for _, piece, spelled in of_block:
            learnt = piece.column("learnt").to_numpy()
            yield _rows(STORED, block=[block], doc_ids=[piece.column("doc_id").to_pylist()],
                        learnt=[learnt], texts=[pa.compress(spelled, "zstd", asbytes=True)],
                        size=[len(spelled)])
            parts.append(_distinct_grams(np.frombuffer(spelled, np.uint8), learnt, ppm.LOW_ORDER))
            if len(parts) == 4:
                parts = [_merge(*parts)]
        grams, n, n_learnt = _merge(*parts)
        yield _rows(STORED, short=grams, n=n, n_learnt=n_learnt)


def _rows(schema: pa.Schema, **values) -> pa.RecordBatch:
    """Rows with the given columns; the others are null."""
    n = len(next(iter(values.values())))
    return pa.RecordBatch.from_arrays([pa.array(values[f.name], f.type) if f.name in values
                                       else pa.nulls(n, f.type) for f in schema], schema=schema)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each block's texts and which of them to learn from. A block that lies in
    several tasks comes in parts."""
    rows = (row for batch in batches for row in zip(*(
        batch.column(name) for name in ("block", "texts", "size", "learnt"))))
    for block, pieces in groupby(rows, lambda row: row[0].as_py()):
        _, texts, sizes, learnt = zip(*pieces)
        spelled = b"".join(pa.decompress(t.as_buffer(), size.as_py(), "zstd", asbytes=True)
                           for t, size in zip(texts, sizes))
        yield (block, np.frombuffer(spelled, np.uint8),
               np.concatenate([x.values.to_numpy(zero_copy_only=False) for x in learnt]))


def _unpack_words(lists: pa.Table) -> list[pa.LargeBinaryArray]:
    return [_tokens(np.frombuffer(pa.decompress(keys, size, "zstd"), np.uint8)) for keys, size in
            zip(lists.column("keys").to_pylist(), lists.column("size").to_pylist())]


def _word_counts(stored: DataFrame, n_parts: int) -> DataFrame:
    """``at, keys, size, counts`` for each block ``at``: its words and how often
    the training texts have them; ``total, distinct`` add up to their tokens."""

    def list_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, symbols, learnt in _blocks(batches):
            tokens = _tokens(symbols).dictionary_encode()
            count = np.repeat(learnt, _token_numbers(symbols))
            words = tokens.dictionary
            n = np.bincount(tokens.indices.to_numpy()[count], minlength=len(words))
            part = np.fromiter(map(crc32, words.to_pylist()), np.int64, len(words)) % n_parts
            order = np.argsort(part, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                joined = b"".join(words.take(pa.array(own)).to_pylist())
                yield _rows(LISTED, at=[block], part=[part[own[0]]], size=[len(joined)],
                            keys=[pa.compress(joined, "zstd", asbytes=True)], counts=[pack(n[own])])

    def add(lists: pa.Table) -> pa.Table:
        split = _unpack_words(lists)
        n = [unpack(packed, np.int64, len(words))
             for packed, words in zip(lists.column("counts").to_pylist(), split)]
        words = pa.concat_arrays(split).dictionary_encode().indices.to_numpy()
        sums = np.zeros(words.max() + 1, np.int64)
        np.add.at(sums, words, np.concatenate(n))
        counts = [pack(own) for own in np.split(sums[words], np.cumsum([*map(len, n)])[:-1])]
        once = np.arange(len(split)) == 0
        return pa.table({"at": lists.column("at"), "keys": lists.column("keys"),
                         "size": lists.column("size"), "counts": pa.array(counts, pa.binary()),
                         "total": once * sums.sum(), "distinct": once * np.count_nonzero(sums)})

    return stored.mapInArrow(list_words, LISTED_COLUMNS).groupBy("part").applyInArrow(
        add, "at long, keys binary, size long, counts binary, total long, distinct long")


def _token_numbers(symbols: np.ndarray) -> np.ndarray:
    """How many tokens each text has."""
    ends = symbols[(symbols == 0x20) | (symbols == ppm.TEXT_END[0])] == ppm.TEXT_END[0]
    return np.diff(np.flatnonzero(ends), prepend=-1)


def _gram_scores(stored: DataFrame, short: pa.Table) -> DataFrame:
    """``at, keys, size, scores`` for each block ``at``: its n-grams and their
    log-probabilities by the counts in all blocks. ``short`` has the counts of
    the shortest n-grams."""
    grams, n = short.column("short").to_numpy(), short.column("n").to_numpy()
    n_learnt = short.column("n_learnt").to_numpy()
    low = ppm.low_levels(grams[n_learnt > 0], n_learnt[n_learnt > 0])
    # A symbol and the two before it are the nearest bytes of the next symbol.
    near = ((grams & 255) << 16) | (grams >> 8)
    order = np.argsort(near)
    part = np.cumsum(n[order]) // SCORED_SYMBOLS
    bounds = near[order][np.flatnonzero(np.diff(part)) + 1]

    def list_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, symbols, learnt in _blocks(batches):
            grams, _, n = _distinct_grams(symbols, learnt, ppm.ORDER)
            part = np.searchsorted(bounds, grams >> BELOW_NEAR, "right")
            cuts = np.flatnonzero(np.diff(part)) + 1
            for own, times, first in zip(np.split(grams, cuts), np.split(n, cuts), [0, *cuts]):
                yield _rows(LISTED, at=[block], part=[part[first]], size=[len(own)],
                            keys=[pack(own)], counts=[pack(times)])

    def score(lists: pa.Table) -> pa.Table:
        sizes = lists.column("size").to_pylist()
        grams, n = (np.concatenate([unpack(packed, np.int64, size) for packed, size in
                                    zip(lists.column(name).to_pylist(), sizes)])
                    for name in ("keys", "counts"))
        distinct, at = np.unique(grams, return_inverse=True)
        log_p = ppm.log_probabilities(distinct, np.bincount(at, n), low).astype(np.float32)[at]
        scores = [pack(own) for own in np.split(log_p, np.cumsum(sizes)[:-1])]
        return pa.table({"at": lists.column("at"), "keys": lists.column("keys"),
                         "size": lists.column("size"), "scores": pa.array(scores, pa.binary())})

    return stored.mapInArrow(list_grams, LISTED_COLUMNS).groupBy("part").applyInArrow(
        score, "at long, keys binary, size long, scores binary")


def _text_scores(symbols: np.ndarray, lists: pa.Table) -> np.ndarray:
    """Each text's sum over its n-grams, which ``lists`` has with their scores."""
    sizes = lists.column("size").to_pylist()
    known, log_p = (np.concatenate([unpack(packed, kind, size) for packed, size in
                                    zip(lists.column(name).to_pylist(), sizes)])
                    for name, kind in (("keys", np.int64), ("scores", np.float32)))
    order = np.argsort(known, kind="stable")
    known, log_p = known[order], log_p[order]
    starts, first = _starts(symbols), 0
    scores = np.zeros(len(starts))
    while first < len(symbols):
        text = int(np.searchsorted(starts, first, "right")) - 1
        last = min([first + WINDOW, len(symbols), *starts[text + 256:text + 257].tolist()])
        texts, grams = ppm.text_grams(symbols, starts, first, last)
        # With the text in the lowest byte, plain numbers are sorted, which is fast.
        marked = (grams.astype(np.uint64) << 8) | (texts - text).astype(np.uint64)
        marked.sort()
        grams = (marked >> 8).astype(np.int64)
        new = np.flatnonzero(np.diff(grams, prepend=-1))
        costs = np.repeat(log_p[np.searchsorted(known, grams[new])], np.diff(new, append=len(grams)))
        sums = np.bincount((marked & 255).astype(np.int64), costs)
        scores[text:text + len(sums)] += sums
        first = last
    return scores


def score_documents(docs: DataFrame, learn: Column, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Score all documents by a model of those for which ``learn`` holds.

    A text is a sequence of tokens: its words, cut at ASCII white space, with
    A to Z in lower case, and one end. Returns one row per row of ``docs``:
    ``doc_id, held_out, n_tokens, n_known`` (tokens that the training texts
    have), ``train_tokens, base_score`` (by smoothed token frequencies) and
    ``score`` (by the model), both base-10 logarithms of the text's
    probability. A null text is empty and has its end only.
    """
    spark = docs.sparkSession
    where = fresh_location(spark, "listed-texts")
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                 F.coalesce(learn, F.lit(False)).alias("learnt"))
     .mapInArrow(_store_texts, STORED_COLUMNS)
     # Readers hold a row group at a time.
     .write.option("compression", "zstd").option("parquet.block.size", 32 << 20).parquet(where))
    stored = spark.read.parquet(where)
    texts = stored.where("texts is not null").select("block", "doc_ids", "learnt", "texts", "size")
    short = (stored.where("short is not null").groupBy("short")
             .agg(F.sum("n").alias("n"), F.sum("n_learnt").alias("n_learnt")).toArrow())

    where = fresh_location(spark, "lexicon")
    n_parts = 1 + int(short.column("n").to_numpy().sum()) // COUNTED_BYTES
    _word_counts(texts, n_parts).write.option("compression", "zstd").parquet(where)
    lexicon = spark.read.parquet(where)
    total, distinct = lexicon.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct"))).first()
    floor = np.log10(total + 0.5 * (distinct + 1))

    def add_up(key: tuple, pieces: pa.Table, known: pa.Table) -> pa.Table:
        (_, symbols, learnt), = _blocks(pieces.to_batches())
        of_words = known.filter(known.column("counts").is_valid())
        of_grams = known.filter(known.column("scores").is_valid())

        split = _unpack_words(of_words)
        counts = np.concatenate([unpack(packed, np.int64, len(words)) for packed, words in
                                 zip(of_words.column("counts").to_pylist(), split)])
        at = pc.index_in(_tokens(symbols), value_set=pa.concat_arrays(split)).to_numpy()
        n_tokens = _token_numbers(symbols)
        first = np.cumsum(n_tokens) - n_tokens
        return pa.table({
            "doc_id": pa.concat_arrays([ids.values for ids in pieces.column("doc_ids")]),
            "held_out": ~learnt, "n_tokens": n_tokens,
            "n_known": np.add.reduceat((counts > 0)[at], first, dtype=np.int64),
            "train_tokens": np.full(len(learnt), total, np.int64),
            "base_score": np.add.reduceat((np.log10(counts + 0.5) - floor)[at], first),
            "score": _text_scores(symbols, of_grams)})

    none = F.lit(None).cast("binary")
    known = (lexicon.select("at", "keys", "size", "counts", none.alias("scores"))
             .unionAll(_gram_scores(texts, short).select("at", "keys", "size", none.alias("counts"),
                                                         "scores")))
    return texts.groupBy("block").cogroup(known.groupBy("at")).applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                "train_tokens long, base_score double, score double")
