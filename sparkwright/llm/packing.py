"""Packing tokenised documents into training sequences of a fixed length.

``token_pieces`` turns documents into pieces of at most the sequence length;
only documents longer than that are cut. ``pack_sequences`` places the pieces
by the sum-of-squares rule: of all open sequences, and a new one, it takes the
place after which the squared counts of open sequences per remaining gap add
up to the least. That keeps many different gaps open, so that almost every
later piece finds an exact fit.

Packing needs nothing but lengths, so only ids and lengths are shuffled. They
are dealt to groups of a fixed expected size by a hash of their key; each
group is packed by itself and loses less than a few sequences in thousands.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from sparkwright.llm.blocks import text_blocks
from sparkwright.llm.word_memory import WordMemory
from sparkwright.session import fresh_location

#: Pieces that are packed together, on average.
GROUP_PIECES = 16_384
#: Byte-level vocabularies write printable bytes as themselves and the others,
#: in order, as the characters from 256 on.
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(
    b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
#: What public word vocabularies cut lowered text by.
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Latin letters whose small form doesn't depend on their place, and marks.
_LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7),
                             *range(0xF8, 0x130), *range(0x131, 0x250)]))
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
#: Letters, then marks: a word that WORD_PIECES cuts into these two, at most.
_PLAIN = (r"^[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}]*"
          r"[!-/:-@\[-`{-~]*$")
#: Distinct pieces that a task remembers; a forgotten one is merged again.
KEPT_PIECES = 100_000
PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids binary")


class WordEncoder:
    """A tokenizer that never joins text across white space.

    Texts repeat most of their words, so each distinct word of a block is
    tokenised once, and split and put together as whole columns. A tokenizer
    that lowers its text and then cuts it by one pattern, as the public word
    vocabularies do, spends most of its time on a word before it merges
    anything. Words of Latin letters with marks behind them are therefore
    lowered and cut as columns too, and only merged by the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._cuts_words = _cuts_words(json.loads(tokenizer_json))
        self._merge = self._tokenizer.model.tokenize
        self._packed = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self.forget()

    def forget(self) -> None:
        """Give back the memory that remembered words take."""
        self._pieces = WordMemory(lambda pieces: [self._merged(p) for p in pieces], KEPT_PIECES)
        self._others = WordMemory(self._whole, KEPT_PIECES)
        pa.default_memory_pool().release_unused()

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [self._spell(found.ids) for found in
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(_BYTE_CHARS)
        return self._spell([t.id for t in self._merge(piece)]) if piece else b""

    def _spell(self, ids: list[int]) -> bytes:
        return b"".join([self._packed[i] for i in ids])

    def _words(self, words: pa.StringArray) -> pa.BinaryArray:
        """The ids of each of some distinct words."""
        plain = pc.match_substring_regex(words, _PLAIN) if self._cuts_words else \
            pa.array(np.zeros(len(words), bool))
        own, others = words.filter(plain), words.filter(pc.invert(plain))
        letters = _looked_up(pc.utf8_lower(pc.utf8_rtrim(own, _MARKS)), self._pieces)
        marks = _looked_up(pc.utf8_ltrim(own, _LETTERS), self._pieces)
        found = pa.concat_arrays([pc.binary_join_element_wise(letters, marks, b""),
                                  _looked_up(others, self._others)])
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return found.take(pa.array(back))

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for null."""
        texts = pc.fill_null(texts, "")
        split = pc.utf8_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = self._words(words.dictionary).take(words.indices)
        found = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"").to_pylist()
        # Arrow splits at these four control characters, the tokenizer doesn't.
        for i in np.flatnonzero(pc.match_substring_regex(texts, "[\x1c-\x1f]")).tolist():
            found[i] = self._whole([texts[i].as_py()])[0]
        return found


def _looked_up(words: pa.StringArray, memory: WordMemory) -> pa.BinaryArray:
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    known = memory.values(distinct)
    return pa.array([known[w] for w in distinct], pa.binary()).take(coded.indices)


def _cuts_words(config: dict) -> bool:
    """Whether the tokenizer does no more than normalise, fold white space,
    lower, cut by ``WORD_PIECES`` and spell bytes."""
    steps = [s["type"] for s in (config.get("normalizer") or {}).get("normalizers", [])]
    cuts = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (steps == ["NFC", "Replace", "Lowercase"]
            and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
            and cuts[0]["pattern"].get("Regex") == WORD_PIECES)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, since a vocabulary takes a while to load."""
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut each document's ids, followed by ``end_id``, into pieces.

    Returns ``doc_id, piece, start, length, ids``: pieces count from 0, all but
    the last have ``capacity`` ids, ``ids`` holds them as little-endian
    unsigned 32-bit integers. A null or empty text gives one piece with the
    end alone; other columns of ``docs`` are left out.
    """
    step, end = capacity * 4, np.array([end_id], "<u4").tobytes()
    schema = T.StructType.fromDDL(PIECE_SCHEMA)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for block in text_blocks(iter(batches), "text"):
            keys, pieces, starts, ids = [], [], [], []
            for key, got in zip(block.column("doc_id").to_pylist(),
                                encoder.encode(block.column("text").combine_chunks())):
                got += end
                for piece, at in enumerate(range(0, len(got), step)):
                    keys.append(key)
                    pieces.append(piece)
                    starts.append(at // 4)
                    ids.append(got[at:at + step])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], names=schema.names)
        encoder.forget()  # the worker process goes on to other tasks

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(text).alias("text")).mapInArrow(run, schema)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of each piece, by the sum-of-squares rule.

    Pieces are placed in the order given. ``counts[g]`` open sequences have a
    gap of g; a full one is closed and no longer counts.
    """
    counts = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by gap
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    far = np.iinfo(np.int64).max // 4
    for i, size in enumerate(lengths.tolist()):
        # Moving a sequence from gap g to g - size changes the sum by
        # 2 * (counts[g - size] - counts[g] + 1); closing it, by 1 - 2 * counts[g].
        gaps = counts[size:capacity]
        change = 2 * (counts[:capacity - size] - gaps + 1)
        if len(change):
            change[0] = 1 - 2 * gaps[0]
            change[gaps == 0] = far
            best = int(change.argmin())
        rest = capacity - size
        fresh = 2 * counts[rest] + 1 if rest else 0
        if len(change) and change[best] <= fresh:
            gap = size + best
            counts[gap] -= 1
            bin_ = waiting[gap].pop()
        else:
            gap, bin_ = capacity, opened
            opened += 1
        number[i], offset[i] = bin_, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            waiting[gap - size].append(bin_)
    return number, offset


def pack_sequences(pieces: DataFrame, keys: list[str], capacity: int = 2048,
                   length: str = "length", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to
    ``capacity``; rows of one sequence lie in it one after the other, without
    gaps. ``keys`` tell rows apart; rows equal in all of them may swap places.
    Columns of these names are replaced.

    The rows are stored in the shared folder first, so that their number is
    known and a lost executor doesn't make them anew; keep them narrow.
    """
    spark = pieces.sparkSession
    where = fresh_location(spark, "pieces")
    pieces.drop("sequence_id", "offset").write.parquet(where)
    stored = spark.read.parquet(where)
    groups = max(1, round(stored.count() / group_pieces))
    schema = T.StructType([*stored.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "descending") for c in (length, *keys)])
        number, offset = place(rows.column(length).to_numpy(), capacity)
        return (rows.append_column("sequence_id", pa.array((key[0].as_py() << 32) + number))
                .append_column("offset", pa.array(offset)))

    group = F.pmod(F.xxhash64(*keys), F.lit(groups))
    return stored.groupBy(group.alias("_group")).applyInArrow(pack, schema)
