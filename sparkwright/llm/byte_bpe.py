"""Byte-level BPE encoding and decoding of whole text columns.

A rank file lists tokens as base64 bytes with their rank, which is also the
id. A text is cut by a split pattern and each match is merged separately, as
the public reader of such files does. Texts repeat most of their words, so a
task merges each distinct word once: a block's new words go through one
merge replay (``merge_replay``) and the ids are kept for later blocks.

Ids travel as binary columns of little-endian unsigned 32-bit integers, a
quarter of the size of an array of longs, ready for hashing or writing.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkwright.llm.blocks import text_blocks, texts_of
from sparkwright.llm.merge_replay import MergeTable, replay
from sparkwright.llm.vocab_files import read_vocab_file
from sparkwright.llm.word_memory import WordMemory

#: The split pattern that belongs to the public rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: White space that can stand before a blank; then a cut there needs the pattern.
_BEFORE_BLANK = [c + " " for c in (
    "\t\n\v\f\r \x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")]


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    pairs = [line.split() for line in read_vocab_file(spark, path).splitlines() if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [tokens[i] for i in range(len(tokens))]


class ByteBpe:
    """Encodes texts by the merge ranks of ``tokens``."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        ids = {t: i for i, t in enumerate(tokens)}
        pairs = [(ids[t[:k]], ids[t[k:]], i) for i, t in enumerate(tokens)
                 for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
        left, right, rank = np.array(pairs or np.empty((0, 3)), np.int64).T
        self._merges = MergeTable(left, right, rank, rank)
        self._bytes = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self._whole = {t: np.array([i], "<u4").tobytes() for t, i in ids.items()}
        self._find = regex.compile(pattern).findall
        #: Ids of a word with the blank before it, and of a piece as it stands.
        self._after_blank = WordMemory(lambda words: self._learn([" " + w for w in words]))
        self._plain = WordMemory(self._learn)

    def _learn(self, units: list[str]) -> list[bytes]:
        """The ids of each unit, all merged in one replay."""
        pieces, counts = [], np.empty(len(units), np.int64)
        for i, unit in enumerate(units):
            found = self._find(unit)
            counts[i] = len(found)
            pieces += found
        raw = [p.encode() for p in pieces]
        ids, lengths = replay(self._merges, self._bytes[np.frombuffer(b"".join(raw), np.uint8)],
                              np.fromiter(map(len, raw), np.int64, len(raw)))
        whole = self._whole  # a piece that is a token itself needs no merges
        packed, ends = ids.astype("<u4").tobytes(), np.cumsum(lengths) * 4
        out, at, start = [], 0, 0
        ends = ends.tolist()
        for n in counts.tolist():
            if n == 1:
                own = whole.get(raw[at]) or packed[start:ends[at]]
            else:
                starts = [start, *ends[at:at + n]]
                own = b"".join(whole.get(raw[at + j]) or packed[starts[j]:starts[j + 1]]
                               for j in range(n))
            out.append(own)
            at += n
            start = ends[at - 1] if at else 0
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        A blank after a character that isn't white space always starts a new
        match, so such texts are cut at blanks and looked up word by word; the
        few with runs of white space go through the pattern.
        """
        cut: list[tuple[bool, list[str]]] = []
        after_blank: set[str] = set()
        as_it_stands: set[str] = set()
        for text in texts:
            simple = not any(s in text for s in _BEFORE_BLANK)
            words = text.split(" ") if simple else self._find(text)
            cut.append((simple, words))
            if simple:
                as_it_stands.add(words[0])
                after_blank.update(words[1:])
            else:
                as_it_stands.update(words)
        blank, plain = self._after_blank.values(after_blank), self._plain.values(as_it_stands)
        out = []
        for simple, words in cut:
            if simple:
                out.append(plain[words[0]] + b"".join(map(blank.__getitem__, words[1:])))
            else:
                out.append(b"".join(map(plain.__getitem__, words)))
        return out


@lru_cache(maxsize=2)
def _coder(tokens: tuple[bytes, ...], pattern: str) -> ByteBpe:
    """One coder per worker process, so words learnt in one task serve the next."""
    return ByteBpe(list(tokens), pattern)


def encode_column(df: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "ids",
                  pattern: str = SPLIT_PATTERN, decoded: str | None = None) -> DataFrame:
    """Add binary column ``ids``: the token ids of ``text`` (null: empty).

    Special tokens' strings are ordinary text. Rows stay where they are and
    nothing is shuffled. An existing column named ``ids`` is replaced.
    ``decoded`` names a further column with the bytes that the ids spell, made
    in the same pass.
    """
    known = tuple(tokens)
    schema = _schema_with(df, ids)
    if decoded:
        schema = T.StructType([*(f for f in schema.fields if f.name != decoded),
                               T.StructField(decoded, T.BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, spelled = _coder(known, pattern), np.array(known, object)
        for block in text_blocks(iter(batches), text):
            got = coder.encode(texts_of(block, text))
            done = _with_column(block, ids, pa.array(got, pa.binary()))
            if decoded:
                done = _with_column(done, decoded, _spell(spelled, got))
            yield from done.combine_chunks().to_batches()

    return df.mapInArrow(run, schema)


def decode_column(df: DataFrame, tokens: list[bytes], ids: str = "ids",
                  decoded: str = "decoded") -> DataFrame:
    """Add binary column ``decoded``: the bytes that ``ids`` spell (null: none)."""
    known = tuple(tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = np.array(known, object)
        for block in text_blocks(iter(batches), ids):
            done = _with_column(block, decoded, _spell(spelled, block.column(ids).to_pylist()))
            yield from done.combine_chunks().to_batches()

    return df.mapInArrow(run, _schema_with(df, decoded))


def _spell(tokens: np.ndarray, ids: list[bytes | None]) -> pa.Array:
    return pa.array([b"".join(tokens[np.frombuffer(x or b"", "<u4")]) for x in ids], pa.binary())


def _schema_with(df: DataFrame, name: str) -> T.StructType:
    kept = [f for f in df.schema.fields if f.name != name]
    return T.StructType([*kept, T.StructField(name, T.BinaryType())])


def _with_column(block: pa.Table, name: str, values: pa.Array) -> pa.Table:
    if name in block.column_names:
        block = block.drop_columns([name])
    return block.append_column(name, values)
