"""Fill-in-the-middle training texts, kept as piece tables.

A document is never cut or copied while it is rearranged. It is a list of
pieces, each naming a buffer and a span of bytes in it: buffer 0 is the text,
buffer 1 holds the sentinels. Cutting splits a piece in two, an arrangement
puts the pieces in another order, and the inverse order puts them back. Only
writing the result out, or hashing it, reads the bytes, piece by piece.

Texts are cut between lines. Where, and in which form, follows from a hash of
the document's id, so a task that runs again makes the same text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.blocks import text_blocks

SEED = 7
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
#: Texts of a task that are rearranged together, in bytes.
BLOCK_BYTES = 4 << 20
#: The order in which each form writes the marked parts prefix, middle, suffix.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
REARRANGED = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, "
              "output string, output_sha256 string")


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of a buffer."""
    buffer: int
    start: int
    end: int


class PieceTable:
    """A text as pieces of buffers that never change."""

    def __init__(self, buffers: tuple[bytes | memoryview, ...], pieces: list[Piece]):
        self.buffers, self.pieces = buffers, pieces

    def cut(self, at: int) -> None:
        """Split the piece that covers byte ``at`` of the text; an end of the
        text splits off an empty piece."""
        passed = 0
        for i, (buffer, start, end) in enumerate(self.pieces):
            if at <= passed + end - start:
                middle = start + at - passed
                self.pieces[i:i + 1] = [Piece(buffer, start, middle), Piece(buffer, middle, end)]
                return
            passed += end - start
        raise ValueError(f"the text ends before byte {at}")

    def spans(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield memoryview(self.buffers[buffer])[start:end]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for span in self.spans():
            digest.update(span)
        return digest.hexdigest()

    def text(self) -> bytes:
        return b"".join(self.spans())


def _sentinel(mark: bytes) -> Piece:
    at = SENTINELS.index(mark)
    return Piece(1, at, at + len(mark))


MARKS = [_sentinel(PREFIX), _sentinel(MIDDLE), _sentinel(SUFFIX)]


def arrange(text: bytes | memoryview, first: int, second: int, form: str) -> PieceTable:
    """The text cut at two places, its parts marked and in the order of ``form``."""
    table = PieceTable((text, SENTINELS), [Piece(0, 0, len(text))])
    if form in ORDERS:
        table.cut(first)
        table.cut(second)
        parts = table.pieces
        table.pieces = [p for i in ORDERS[form] for p in (MARKS[i], parts[i])]
    return table


def put_back(output: bytes, form: str) -> PieceTable:
    """The text that ``output`` was made from. It has no sentinel of its own,
    so the first of each kind is the one that was put in."""
    if form not in ORDERS:
        return PieceTable((output,), [Piece(0, 0, len(output))])
    order, marks = ORDERS[form], (PREFIX, MIDDLE, SUFFIX)
    at = [0]
    for i in order[1:]:
        at.append(output.index(marks[i], at[-1] + 3))
    ends = [*at[1:], len(output)]
    parts = [Piece(0, start + 3, end) for start, end in zip(at, ends)]
    return PieceTable((output,), [parts[order.index(i)] for i in range(3)])


def line_ends(text: bytes | memoryview) -> np.ndarray:
    """Where each line ends, in bytes; a last line needs no line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not len(text) or (len(ends) and ends[-1] == len(text)) \
        else np.append(ends, len(text))


def count_chars(text: bytes | memoryview) -> int:
    """Code points of UTF-8 bytes: all but those that continue one."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four numbers below 2^32 that belong to the document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def _rearranged(doc_id: int | None, text: bytes, rate: int, spm: int, seed: int) -> tuple:
    ends, (one, other, chance, kind) = line_ends(text), draws(doc_id, seed)
    n = len(ends)
    if not text or chance % 100 >= rate or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        table = arrange(text, 0, 0, "plain")
        return doc_id, n, "plain", None, None, table.text(), table.sha256()
    form = "spm" if kind % 100 < spm else "psm"
    places = np.append(0, ends)
    first, second = sorted(int(places[x % (n + 1)]) for x in (one, other))
    table = arrange(text, first, second, form)
    held = memoryview(text)
    return (doc_id, n, form, count_chars(held[:first]), count_chars(held[first:second]),
            table.text(), table.sha256())


def rearrange(docs: DataFrame, rate: int = 100, spm: int = 50, seed: int = SEED,
              doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Turn documents into fill-in-the-middle texts.

    ``rate`` percent of them are rearranged, ``spm`` percent of these with the
    suffix first. Texts that are empty, null or contain a sentinel stay plain.
    Returns one row per document: ``doc_id, n`` (lines), ``form`` (plain, psm
    or spm), ``prefix_chars`` and ``middle_chars`` (null if plain), ``output``
    and its ``output_sha256``. Rows with the same id are cut by the same
    numbers; a null id has its own. Other columns of ``docs`` are left out.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(iter(batches), "text", BLOCK_BYTES):
            yield _batch([_rearranged(key, own or b"", rate, spm, seed) for key, own in zip(
                block.column("doc_id").to_pylist(),
                block.column("text").cast(pa.binary()).to_pylist())],
                [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(),
                 pa.string()],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(text).alias("text")).mapInArrow(run, REARRANGED)


def restore(rearranged: DataFrame) -> DataFrame:
    """The documents that ``rearrange`` was given, from ``output`` and ``form``
    alone: all other columns, ``text`` and its ``text_sha256``."""
    kept = [c for c in rearranged.columns if c not in ("output", "text", "text_sha256")]
    schema = rearranged.select(*kept).schema.add("text", "string").add("text_sha256", "string")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(iter(batches), "output", BLOCK_BYTES):
            tables = [put_back(own, form) for own, form in zip(
                block.column("output").cast(pa.binary()).to_pylist(),
                block.column("form").to_pylist())]
            texts = pa.array([t.text() for t in tables], pa.binary()).cast(pa.string())
            done = block.select(kept).append_column("text", texts).append_column(
                "text_sha256", pa.array([t.sha256() for t in tables], pa.string()))
            yield from done.combine_chunks().to_batches()

    return rearranged.mapInArrow(run, schema)


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
    columns[names.index("output")] = columns[names.index("output")].cast(pa.string())
    return pa.RecordBatch.from_arrays(columns, names=names)
