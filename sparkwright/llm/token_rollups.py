"""Token totals by source, language and tokenizer, kept up to date by batches.

A batch of changes is a table of rows with a sign: +1 for a text that is now
there, -1 for one that no longer is. A revised text is both. Totals add up,
so a batch is reduced to one signed row per group and nothing is read again.

Each batch has a name and owns a folder of the rollup table. Committing it
writes that folder as a whole, so a batch that is run again, after a failure or
by mistake, replaces itself and never counts twice, also if it has no rows now.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.blocks import text_blocks, texts_of
from sparkwright.llm.byte_bpe import SPLIT_PATTERN, _coder

GROUP = ["source", "lang", "tokenizer"]
TOTALS = ["documents", "characters", "tokens"]
DELTA_SCHEMA = ("source string, lang string, tokenizer string, documents long, "
                "characters long, tokens long, batch string")


def measure(changes: DataFrame, tokens: list[bytes], tokenizer: str) -> DataFrame:
    """One signed row of counts per change; a null text has no tokens.

    ``changes`` has ``source, lang, text, sign``; ``tokenizer`` names the
    version whose ranks ``tokens`` are.
    """
    known = tuple(tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(known, SPLIT_PATTERN)
        for block in text_blocks(iter(batches), "text"):
            texts = texts_of(block, "text")
            yield pa.RecordBatch.from_arrays(
                [block.column("source").combine_chunks(), block.column("lang").combine_chunks(),
                 block.column("sign").combine_chunks(), pa.array(map(len, texts), pa.int64()),
                 pa.array((len(x) // 4 for x in coder.encode(texts)), pa.int64())],
                names=["source", "lang", "sign", "characters", "tokens"])

    counted = changes.select("source", "lang", "text", F.col("sign").cast("long")).mapInArrow(
        run, "source string, lang string, sign long, characters long, tokens long")
    return counted.select(
        "source", "lang", F.lit(tokenizer).alias("tokenizer"), F.col("sign").alias("documents"),
        (F.col("sign") * F.col("characters")).alias("characters"),
        (F.col("sign") * F.col("tokens")).alias("tokens"))


def commit(measured: DataFrame, table: str, batch: str) -> None:
    """Add a batch to the rollup at ``table``, or replace it if it is there.

    Rows are summed before the shuffle, so a group that holds a third of them
    costs each task one row.
    """
    if not re.fullmatch(r"[\w.-]+", batch):
        raise ValueError(f"a batch's name has letters, digits, '_', '.' and '-' only: {batch!r}")
    (measured.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in TOTALS])
     .coalesce(1).write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch}"))


def totals(spark: SparkSession, table: str) -> DataFrame:
    """The present totals of each group; groups without documents are left out."""
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(table)
    return (deltas.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in TOTALS])
            .where("documents <> 0 or tokens <> 0"))
