"""Corpus jobs over a folder of tables: each reads whole tables, runs one
operator and returns its result with ids, counts and digests instead of the
texts themselves."""

from __future__ import annotations

import hashlib
import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import (byte_bpe, digests, fill_in_middle, lm_scores, main_text, near_dup,
                             neighbours, packing, quality_rules, ranked_search, simhash, toxicity,
                             warc)
from sparkwright.llm.vocab_files import default_tokenizer_dir, read_vocab_file
from sparkwright.session import fresh_location
from sparkwright.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
#: Document statistics in the order of the quality report.
REPORTED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def byte_tokens(spark: SparkSession) -> list[bytes]:
    """The byte-level vocabulary that corpus jobs count and encode with."""
    return byte_bpe.read_ranks(spark, os.path.join(default_tokenizer_dir(), BYTE_RANKS))


def pack(spark: SparkSession, docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    tokenizer = read_vocab_file(spark, os.path.join(default_tokenizer_dir(), WORD_TOKENIZER))
    pieces = packing.token_pieces(docs, tokenizer.decode(), capacity)
    told = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_sequences(told, ["doc_id", "piece", "ids_crc32"], capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, for training without padding."""
    return pack(spark, _read(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Which documents say the same: each one's class."""
    return near_dup.near_duplicates(_read(spark, root, "documents")).select("doc_id", "class_id")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How predictable each document is to a model of four fifths of the corpus."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return lm_scores.score_documents(_read(spark, root, "documents"), fold != 1)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text statistics and whether the learnt rules keep it."""
    docs = _read(spark, root, "documents")
    rules = quality_rules.fit(docs, _read(spark, root, "labels"))
    return quality_rules.judge(docs, rules).select("doc_id", *REPORTED, "base_failed", "kept")


def _half_replaced(text: str, own: str, following: str, next_own: str) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    fingerprint = digests.digest(edited)
    return (len(text), hashlib.sha256(edited.encode()).hexdigest(), own, fingerprint,
            digests.likeness(own, fingerprint), digests.likeness(own, next_own))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, and how far it tells a half-replaced copy
    from an unrelated text: the second half gives way to the next document."""
    return neighbours.map_with_next(
        _read(spark, root, "documents"), digests.digest, _half_replaced,
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of each web page, without everything around it."""
    pages = _read(spark, root, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, from 0 to 3, and whether it counts as toxic."""
    docs = _read(spark, root, "documents")
    model = toxicity.fit(docs, _read(spark, root, "labels"))
    return toxicity.add_severity(docs.select("doc_id", "text"), model).drop("text")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives, repeated payloads once, and read back."""
    path = fresh_location(spark, "archive")
    chunks = warc.payload_chunks(_read(spark, root, "pages"))
    warc.write_archive(chunks, warc.revisits(chunks), path,
                       datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.summarise(warc.read_archive(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids and the text they spell, as digests."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return byte_bpe.encode_column(docs, byte_tokens(spark), decoded="decoded").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def linked_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's 64-bit fingerprint and the group that it is linked with."""
    return simhash.linked_documents(_read(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find leaked ones."""
    return ranked_search.search(_read(spark, root, "benchmark"), _read(spark, root, "documents"))


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut and rearranged for infilling, and put back again."""
    rearranged = fill_in_middle.rearrange(_read(spark, root, "documents"))
    return fill_in_middle.restore(rearranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.col("text_sha256").alias("restored_sha256"))
