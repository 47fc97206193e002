"""Reading tokenizer files once, on the driver; tasks get them with the code."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def read_vocab_file(spark: SparkSession, path: str) -> bytes:
    """The whole file, a few megabytes at most. A path with a scheme is read
    through Spark, so it may lie in any store; others are local to the driver."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as file:
        return file.read()


def default_tokenizer_dir() -> str:
    """The folder that TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]
