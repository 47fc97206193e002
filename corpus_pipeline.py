"""From raw documents to training sequences: bad, toxic and repeated documents
go, the rest is packed. Every stage reads what the one before it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import near_dup, quality_rules, queries, toxicity
from sparkwright.session import fresh_location
from sparkwright.sources.tables import table_path


def _set_aside(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one, so that no name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("text", F.struct(*others).alias("others"))


def _put_back(judged: DataFrame, columns: list[str]) -> DataFrame:
    return judged.select(*[F.col("text" if c == "text" else f"others.`{c}`").alias(c)
                           for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the learnt quality rules keep."""
    rules = quality_rules.fit(docs, spark.read.parquet(table_path(root, "labels")))
    return _put_back(quality_rules.judge(_set_aside(docs), rules).where("kept"), docs.columns)


def keep_civil(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that aren't toxic."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(root, "labels")))
    civil = toxicity.add_severity(_set_aside(docs), model).where("not toxic")
    return _put_back(civil, docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dup.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of text in the training sequences."""
    return queries.pack(spark, docs)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        where = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(where)
        docs = spark.read.parquet(where)
    return docs
