"""Post titles: word counts and part-of-speech annotation.

A post's title is the first line of its text. Tagging takes either a tagger
(a function from a token column to a tag column, applied inside Spark with a
higher-order function, so no shuffle) or a lexicon table of (word, tag)
joined on the tokens. Annotations use the shape ``array<struct<result,
metadata: map<string,string>>>`` with the token under ``metadata['word']``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.scalars import map_to_columns

# Whitespace characters that separate title words: space, tab, line feed,
# vertical tab, form feed and carriage return.
TITLE_SPLIT = r"[ \t\n\x0B\f\r]+"

PROPER_NOUNS = ("NNP", "NNPS")
COMMON_NOUNS = ("NN", "NNS")


def first_line(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "\n", 1)


def title_tokens(title: Column) -> Column:
    """Tokens split at every whitespace run; leading or trailing whitespace
    gives an empty token, an empty title one empty token."""
    return F.split(title, TITLE_SPLIT, -1)


def title_word_count(posts: DataFrame, col: str = "title") -> DataFrame:
    return (posts.filter(F.col(col).isNotNull())
            .select(F.explode(title_tokens(F.col(col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def _annotation(tag: Column, token: Column) -> Column:
    return F.struct(tag.alias("result"), F.create_map(F.lit("word"), token).alias("metadata"))


def tag_tokens(posts: DataFrame, col: str = "title",
               tagger: Callable[[Column], Column] | None = None,
               lexicon: DataFrame | None = None, key: Sequence[str] = ("doc_id",),
               unknown_tag: str = "NN") -> DataFrame:
    """Add ``pos``: one annotation per non-empty token of ``col``, in order.

    With ``tagger`` the tags are computed per token in place. With
    ``lexicon`` (columns ``word``, ``tag``) each token is looked up by a join,
    tokens missing from it tagged ``unknown_tag``, and the annotations are
    collected back in token order per ``key`` (a title's own tokens only).
    """
    tokens = F.filter(title_tokens(F.col(col)), lambda t: t != "")
    if tagger is not None:
        return posts.withColumn("pos", F.transform(tokens, lambda t: _annotation(tagger(t), t)))
    if lexicon is None:
        raise ValueError("give a tagger or a lexicon")
    key = list(key)
    exploded = posts.select(*key, F.posexplode(tokens).alias("_i", "_t"))
    tagged = (exploded.join(lexicon.select(F.col("word").alias("_t"), F.col("tag").alias("_tag")),
                            "_t", "left")
              .select(*key, F.struct("_i", F.coalesce("_tag", F.lit(unknown_tag)).alias("_tag"),
                                     "_t").alias("_e")))
    per_post = tagged.groupBy(*key).agg(F.array_sort(F.collect_list("_e")).alias("_es"))
    annotations = F.transform("_es", lambda e: _annotation(e["_tag"], e["_t"]))
    empty = F.array().cast("array<struct<result:string,metadata:map<string,string>>>")
    return (posts.join(per_post, key, "left")
            .withColumn("pos", F.coalesce(annotations, empty)).drop("_es"))


def noun_frequency(annotated: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Counts of each proper and each common noun among the annotations."""
    a = annotated.select(F.explode(pos_col).alias("_a")).select("_a.result", "_a.metadata")
    a = map_to_columns(a, "metadata", ["word"])
    kind = (F.when(F.col("result").isin(*PROPER_NOUNS), F.lit("proper"))
            .when(F.col("result").isin(*COMMON_NOUNS), F.lit("common")))
    return (a.select(kind.alias("noun_type"), "word")
            .filter(F.col("noun_type").isNotNull())
            .groupBy("noun_type", "word").agg(F.count(F.lit(1)).alias("count")))
