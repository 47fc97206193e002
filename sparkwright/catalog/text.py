"""Text jobs over ``documents``: a post's title is the first line of its text."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkwright.plans import text as X
from sparkwright.sources.tables import read_table


def _titles(spark, root):
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", X.first_line("text").alias("title"))


def title_word_count(spark, root):
    return X.title_word_count(_titles(spark, root).filter(F.col("title").isNotNull()))


TITLE_WORD_COUNT_SQL = r"""
WITH t AS (SELECT split_part(text, chr(10), 1) AS title FROM documents WHERE text IS NOT NULL)
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(regexp_split_to_array(title, '[ \t\n\x0B\f\r]+')) AS word FROM t)
GROUP BY word
"""
