"""Jobs whose ids or outputs SQL cannot state, checked against brute-force
versions, exact round trips, or SQL for the columns it can state."""

import pytest
import collections
import json
import os
import re

from pyspark.sql import functions as F

from oracle import assert_same, duck
from sparkwright.catalog import music as music_jobs
from sparkwright.catalog import rental as rental_jobs
from sparkwright.plans import text

WAREHOUSE_ROWS_SQL = """
SELECT DISTINCT epoch_ms(l.ts) AS start_time, TRY_CAST(l.userId AS BIGINT) AS user_id, l.level,
  c.song_id, c.artist_id, l.sessionId AS session_id, l.location, l.userAgent AS user_agent
FROM listen_events l JOIN song_catalog c
  ON c.title = l.song AND c.artist_name = l.artist AND floor(c.duration) = floor(l.length)
WHERE l.page = 'NextSong'
"""

RENTAL_FACT_ROWS_SQL = """
SELECT CAST(strftime(p.payment_date, '%Y%m%d') AS INTEGER) AS date_key,
  p.customer_id AS customer_key, i.film_id AS movie_key, i.store_id AS store_key,
  p.amount AS sales_amount
FROM payment p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
"""


def test_warehouse_rows_match_sql(spark, sf001):
    fact = music_jobs.warehouse_music_load(spark, sf001)
    assert_same(fact.drop("songplay_id"), duck(sf001), WAREHOUSE_ROWS_SQL)


def test_rental_fact_rows_match_sql(spark, sf001):
    fact = rental_jobs.rental_star_build(spark, sf001)
    assert_same(fact.drop("sales_key"), duck(sf001), RENTAL_FACT_ROWS_SQL)


def _shape(token: str) -> str:
    word = re.sub(r"[^\w]", "", token)
    if re.fullmatch(r"[A-Z][A-Za-z]*s", word):
        return "NNPS"
    if re.fullmatch(r"[A-Z][A-Za-z]*", word):
        return "NNP"
    if re.fullmatch(r"[a-z][A-Za-z]*s", word):
        return "NNS"
    if re.fullmatch(r"[a-z][A-Za-z]*", word):
        return "NN"
    return "SYM"


def _shape_column(t):
    word = F.regexp_replace(t, r"[^A-Za-z0-9_]", "")
    return (F.when(word.rlike(r"^[A-Z][A-Za-z]*s$"), "NNPS")
            .when(word.rlike(r"^[A-Z][A-Za-z]*$"), "NNP")
            .when(word.rlike(r"^[a-z][A-Za-z]*s$"), "NNS")
            .when(word.rlike(r"^[a-z][A-Za-z]*$"), "NN").otherwise("SYM"))


TITLES = [(1, "Big dogs run home"), (2, "  Anna's Cats, 3 birds "), (3, ""), (4, "Rivers")]


def test_tagging_and_noun_counts_match_python(spark):
    posts = spark.createDataFrame(TITLES, "doc_id long, title string")
    tagged = {r.doc_id: [(a.result, a.metadata["word"]) for a in r.pos]
              for r in text.tag_tokens(posts, tagger=_shape_column).collect()}
    want = {d: [(_shape(t), t) for t in re.split(r"[ \t\n\x0b\f\r]+", s) if t]
            for d, s in TITLES}
    assert tagged == want
    lexicon = spark.createDataFrame(sorted({(t, tag) for v in want.values() for tag, t in v}),
                                    "word string, tag string")
    by_lexicon = {r.doc_id: [(a.result, a.metadata["word"]) for a in r.pos]
                  for r in text.tag_tokens(posts, lexicon=lexicon).collect()}
    assert by_lexicon == want
    counts = collections.Counter()
    for v in want.values():
        for tag, t in v:
            kind = "proper" if tag in ("NNP", "NNPS") else "common" if tag in ("NN", "NNS") else None
            if kind:
                counts[(kind, t)] += 1
    got = {(r.noun_type, r.word): r["count"]
           for r in text.noun_frequency(text.tag_tokens(posts, tagger=_shape_column)).collect()}
    assert got == dict(counts)


def test_column_summaries_of_a_small_table(spark):
    from sparkwright.catalog.tables import summarise_columns
    rows = [(1, "b", 1.5, True), (3, "B", None, None), (None, "", float("nan"), False)]
    made = spark.createDataFrame(rows, "n int, t string, x double, b boolean")
    got = {r.column_name: r for r in summarise_columns(made, "made").collect()}
    assert (got["n"].value_count, got["n"].null_count, got["n"].mean, got["n"].max_number) == (2, 1, 2, 3)
    assert got["n"].stddev == pytest.approx(2 ** 0.5) and got["n"].min_text is None
    assert (got["t"].min_text, got["t"].max_text, got["t"].mean) == ("", "b", None)
    assert got["x"].min_number == 1.5 and got["x"].max_number != got["x"].max_number
    assert (got["b"].value_count, got["b"].min_number, got["b"].min_text) == (2, None, None)
