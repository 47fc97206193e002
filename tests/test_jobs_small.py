"""Jobs on small built rows with known answers and odd cases."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import activity, albums, rental, text, weblog
from sparkwright.functions.scalars import array_to_text, change_case, date_key, text_to_array
from sparkwright.operators import relational

LOG = ("artist string, auth string, firstName string, gender string, itemInSession long, "
       "lastName string, length double, level string, location string, method string, "
       "page string, registration double, sessionId long, song string, status long, ts long, "
       "userAgent string, userId string")


def _ev(user, ts, page, item, session=1, level="free", song=None, artist=None, length=None):
    return (artist, "Logged In", "Ann", "F", item, "Lee", length, level, None, "PUT", page,
            None, session, song, 200, ts, None, user)


def test_running_counts_share_tied_times_and_count_repeats(spark):
    rows = [_ev("1", 1000, "NextSong", 0, song="s", artist="a", length=1.0),
            _ev("1", 1000, "Home", 1),
            _ev("1", 2000, "NextSong", 2, song="s", artist="a", length=1.0),
            _ev("1", 2000, "NextSong", 2, song="s", artist="a", length=1.0),
            _ev("", 500, "Home", 0, session=2)]
    df = spark.createDataFrame(rows, LOG)
    got = sorted((r.userId, r.ts, r.plays_so_far, r.user_plays)
                 for r in activity.running_play_count(df).collect())
    assert got == [("", 500, 0, 0), ("1", 1000, 1, 3), ("1", 1000, 1, 3),
                   ("1", 2000, 3, 3), ("1", 2000, 3, 3)]


def test_downgrade_phase_counts_downgrades_ahead(spark):
    rows = [_ev("1", 1000, "NextSong", 0), _ev("1", 2000, "Submit Downgrade", 1),
            _ev("1", 3000, "NextSong", 2), _ev("1", 2000, "NextSong", 3)]
    got = {(r.ts, r.itemInSession): r.phase
           for r in activity.downgrade_phase(spark.createDataFrame(rows, LOG)).collect()}
    assert got == {(1000, 0): 1, (2000, 1): 1, (2000, 3): 1, (3000, 2): 0}


def test_home_visit_periods_break_ties_row_by_row(spark):
    rows = [_ev("1", 1000, "NextSong", 0), _ev("1", 2000, "Home", 1),
            _ev("1", 2000, "NextSong", 2), _ev("1", 3000, "NextSong", 3),
            _ev("1", 4000, "Home", 4)]
    got = {(r.period, r.plays)
           for r in activity.home_visit_periods(spark.createDataFrame(rows, LOG)).collect()}
    # Descending: Home@4000 (1), Next@3000 (1), Next@2000 item 2 (1), Home@2000 (2), Next@1000 (2).
    assert got == {(1, 2), (2, 1)}
    avg = activity.songs_between_home_visits(spark.createDataFrame(rows, LOG)).first().avg_plays
    # By time: Next@3000 has period 1, both rows at 2000 share period 2, Next@1000 period 2.
    assert avg == pytest.approx(1.5)


def test_guest_pages_and_ties(spark):
    rows = [_ev("", 1, "Home", 0), _ev("1", 2, "Settings", 1), _ev("1", 3, "Home", 2),
            _ev("1", 4, "NextSong", 3, song="x", artist="B"),
            _ev("2", 5, "NextSong", 4, song="y", artist="A")]
    df = spark.createDataFrame(rows, LOG)
    never = sorted(r.page for r in activity.pages_guests_never_visit(df).collect())
    assert never == ["NextSong", "Settings"]
    tied = sorted(r.artist for r in activity.top_artists_tied(df).collect())
    assert tied == ["A", "B"]
    by_anti = relational.set_difference(df.select("page").distinct(),
                                        df.filter(F.col("userId") == "").select("page"))
    assert sorted(r.page for r in by_anti.collect()) == never


def test_case_functions_and_array_text(spark):
    df = spark.createDataFrame([("ANNA LEE", ["Trailers", "Deleted Scenes"])],
                               "n string, f array<string>")
    r = df.select(change_case("n", "capitalize").alias("c"), array_to_text("f").alias("t"),
                  date_key(F.lit(dt.date(2026, 2, 15))).alias("k")).first()
    assert r.c == "Anna lee"
    assert r.t == '{Trailers,"Deleted Scenes"}'
    assert r.k == 20260215
    back = spark.createDataFrame([("{a,b}",), ("{}",)], "s string").select(
        text_to_array("s").alias("a")).collect()
    assert [x.a for x in back] == [["a", "b"], []]


def test_access_log_fields(spark):
    lines = [
        '10.0.0.1 - - [01/Jul/2026:10:00:00 +0530] "GET /a?q=1 HTTP/1.1" 200 512',
        'h2 - bob [30/Jun/2026:23:00:00 -0400] "POST /b" 304 -',
        # A deliberately broken line, made up for the test.
        'garbage \x01 line',
        '',
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = weblog.parse_access_log(df).collect()
    a, b, junk, empty = rows
    assert a.is_valid and a.endpoint == "/a?q=1" and a.protocol == "HTTP/1.1"
    assert a.content_size == 512 and a.ts == dt.datetime(2026, 7, 1, 4, 30)
    assert b.is_valid and b.protocol == "" and b.content_size == 0
    assert b.ts == dt.datetime(2026, 7, 1, 3, 0)
    assert not junk.is_valid and junk.host is None and not empty.is_valid


def test_title_words_keep_empty_tokens(spark):
    docs = spark.createDataFrame([(1, " Big  big\tWorld \nsecond line"), (2, ""), (3, None)],
                                 "doc_id long, text string")
    titles = docs.select("doc_id", text.first_line("text").alias("title"))
    got = {r.word: r["count"] for r in text.title_word_count(titles).collect()}
    assert got == {"": 3, "Big": 1, "big": 1, "World": 1}


def test_normal_forms_round_trip(spark):
    catalog = spark.createDataFrame(
        [("X", 1970, "b"), ("X", 1970, "a"), ("X", 1970, "c"), ("X", 1971, "d"),
         ("X", 1971, "e"), ("X", 0, "z")], "artist_name string, year long, title string")
    first = albums.to_first_normal_form(albums.album_library(catalog))
    assert first.count() == 5
    t = albums.to_third_normal_form(first)
    assert t["albums"].count() == 2 and t["artists"].count() == 1
    assert sorted(albums.rejoin(t).collect()) == sorted(first.collect())


def test_fulltext_search_has_no_stemming(spark):
    film = spark.createDataFrame([(1, "A Thoughtful Saga", None), (2, "Sagas", "thoughtful"),
                                  (3, "saga", "A THOUGHTFUL tale")],
                                 "film_id long, title string, description string")
    got = sorted(r.film_id for r in rental.film_fulltext_search(film, ["thoughtful", "saga"]).collect())
    assert got == [1, 3]


def test_rewards_rejects_zero_thresholds(spark):
    p = spark.createDataFrame([], "customer_id long, amount decimal(5,2), payment_date timestamp")
    with pytest.raises(ValueError):
        rental.rewards_report(p, p, 0, 10.0, dt.date(2026, 7, 1))
    with pytest.raises(ValueError):
        rental.rewards_report(p, p, 3, 0, dt.date(2026, 7, 1))


def test_group_concat_skips_nulls(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, None)], "k int, v string")
    got = {r.k: r.v for r in relational.group_concat(df, ["k"], "v").collect()}
    assert got == {1: "a, b", 2: None}


def test_map_to_columns(spark):
    from sparkwright.functions.scalars import map_to_columns
    df = spark.createDataFrame([({"word": "Cats", "sentence": "0"},), ({},)],
                               "m map<string,string>")
    got = [(r.word, r.sentence) for r in map_to_columns(df, "m", ["word", "sentence"]).collect()]
    assert got == [("Cats", "0"), (None, None)]


def test_rewards_thresholds_are_strict_and_month_is_three_back(spark):
    pay = "customer_id long, amount decimal(5,2), payment_date timestamp"
    april = dt.datetime(2026, 4, 10)
    rows = ([(1, 2.50, april)] * 4                      # exactly 10.00: not above
            + [(2, 2.51, april)] * 4                    # 10.04 over 4 purchases: qualifies
            + [(3, 5.00, april)] * 3                    # exactly 3 purchases: not above
            + [(4, 9.00, dt.datetime(2026, 3, 31, 23, 59))] * 5)  # outside April
    payment = spark.createDataFrame([(c, decimal.Decimal(str(a)), t)
                                     for c, a, t in rows], pay)
    renter = spark.createDataFrame([(c, 1, "A", "B", None) for c in (1, 2, 3, 4)],
                                   "customer_id long, store_id long, first_name string, "
                                   "last_name string, email string")
    got = rental.rewards_report(payment, renter, 3, 10.00, dt.date(2026, 7, 1)).collect()
    assert [(r.customer_id, r.purchases, float(r.amount)) for r in got] == [(2, 4, 10.04)]


def test_customer_balance_parts(spark):
    as_of = dt.datetime(2026, 7, 1)
    renter = spark.createDataFrame([(1,), (2,)], "customer_id long")
    film = spark.createDataFrame([(10, decimal.Decimal("2.99"), 3)],
                                 "film_id long, rental_rate decimal(4,2), rental_duration short")
    inventory = spark.createDataFrame([(100, 10)], "inventory_id long, film_id long")
    rental_rows = [
        (1, dt.datetime(2026, 6, 1, 12), dt.datetime(2026, 6, 6, 11), 100),  # 4 whole days: 1 late
        (1, dt.datetime(2026, 6, 10), None, 100),                          # unreturned: no late fee
        (1, dt.datetime(2026, 7, 2), dt.datetime(2026, 7, 9), 100),        # after the date: ignored
    ]
    rentals = spark.createDataFrame([(c, r, t, i) for c, r, t, i in rental_rows],
                                    "customer_id long, rental_date timestamp, return_date timestamp, "
                                    "inventory_id long")
    payment = spark.createDataFrame([(1, decimal.Decimal("1.00"), dt.datetime(2026, 6, 2))],
                                    "customer_id long, amount decimal(5,2), payment_date timestamp")
    got = {r.customer_id: (float(r.rental_fees), float(r.overdue_fees), float(r.payments),
                           float(r.balance))
           for r in rental.customer_balance(renter, rentals, inventory, film, payment, as_of).collect()}
    assert got == {1: (5.98, 1.0, 1.0, 5.98), 2: (0.0, 0.0, 0.0, 0.0)}
