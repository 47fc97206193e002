"""Counts that describe a text's quality, as native column expressions.

Nothing here leaves the JVM: texts are split once, and every count comes from
that array or from one pass of a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8


def let(value: Column, body) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words stand in windows of ``window`` words that occur twice or
    more, first occurrences included.

    Windows are compared by a 64-bit hash. Texts without a repeated window,
    nearly all, stop at a count of distinct hashes; the others sort them.
    """
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s) - 1),
                              lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
            return F.array_sort(F.array_distinct(F.flatten(F.filter(same, lambda p: p.isNotNull()))))

        def width(p: Column) -> Column:
            steps = F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1),
                               lambda a, b: F.least(b - a, F.lit(window)))
            return F.aggregate(steps, F.lit(window), lambda total, x: total + x)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(placed, starts), width))

    def hashed(w: Column) -> Column:
        each = F.transform(w, lambda x: F.xxhash64(x))
        return let(each, lambda h: F.transform(
            F.sequence(F.lit(1), F.size(h) - (window - 1)),
            lambda i: F.xxhash64(F.slice(h, i, F.lit(window)))))

    return F.when(F.size(words) <= window, F.lit(0)).otherwise(let(hashed(words), covered))


def stutters(words: Column) -> Column:
    """How many words equal the word before them."""
    pairs = F.zip_with(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), words,
                       lambda a, b: a == b)
    return F.size(F.filter(pairs, lambda same: same))


def add_text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and
    ``n_stutters``, the words that equal the word before them.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters
    of ``SYMBOLS``, ``n_dup_lines`` the lines with a word that equal an earlier
    line, ``n_repeat_words`` as in ``repeated_words``. A null text has zeros.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    with_words = docs.withColumn("_words", words_of(F.col(text)))
    return with_words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_stutters": stutters(F.col("_words")).cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
    }).drop("_words")
