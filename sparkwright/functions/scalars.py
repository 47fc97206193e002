"""Column expressions shared by the jobs.

All are built from Spark's native functions, so they run inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def change_case(col: Column | str, mode: str = "lower") -> Column:
    """``lower``, ``upper`` or ``capitalize`` (first character upper, rest lower).

    ``capitalize`` differs from ``initcap``, which capitalises every word.
    """
    c = _c(col)
    if mode == "lower":
        return F.lower(c)
    if mode == "upper":
        return F.upper(c)
    if mode == "capitalize":
        return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
    raise ValueError(f"unknown case mode {mode!r}")


def concat_text(*cols: Column | str) -> Column:
    """Concatenation where any null part makes the result null."""
    return F.concat(*[_c(c) for c in cols])


def whole_number(col: Column | str) -> Column:
    """Text read as a whole number; anything else (including '') is null."""
    return _c(col).try_cast("bigint")


def epoch_ms_to_timestamp(col: Column | str, whole_seconds: bool = False) -> Column:
    """Epoch milliseconds as a timestamp, exact or truncated to whole seconds."""
    c = _c(col)
    if whole_seconds:
        return F.timestamp_seconds(F.floor(c / F.lit(1000)))
    return F.timestamp_millis(c)


WEEKDAY_STYLES = ("sunday1", "sunday0", "monday0", "iso")


def weekday(col: Column | str, style: str = "sunday1") -> Column:
    """Day of week: ``sunday1`` (Sunday=1..Saturday=7), ``sunday0`` (0..6),
    ``monday0`` (Monday=0..Sunday=6) or ``iso`` (Monday=1..Sunday=7)."""
    c = _c(col)
    if style == "sunday1":
        return F.dayofweek(c)
    if style == "sunday0":
        return F.dayofweek(c) - 1
    if style == "monday0":
        return F.weekday(c)
    if style == "iso":
        return F.weekday(c) + 1
    raise ValueError(f"unknown weekday style {style!r}")


def date_parts(col: Column | str, weekday_style: str = "sunday1") -> dict[str, Column]:
    """Hour, day, ISO week, month, quarter, year, weekday and weekend flag."""
    c = _c(col)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "quarter": F.quarter(c),
        "year": F.year(c),
        "weekday": weekday(c, weekday_style),
        "is_weekend": F.dayofweek(c).isin(1, 7),
    }


def date_key(col: Column | str) -> Column:
    """A date as the integer yyyyMMdd (15 February 2026 is 20260215)."""
    return F.date_format(_c(col), "yyyyMMdd").cast("int")


def parse_timestamp(col: Column | str, fmt: str) -> Column:
    """Text to timestamp with a pattern; null when it does not parse."""
    return F.try_to_timestamp(_c(col), F.lit(fmt))


def month_bounds(date: Column | str, months_back: int) -> tuple[Column, Column]:
    """First and last day of the calendar month ``months_back`` before ``date``."""
    shifted = F.add_months(F.to_date(_c(date)), -months_back)
    return F.trunc(shifted, "MM"), F.last_day(shifted)


def overdue_days(start: Column | str, end: Column | str, allowed_days: Column | str) -> Column:
    """Whole elapsed days beyond an allowance, never below 0; null end gives null."""
    elapsed = F.timestamp_diff("DAY", _c(start), _c(end))
    return F.greatest(elapsed - _c(allowed_days), F.lit(0))


def load_time(as_of=None) -> Column:
    """A fixed load time when given, otherwise the current timestamp."""
    return F.lit(as_of) if as_of is not None else F.current_timestamp()


def array_to_text(col: Column | str) -> Column:
    """An array stored as text: ``{a,"b c"}``; elements with a space are quoted."""
    quoted = F.transform(_c(col), lambda e: F.when(e.contains(" "), F.concat(F.lit('"'), e, F.lit('"')))
                         .otherwise(e))
    return F.when(_c(col).isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat(F.lit("{"), F.array_join(quoted, ","), F.lit("}")))


def text_to_array(col: Column | str) -> Column:
    """Inverse of :func:`array_to_text` for unquoted elements: ``{a,b}`` to ``[a, b]``."""
    inner = F.regexp_replace(_c(col), r"^\{|\}$", "")
    return F.when(_c(col).isNull(), F.lit(None)) \
        .when(inner == "", F.array().cast("array<string>")) \
        .otherwise(F.transform(F.split(inner, ","), lambda e: F.regexp_replace(e, '^"|"$', "")))


def regex_groups(col: Column | str, pattern: str, names: Sequence[str]) -> dict[str, Column]:
    """Named fields from capture groups; every field is null when the text does not match."""
    c = _c(col)
    ok = c.rlike(pattern)
    return {n: F.when(ok, F.regexp_extract(c, pattern, i + 1)) for i, n in enumerate(names)}


def letter_digit_tokens(col: Column | str) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased, as an array."""
    return F.transform(F.regexp_extract_all(_c(col), F.lit(r"[\p{L}\p{N}]+"), 0), lambda t: F.lower(t))


def map_to_columns(df: DataFrame, col: str, keys: Sequence[str], prefix: str = "") -> DataFrame:
    """One column per listed map key (null where the key is absent)."""
    return df.withColumns({f"{prefix}{k}": F.try_element_at(F.col(col), F.lit(k)) for k in keys})
