"""Web-server access lines: parse at read time, then count.

Each raw line is matched once against the Common Log Format pattern with
native regular-expression functions; lines that do not match are kept,
flagged and counted rather than dropped. Reports project only the fields
they use, so the optimizer drops the other extractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.scans import max_before, running_total

# Common Log Format: host ident user [time offset] "method path protocol" status size.
ACCESS_LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)'
ACCESS_LOG_FIELDS = ["host", "client_identd", "user_id", "date_time", "method", "endpoint",
                     "protocol", "response_code", "size"]
# Time stamp layout inside the brackets, English month names.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"


# Two line feeds never occur inside a field: every field but the time stamp
# is free of whitespace, and the time stamp holds exactly one blank.
_SEP = "\n\n"


def parse_access_log(lines: DataFrame, col: str = "value") -> DataFrame:
    """Typed fields per line; ``is_valid`` is false and every field null for
    lines that do not match. ``local_time`` ignores the offset; ``ts`` is the
    UTC instant.

    The pattern runs once per line: one replacement rewrites a matching line
    as its nine groups joined by a separator, which is then split.
    """
    whole = "(?s)" + ACCESS_LOG_PATTERN + ".*"
    joined = F.regexp_replace(F.col(col), whole, _SEP.join(f"${i}" for i in range(1, 10)))
    # The match runs inside a one-element explode: filters on the parsed
    # fields cannot be pushed below a generator, so the optimizer does not
    # copy the pattern into them and each line is matched once.
    matched = lines.select(F.explode(F.array(F.struct(
        F.col(col).alias("value"), joined.alias("_joined")))).alias("_m")) \
        .select("_m.value", "_m._joined")
    ok = F.coalesce(F.col("_joined") != F.col("value"), F.lit(False))
    # A matching line changes under the replacement; its fields are split
    # once into an array (null for other lines) that the columns below index.
    parsed = matched.select("value", ok.alias("is_valid"),
                            F.when(ok, F.split("_joined", _SEP, -1)).alias("_parts"))
    g = {n: F.element_at("_parts", i + 1) for i, n in enumerate(ACCESS_LOG_FIELDS)}
    size = g["size"]
    content_size = (F.when(size == "-", F.lit(0).cast("bigint"))
                    .when(size.rlike(r"^[0-9]+$"), size.try_cast("bigint")))
    stamp = F.regexp_extract(g["date_time"], r"^([\w:/]+)\s", 1)
    offset = F.regexp_extract(g["date_time"], r"[+\-]\d{4}$", 0)
    fields = parsed.select(
        "value", *[g[n].alias(n) for n in ACCESS_LOG_FIELDS[:7]],
        g["response_code"].cast("int").alias("response_code"),
        content_size.alias("content_size"),
        F.try_to_timestamp(stamp, F.lit(LOG_TIME_FORMAT)).alias("local_time"),
        offset.alias("_offset"), "is_valid")
    o = F.col("_offset")
    sign = F.when(F.substring(o, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_s = sign * (F.substring(o, 2, 2).cast("int") * 3600
                       + F.substring(o, 4, 2).cast("int") * 60)
    ts = F.timestamp_seconds(F.unix_seconds("local_time") - offset_s)
    return fields.select("value", *ACCESS_LOG_FIELDS[:7], "response_code", "content_size",
                         "local_time", ts.alias("ts"), "is_valid")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """The lines that did not parse, for inspection."""
    return parsed.filter(~F.col("is_valid")).select("value")


def keep_invalid_lines(parsed: DataFrame, location: str) -> int:
    """Write the lines that did not parse to ``location`` and return
    how many there were (counted from the written files)."""
    invalid_lines(parsed).write.mode("overwrite").parquet(location)
    return parsed.sparkSession.read.parquet(location).count()


def invalid_line_counts(parsed: DataFrame) -> DataFrame:
    """Each line that did not parse, with its number of occurrences."""
    return (parsed.filter(~F.col("is_valid")).groupBy("value")
            .agg(F.count(F.lit(1)).alias("lines")))


def top_hosts(parsed: DataFrame, k: int = 10) -> DataFrame:
    return (parsed.filter(F.col("is_valid")).groupBy("host")
            .agg(F.count(F.lit(1)).alias("requests"))
            .orderBy(F.desc("requests"), F.asc("host")).limit(k))


def top_endpoints(parsed: DataFrame, k: int = 10) -> DataFrame:
    return (parsed.filter(F.col("is_valid")).groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("requests"))
            .orderBy(F.desc("requests"), F.asc("endpoint")).limit(k))


def largest_responses(parsed: DataFrame, k: int = 10) -> DataFrame:
    return (parsed.filter(F.col("is_valid") & F.col("content_size").isNotNull())
            .orderBy(F.desc("content_size"), F.asc("ts"), F.asc("value")).limit(k)
            .select("host", "endpoint", "content_size", "ts"))


def host_visits(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each host's visits: runs of requests with at most ``gap_minutes`` from
    one to the next, with their length, errors and bytes. A host with a tenth
    of all requests is spread over hours."""
    hour = F.floor(F.unix_seconds("ts") / 3600)
    requests = parsed.where("is_valid and ts is not null").select(
        "host", "ts", "response_code", "content_size")
    seen = max_before(requests, ["host"], ["ts"], F.col("ts"), hour, "last")
    starts = F.col("last").isNull() | (
        F.unix_micros("ts") - F.unix_micros("last") > gap_minutes * 60_000_000)
    numbered = running_total(seen, ["host"], ["ts"], starts.cast("bigint"), hour, "visit")
    return numbered.groupBy("host", "visit").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.count("*").alias("requests"), F.count_if(F.col("response_code") >= 400).alias("errors"),
        F.coalesce(F.sum("content_size"), F.lit(0)).alias("bytes"))
