"""Bike-share trip exports: station traffic, rider cohorts, per-bike facts,
and the loads that keep the trips and stations tables current.

Trips grow with time; stations are reference data. Exports can contain a
month twice, so loads merge on ``trip_id`` or replace whole months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright import schemas
from sparkwright.operators import quality
from sparkwright.operators.loads import merge_by_key, publish, replace_partitions
from sparkwright.operators.scans import max_before


def station_traffic(trips: DataFrame, window: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Departures and arrivals per origin (id, name); a station needs both.
    With ``window``, only origins of trips ending in ``[lo, hi)`` appear,
    while the counts still cover every trip."""
    departures = trips.groupBy(F.col("from_station_id").alias("station_id")) \
        .agg(F.count(F.lit(1)).alias("num_departures"))
    arrivals = trips.groupBy(F.col("to_station_id").alias("station_id")) \
        .agg(F.count(F.lit(1)).alias("num_arrivals"))
    origins = trips
    if window is not None:
        lo, hi = window
        origins = trips.filter((F.col("end_time") >= F.lit(lo).cast("timestamp"))
                               & (F.col("end_time") < F.lit(hi).cast("timestamp")))
    pairs = origins.select(F.col("from_station_id").alias("station_id"),
                           F.col("from_station_name").alias("station_name")).distinct()
    return (pairs.join(departures, "station_id").join(arrivals, "station_id")
            .select("station_id", "station_name", "num_departures", "num_arrivals"))


def cohort_filters(older_max: int = 1945, younger_min: int = 2000) -> dict[str, Column]:
    b = F.col("birthyear")
    return {"older": (b > 0) & (b <= older_max), "younger": b > younger_min}


def rider_cohorts(trips: DataFrame, older_max: int = 1945, younger_min: int = 2000) -> DataFrame:
    """Trip counts and the extreme birth year of the older and younger
    cohorts, from one aggregation over the trips."""
    f = cohort_filters(older_max, younger_min)
    one = trips.agg(
        F.count_if(f["older"]).alias("older_trips"),
        F.min(F.when(f["older"], F.col("birthyear"))).alias("older_year"),
        F.count_if(f["younger"]).alias("younger_trips"),
        F.max(F.when(f["younger"], F.col("birthyear"))).alias("younger_year"))
    rows = F.array(
        F.struct(F.lit("older").alias("cohort"), F.col("older_trips").alias("trips"),
                 F.col("older_year").alias("birth_year")),
        F.struct(F.lit("younger").alias("cohort"), F.col("younger_trips").alias("trips"),
                 F.col("younger_year").alias("birth_year")))
    return one.select(F.explode(rows).alias("_r")).select("_r.*")


def write_cohorts(trips: DataFrame, location: str, older_max: int = 1945,
                  younger_min: int = 2000) -> dict[str, str]:
    """Replace one table of trips per cohort."""
    out = {}
    for name, cond in cohort_filters(older_max, younger_min).items():
        out[name] = f"{location.rstrip('/')}/{name}_riders"
        trips.filter(cond).write.mode("overwrite").parquet(out[name])
    return out


def rides_per_bike(trips: DataFrame) -> DataFrame:
    return trips.groupBy("bikeid").agg(F.count(F.lit(1)).alias("rides"))


def stations_per_city(stations: DataFrame) -> DataFrame:
    return stations.groupBy("city").agg(F.count(F.lit(1)).alias("stations"))


def calculate_facts(df: DataFrame, fact_column: str, groupby_column: str) -> DataFrame:
    """``max_<fact>``, ``min_<fact>`` and ``average_<fact>`` per group."""
    c = F.col(fact_column)
    return df.groupBy(groupby_column).agg(
        F.max(c).alias(f"max_{fact_column}"), F.min(c).alias(f"min_{fact_column}"),
        F.avg(c).cast("double").alias(f"average_{fact_column}"))


def trip_duration_facts(trips: DataFrame) -> DataFrame:
    return calculate_facts(trips, "tripduration", "bikeid")


# Loads ------------------------------------------------------------------------

TRIP_PARTITION = "start_month"


def merge_trips(batch: DataFrame, table: str, location: str) -> DataFrame:
    """Merge a trip export into the catalogue table ``table``, keyed by
    ``trip_id`` and partitioned by the month a trip starts in. Before readers see
    the merge, the table must have rows and no trip twice."""
    def checks(written: DataFrame) -> None:
        quality.assert_passed(quality.table_presence({"trips": written}))
        quality.assert_passed(quality.check_unique(written, "trips", ["trip_id"]))
    rows = batch.select(*schemas.BIKE_TRIPS.fieldNames()) \
        .withColumn(TRIP_PARTITION, F.coalesce(F.date_format("start_time", "yyyy-MM"), F.lit("none")))
    merged = merge_by_key(rows, table, location, ["trip_id"], TRIP_PARTITION, checks)
    return merged.select(*schemas.BIKE_TRIPS.fieldNames())


def months_between(first: str, last: str) -> list[tuple[int, int]]:
    """Calendar months from ``first`` to ``last`` inclusive, as 'yyyy-MM'."""
    y, m = map(int, first.split("-"))
    y2, m2 = map(int, last.split("-"))
    out = []
    while (y, m) <= (y2, m2):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


#: What a backfill has loaded; ``finished`` once no month of the run is missing.
LEDGER = "run int, asked string, year int, month int, finished boolean"


class EmptyMonth(RuntimeError):
    pass


def backfill_months(spark: SparkSession,
                    load: Callable[[Sequence[tuple[int, int]]], DataFrame],
                    months: Sequence[tuple[int, int]], table: str, ledger: str) -> list[tuple[int, int]]:
    """Load months into ``table`` partitioned by year and month, replacing
    only the partitions being loaded. ``load(months)`` returns those months'
    rows with ``year`` and ``month`` columns, in one read.

    A month without rows fails after the other months are loaded. ``ledger``
    notes what a run has loaded, so that asking for the same months again
    after a failure redoes only what is missing. Once a run has loaded all its
    months, asking again loads all of them anew, corrections included. Returns
    the months loaded by this call."""
    asked = ",".join(f"{y}-{m:02d}" for y, m in months)
    try:
        notes = spark.read.schema(LEDGER).parquet(ledger).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        notes = []
    run = max((r.run for r in notes), default=0)
    last = [r for r in notes if r.run == run]
    if not last or last[0].asked != asked or any(r.finished for r in last):
        run, last = run + 1, []
    done = {(r.year, r.month) for r in last}
    todo = [ym for ym in months if ym not in done]
    rows = load(todo)
    # Counted in the load itself: an older load's rows may still be in the table.
    filled = {(r.year, r.month) for r in rows.select("year", "month").distinct().collect()}
    replace_partitions(rows, table, ["year", "month"])
    loaded = [ym for ym in todo if ym in filled]
    empty = [ym for ym in todo if ym not in loaded]
    if loaded:
        spark.createDataFrame([(run, asked, *ym, not empty) for ym in loaded], LEDGER) \
            .coalesce(1).write.mode("append").parquet(ledger)
    if empty:
        raise EmptyMonth("no trips for " + ", ".join(f"{y}-{m:02d}" for y, m in empty))
    return loaded


def trips_in_months(trips: DataFrame, months: Sequence[tuple[int, int]]) -> DataFrame:
    """Trips starting in any of ``months``, with their year and month; the
    bounds of the range reach the scan as pushed-down filters."""
    first, last = min(months), max(months)
    lo = dt.datetime(first[0], first[1], 1)
    hi = dt.datetime(last[0] + (last[1] == 12), last[1] % 12 + 1, 1)
    rows = (trips.filter((F.col("start_time") >= F.lit(lo).cast("timestamp"))
                         & (F.col("start_time") < F.lit(hi).cast("timestamp")))
            .withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time")))
    return rows.filter(_month_code().isin(*[y * 100 + m for y, m in months]))


def _month_code() -> Column:
    return F.col("year") * 100 + F.col("month")


def checked_station_load(stations: DataFrame, table: str, location: str) -> DataFrame:
    """Load stations into a new folder, check that rows are present and that id
    and name are filled, and publish only then; raises on failure."""
    def checks(written: DataFrame) -> None:
        quality.assert_passed(quality.table_presence({"stations": written}))
        quality.assert_passed(quality.check_not_null(written, "stations", ["id", "name"]))
    return publish(stations.select(*schemas.BIKE_STATIONS.fieldNames()), table, location, checks)


def station_daily_balance(trips: DataFrame) -> DataFrame:
    """Per station and day: departures (by start day), arrivals (by end day)
    and arrivals minus departures, for planning bike redistribution.

    Both sides become signed rows of one union and one aggregation, so no
    outer join is needed.
    """
    dep = trips.select(F.col("from_station_id").alias("station_id"),
                       F.to_date("start_time").alias("day"),
                       F.lit(1).alias("d"), F.lit(0).alias("a"))
    arr = trips.select(F.col("to_station_id").alias("station_id"),
                       F.to_date("end_time").alias("day"),
                       F.lit(0).alias("d"), F.lit(1).alias("a"))
    return (dep.unionByName(arr).groupBy("station_id", "day")
            .agg(F.sum("d").cast("bigint").alias("departures"),
                 F.sum("a").cast("bigint").alias("arrivals"))
            .withColumn("balance", F.col("arrivals") - F.col("departures")))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Trips that start elsewhere than the bike's last trip ended: the bike was
    moved in between. Copies of a trip count once."""
    columns = ["trip_id", "bikeid", "start_time", "end_time", "from_station_id", "to_station_id"]
    distinct = trips.select(*columns).dropDuplicates(["trip_id"])
    last = F.struct("start_time", "trip_id", "to_station_id", "end_time")
    seen = max_before(distinct, ["bikeid"], ["start_time", "trip_id"], last,
                      F.to_date("start_time"), "last")
    return seen.where("from_station_id <> last.to_station_id").select(
        "trip_id", "bikeid", F.col("last.trip_id").alias("previous_trip_id"),
        F.col("last.to_station_id").alias("moved_from"),
        F.col("from_station_id").alias("moved_to"),
        F.col("last.end_time").alias("last_seen"), F.col("start_time").alias("next_seen"))
