"""Bike-share jobs over a folder of tables, each taking ``(spark, root)``.

These entries use the window of 14 to 16 June 2026 for the traffic window
and the calendar year 2026 for the monthly backfill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from sparkwright import schemas
from sparkwright.plans import trips as K
from sparkwright.session import fresh_location, table_name
from sparkwright.sources.tables import read_table

TRAFFIC_WINDOW = (dt.datetime(2026, 6, 14), dt.datetime(2026, 6, 16))
BACKFILL_RANGE = ("2026-01", "2026-12")


def _trips(spark, root):
    return read_table(spark, root, "bike_trips", schemas.BIKE_TRIPS)


def _stations(spark, root):
    return read_table(spark, root, "bike_stations", schemas.BIKE_STATIONS)


def station_traffic(spark, root):
    return K.station_traffic(_trips(spark, root))


_TRAFFIC_CTE = """
d AS (SELECT from_station_id AS station_id, COUNT(*) AS num_departures FROM bike_trips GROUP BY 1),
a AS (SELECT to_station_id AS station_id, COUNT(*) AS num_arrivals FROM bike_trips GROUP BY 1)
"""

STATION_TRAFFIC_SQL = "WITH " + _TRAFFIC_CTE + """,
p AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name
      FROM bike_trips)
SELECT p.station_id, p.station_name, d.num_departures, a.num_arrivals
FROM p JOIN d ON d.station_id = p.station_id JOIN a ON a.station_id = p.station_id
"""


def station_traffic_window(spark, root):
    return K.station_traffic(_trips(spark, root), TRAFFIC_WINDOW)


STATION_TRAFFIC_WINDOW_SQL = "WITH " + _TRAFFIC_CTE + """,
p AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name
      FROM bike_trips
      WHERE end_time >= TIMESTAMP '2026-06-14 00:00:00' AND end_time < TIMESTAMP '2026-06-16 00:00:00')
SELECT p.station_id, p.station_name, d.num_departures, a.num_arrivals
FROM p JOIN d ON d.station_id = p.station_id JOIN a ON a.station_id = p.station_id
"""


def rider_cohorts(spark, root):
    """Write each cohort's trips as its own table and return the summary."""
    trips = _trips(spark, root)
    K.write_cohorts(trips, fresh_location(spark, "rider_cohorts"))
    return K.rider_cohorts(trips)


RIDER_COHORTS_SQL = """
SELECT 'older' AS cohort, COUNT(*) AS trips, MIN(birthyear) AS birth_year FROM bike_trips
WHERE birthyear > 0 AND birthyear <= 1945
UNION ALL
SELECT 'younger', COUNT(*), MAX(birthyear) FROM bike_trips WHERE birthyear > 2000
"""


def rides_per_bike(spark, root):
    return K.rides_per_bike(_trips(spark, root))


RIDES_PER_BIKE_SQL = "SELECT bikeid, COUNT(*) AS rides FROM bike_trips GROUP BY bikeid"


def stations_per_city(spark, root):
    return K.stations_per_city(_stations(spark, root))


STATIONS_PER_CITY_SQL = "SELECT city, COUNT(*) AS stations FROM bike_stations GROUP BY city"


def trip_duration_facts(spark, root):
    """Replace the derived per-bike table and return it as written."""
    out = fresh_location(spark, "trip_duration_facts")
    K.trip_duration_facts(_trips(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


TRIP_DURATION_FACTS_SQL = """
SELECT bikeid, MAX(tripduration) AS max_tripduration, MIN(tripduration) AS min_tripduration,
  CAST(AVG(tripduration) AS DOUBLE) AS average_tripduration
FROM bike_trips GROUP BY bikeid
"""


def trips_merge_by_key(spark, root):
    """Merge the export into a fresh keyed trips table, then merge it again:
    the second merge must not change the rows."""
    location, trips = fresh_location(spark, "trips_merge_by_key"), _trips(spark, root)
    K.merge_trips(trips, table_name(location), location)
    return K.merge_trips(trips, table_name(location), location)


TRIPS_MERGE_BY_KEY_SQL = """
SELECT DISTINCT ON (trip_id) * FROM bike_trips
"""


def trip_monthly_backfill(spark, root):
    """Load every month of 2026 into a table partitioned by year and month."""
    out = fresh_location(spark, "trip_monthly_backfill")
    trips = _trips(spark, root)
    months = K.months_between(*BACKFILL_RANGE)
    K.backfill_months(spark, lambda ms: K.trips_in_months(trips, ms), months,
                      f"{out}/trips", f"{out}/_loaded")
    schema = T.StructType(schemas.BIKE_TRIPS.fields + [T.StructField("year", T.IntegerType()),
                                                       T.StructField("month", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{out}/trips")


TRIP_MONTHLY_BACKFILL_SQL = """
SELECT *, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month
FROM bike_trips WHERE start_time >= TIMESTAMP '2026-01-01' AND start_time < TIMESTAMP '2027-01-01'
"""


def station_checked_load(spark, root):
    """Load, check and publish the stations table; return the published rows."""
    location = fresh_location(spark, "station_checked_load")
    return K.checked_station_load(_stations(spark, root), table_name(location), location)


STATION_CHECKED_LOAD_SQL = "SELECT * FROM bike_stations"


def station_daily_balance(spark, root):
    return K.station_daily_balance(_trips(spark, root))


STATION_DAILY_BALANCE_SQL = """
WITH r AS (
  SELECT from_station_id AS station_id, CAST(start_time AS DATE) AS day, 1 AS d, 0 AS a
  FROM bike_trips
  UNION ALL
  SELECT to_station_id, CAST(end_time AS DATE), 0, 1 FROM bike_trips)
SELECT station_id, day, CAST(SUM(d) AS BIGINT) AS departures, CAST(SUM(a) AS BIGINT) AS arrivals,
  CAST(SUM(a) - SUM(d) AS BIGINT) AS balance
FROM r GROUP BY station_id, day
"""


def bike_relocations(spark, root):
    return K.bike_relocations(_trips(spark, root))


BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
p AS (SELECT *, lag(trip_id) OVER w AS previous_trip_id, lag(to_station_id) OVER w AS moved_from,
        lag(end_time) OVER w AS last_seen
      FROM t WINDOW w AS (PARTITION BY bikeid ORDER BY start_time, trip_id))
SELECT trip_id, bikeid, previous_trip_id, moved_from, from_station_id AS moved_to, last_seen,
  start_time AS next_seen
FROM p WHERE from_station_id <> moved_from
"""
