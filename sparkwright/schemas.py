"""Explicit schemas of the raw inputs, in the sources' own field spelling.

Jobs read with these instead of inferring, so a wrong-case or missing field
is caught by the schema check rather than read silently as null.
"""

from pyspark.sql import types as T

LISTEN_EVENTS = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

SONG_CATALOG = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("num_songs", T.LongType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.LongType()),
])

BIKE_TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("bikeid", T.IntegerType()),
    T.StructField("tripduration", T.DecimalType(16, 2)),
    T.StructField("from_station_id", T.LongType()),
    T.StructField("from_station_name", T.StringType()),
    T.StructField("to_station_id", T.LongType()),
    T.StructField("to_station_name", T.StringType()),
    T.StructField("usertype", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthyear", T.IntegerType()),
])

BIKE_STATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("dpcapacity", T.IntegerType()),
    T.StructField("online_date", T.TimestampType()),
])

PAYMENT = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("staff_id", T.LongType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("amount", T.DecimalType(5, 2)),
    T.StructField("payment_date", T.TimestampType()),
])
