"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "listen_events", "listen_arrivals", "song_catalog", "film", "actor_credit", "inventory", "store_staff",
    "renter", "rental", "payment", "bike_trips", "bike_stations", "access_lines",
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem", "documents",
]


def data_root(name: str) -> str:
    """A folder of test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (1, round(float(v), 6))
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (5, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (6, str(v))


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(df, con, sql: str, ordered: bool = False, ignore: tuple[str, ...] = ()) -> None:
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duck(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    keep = [i for i, c in enumerate(scols) if c not in ignore]
    a = [tuple(_norm(r[i]) for i in keep) for r in srows]
    b = [tuple(_norm(r[i]) for i in keep) for r in drows]
    if not ordered:
        a, b = sorted(a), sorted(b)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark  {x}\n duckdb {y}"
