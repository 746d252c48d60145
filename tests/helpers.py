"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("player_rows", "country_continents", "salary_updates", "player_deliveries")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def normalized(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, normalized(rel.fetchall())


def assert_matches_sql(df, sql: str, folder: str):
    columns, expected = duck_rows(sql, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
