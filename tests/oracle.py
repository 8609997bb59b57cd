"""Compare a Spark job's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["parcel_transactions", "parcel_attributes", "scoring_roster"]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normal(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if hasattr(v, "item"):
        return normal(v.item())
    return v


def canon(rows) -> list[tuple]:
    out = [tuple(normal(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, sql: str, root: str) -> list[str]:
    """Return a list of differences; empty when the results agree."""
    problems = []
    names, expected = duckdb_rows(sql, root)
    if [n.lower() for n in names] != [n.lower() for n in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} sql {names}")
        return problems
    got = canon([tuple(r) for r in spark_df.collect()])
    want = canon(expected)
    if len(got) != len(want):
        problems.append(f"row count spark {len(got)} sql {len(want)}")
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:3]
    extra = [r for r in got if r not in want_set][:3]
    if missing or extra:
        problems.append(f"rows only in sql: {missing}\nrows only in spark: {extra}")
    return problems
