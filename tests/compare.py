"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

VIEW_TABLES = ("claim_payments", "claim_reopenings", "claim_openings", "claim_closures",
               "extract_files", "workbook_cells")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VIEW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", str(v.quantize(Decimal("0.01"))) if v == v.to_integral_value() or v.as_tuple().exponent >= -2
                else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("d", str(Decimal(v).quantize(Decimal("0.01"))))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the two results hold the same rows, else a short description."""
    names, theirs = duckdb_rows(tables_dir, sql)
    if names != spark_df.columns:
        return f"columns differ: {spark_df.columns} vs {names}"
    mine = normalized([tuple(r) for r in spark_df.collect()])
    ref = normalized(theirs)
    if mine == ref:
        return None
    a, b = set(mine), set(ref)
    only_mine = [r for r in mine if r not in b][:limit]
    only_ref = [r for r in ref if r not in a][:limit]
    return f"{len(mine)} vs {len(ref)} rows; only spark: {only_mine}; only reference: {only_ref}"
