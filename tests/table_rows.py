"""Comparable rows of Spark and DuckDB results over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal


def canonical(value):
    """A comparable form of one value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        if value != value:
            return None
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else "") for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(canonical(v) for v in r) for r in df.collect()), key=_sort_key)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in ("suppliers", "departments", "contracts", "po_lines", "receipts_qc", "exchange_rates"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    data = sorted((tuple(canonical(v) for v in r) for r in cur.fetchall()), key=_sort_key)
    return cols, data


def assert_same_rows(df, sql: str, tables_dir: str):
    cols, expected = duck_rows(sql, tables_dir)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
