"""Row-multiset comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("feed_docs", "article_pages", "news_messages", "article_store", "index_docs", "landing_lines",
          "category_lexicon", "stop_terms", "search_requests", "result_log", "archive_runs",
          "archive_run_lines", "sync_runs")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    """True when both sides hold the same rows (column order as in the Spark result)."""
    cols = spark_df.columns
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    if sorted(names) != sorted(cols):
        return False, f"columns differ: spark {cols} duckdb {names}"
    idx = [names.index(c) for c in cols]
    want = normalise([tuple(r[i] for i in idx) for r in rows], digits)
    if got == want:
        return True, f"{len(got)} rows"
    gs, ws = set(got), set(want)
    only_g = [r for r in got if r not in ws][:3]
    only_w = [r for r in want if r not in gs][:3]
    return False, (f"spark {len(got)} rows, duckdb {len(want)} rows; "
                   f"only spark: {str(only_g)[:700]}; only duckdb: {str(only_w)[:700]}")
