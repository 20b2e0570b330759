"""Compare a Spark job's result with the DuckDB SQL that states it, as multisets."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from campflow.plans import sql as job_sql

INPUTS = ["reservations", "zip_points", "osm_lines", "study_area"]


def duckdb_result(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of the job's SQL over the tables in ``data_dir``."""
    con = duckdb.connect()
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(job_sql.load(name))
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row: tuple) -> str:
    return repr(tuple((0, "") if v is None else (1, round(v, 1)) if isinstance(v, float)
                      else (1, str(v)) for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(spark_df, want: tuple[list[str], list[tuple]]) -> list[str]:
    """Differences between a Spark DataFrame and the SQL result (empty when equal)."""
    columns, want_rows = want
    if spark_df.columns != columns:
        return [f"columns {spark_df.columns} != {columns}"]
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in want_rows), key=_sort_key)
    problems = [] if len(got) == len(exp) else [f"rows {len(got)} != {len(exp)}"]
    for a, b in zip(got, exp):
        if len(problems) > 5:
            break
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
    return problems
