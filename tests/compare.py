"""Row-set comparison of Spark results with DuckDB results."""

import datetime as dt
import math

import duckdb

from venuescope.sources.tables import SCHEMAS


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df, cols, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def norm_rows(rows, idx, digits=6):
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in rows), key=repr)


def assert_same(spark_df, base_dir, sql, digits=6, max_show=5):
    cols, drows = duck(base_dir, sql)
    scols = spark_df.columns
    common = [c for c in scols if c in cols]
    assert set(scols) == set(cols), f"columns differ: spark {scols} sql {cols}"
    got = rows_of(spark_df, common, digits)
    exp = norm_rows(drows, [cols.index(c) for c in common], digits)
    if got != exp:
        gs, es = set(got), set(exp)
        only_g = [r for r in got if r not in es][:max_show]
        only_e = [r for r in exp if r not in gs][:max_show]
        raise AssertionError(
            f"{len(got)} spark rows vs {len(exp)} sql rows; columns {common}\nonly spark: {only_g}\nonly sql: {only_e}"
        )
