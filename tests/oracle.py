"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral_value() or True else str(v))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v).normalize()))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", str(v))


def norm_rows(rows, json_cols=()):
    out = []
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            if i in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return Counter(out)


def assert_same(spark_df, folder: str, sql: str, json_cols=(), check_columns=True):
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck(folder, sql)
    if check_columns:
        assert s_cols == d_cols, (s_cols, d_cols)
    idx = tuple(s_cols.index(c) for c in json_cols)
    a, b = norm_rows(s_rows, idx), norm_rows(d_rows, idx)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(f"rows differ: spark {len(s_rows)} vs duckdb {len(d_rows)}\nonly spark: {only_s}\nonly duckdb: {only_d}")
