"""Compare a Spark job with the SQL of its expected result, run by DuckDB over the same Parquet files."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("t_user", "t_loan", "t_click", "t_order", "t_loan_sum")


DUCK_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "DATE": "date",
                 "TIMESTAMP": "timestamp_ntz", "VARCHAR": "string", "INTEGER[]": "array<int>", "DOUBLE[]": "array<double>"}


def _connect(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    return _connect(data_dir).execute(sql).df()


def sql_types(sql: str, data_dir: str) -> list:
    rel = _connect(data_dir).sql(sql)
    return [DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]


def _norm(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(map(_norm, v))
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6)) for v in row)


def rows_of(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def assert_same(spark_df, sql: str, data_dir: str, rel=1e-9, abs_tol=1e-6):
    expected = run_sql(sql, data_dir)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    spark_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    assert spark_types == sql_types(sql, data_dir), list(zip(cols, spark_types, sql_types(sql, data_dir)))
    g, e = rows_of(got, cols), rows_of(expected, cols)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (i, c, x, y)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (i, c, x, y, a, b)
            else:
                assert x == y, (i, c, x, y, a, b)
