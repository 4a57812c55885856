import math
import os

import duckdb

from reviewdesk.sources.schemas import SCHEMAS


def duck(folder):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, list):
        return tuple(norm_value(x) for x in v)
    return v


def rows_of(df):
    return [tuple(norm_value(x) for x in r) for r in df.collect()]


def sql_rows(con, sql, columns):
    cols = ", ".join('"' + c + '"' for c in columns)
    return [tuple(norm_value(x) for x in r) for r in con.sql(f"SELECT {cols} FROM ({sql})").fetchall()]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_bag(a, b):
    return sorted(a, key=sort_key) == sorted(b, key=sort_key)
