"""Small helpers shared by the tests."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain_rows(df: DataFrame) -> list[tuple]:
    """Rows with timestamps as epoch microseconds and floats rounded, sorted."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]
    return sorted(rows, key=repr)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(con, sql: str, columns: list[str], ts_columns: set[str]) -> list[tuple]:
    sel = ", ".join(f"epoch_us({c})" if c in ts_columns else c for c in columns)
    rows = [tuple(_norm(v) for v in r) for r in con.execute(f"SELECT {sel} FROM ({sql})").fetchall()]
    return sorted(rows, key=repr)


def duck_with_tables(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM '{folder}/{f}'")
    return con
