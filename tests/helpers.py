"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import math

import pyarrow as pa


def arrow_rows(table: pa.Table) -> list[tuple]:
    """Rows of an Arrow table as tuples; timestamps as epoch microseconds, NaN as a marker."""
    columns = []
    for i, field in enumerate(table.schema):
        col = table.column(i)
        if pa.types.is_timestamp(field.type):
            col = col.cast(pa.timestamp("us")).cast(pa.int64())
        columns.append(col.to_pylist())
    out = []
    for row in zip(*columns):
        out.append(tuple(_norm(v) for v in row))
    return out


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) + 0.0
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    """Equal as multisets of rows."""
    return sorted(left, key=_key) == sorted(right, key=_key)


def df_rows(df) -> list[tuple]:
    return arrow_rows(df.toArrow())
