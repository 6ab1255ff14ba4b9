"""Surrogate keys, date keys and the sentinel values of the model.

Surrogate keys are the lower-case hex MD5 of the parts cast to text and
concatenated. The model's recipe uses no separator, so ``('1', '23')`` and
``('12', '3')`` give the same key; ``sep`` is offered for new models. With
``null_token=None`` a NULL part makes the key NULL, as plain concatenation
does; a token such as ``'NA'`` stands in for NULL parts instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel dates of versioned dimensions: initial versions start on WORLD_START
# and open versions end on OPEN_END.
WORLD_START = dt.date(1900, 1, 1)
OPEN_END = dt.date(9999, 12, 31)

# Default range of the calendar dimension, both ends included.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Key of the unknown member that absorbs failed lookups.
UNKNOWN_KEY = "NA"


def as_key_text(col: Column | str) -> Column:
    """Text form of a value as the key recipe prints it.

    Integers print as plain decimals, timestamps as ``yyyy-MM-dd HH:mm:ss``
    (fractional seconds only when present) and dates as ``yyyy-MM-dd``; this
    is Spark's own cast to string, which prints these types the same way SQL
    engines commonly do. Text is taken byte for byte.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def surrogate_key(cols: list[Column | str], sep: str = "", null_token: str | None = None) -> Column:
    """MD5 hex of ``cols`` cast to text and concatenated in order."""
    parts = [as_key_text(c) for c in cols]
    if null_token is not None:
        parts = [F.coalesce(p, F.lit(null_token)) for p in parts]
    joined = F.concat_ws(sep, *parts) if (sep and null_token is not None) else _concat(parts, sep)
    return F.md5(joined)


def surrogate_key_sql(cols: list[str], null_token: str | None = None) -> str:
    """The same key as a SQL expression over named columns."""
    parts = [f"CAST({c} AS STRING)" for c in cols]
    if null_token is not None:
        parts = [f"coalesce({p}, '{null_token}')" for p in parts]
    return f"md5(concat({', '.join(parts)}))"


def _concat(parts: list[Column], sep: str) -> Column:
    if not sep:
        return F.concat(*parts)
    interleaved: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            interleaved.append(F.lit(sep))
        interleaved.append(p)
    return F.concat(*interleaved)


def date_key(col: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date or timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(F.to_date(c), "yyyyMMdd").cast("int")


def differs(a: Column, b: Column) -> Column:
    """Null-safe difference: NULL equals NULL and differs from any value."""
    return ~a.eqNullSafe(b)
