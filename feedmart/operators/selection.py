"""Keep one row per group by an explicit total order.

Implemented as the smallest row (sort key first) in a grouped aggregate rather than ``row_number`` over a
window: the aggregate runs partially before the shuffle, so a hot group (one category or one path
holding a large share of the rows) is reduced on every executor instead of being sorted whole in
one task. Columns that are part of the sort key are carried only there, which halves wide rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class SortKey:
    expr: Column
    descending: bool = False
    nulls_last: bool = True
    name: str | None = None  # of the column, when the key is one as it is


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc(c: Column | str, nulls_last: bool = True) -> SortKey:
    return SortKey(_col(c), False, nulls_last, c if isinstance(c, str) else None)


def desc(c: Column | str, nulls_last: bool = True) -> SortKey:
    """Descending key. Text keys must be ISO dates (``yyyy-MM-dd``) or be ordered ascending."""
    return SortKey(_col(c), True, nulls_last)


def _orderable(df: DataFrame, key: SortKey, i: int) -> list[Column]:
    flag = key.expr.isNull() if key.nulls_last else key.expr.isNotNull()
    value = key.expr
    if key.descending:
        dtype = df.select(key.expr.alias("_k")).schema["_k"].dataType
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                              T.DoubleType, T.DecimalType)):
            value = -value
        elif isinstance(dtype, T.DateType):
            value = -F.unix_date(value)
        elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            value = -F.unix_micros(F.to_timestamp(value))
        elif isinstance(dtype, T.BooleanType):
            value = ~value
        elif isinstance(dtype, T.StringType):
            value = -F.unix_date(F.to_date(value, "yyyy-MM-dd"))
        else:
            raise TypeError(f"cannot order {dtype} descending")
    return [flag.alias(f"_n{i}"), value.alias(f"_v{i}")]


def first_per_group(df: DataFrame, keys: list[str], order: list[SortKey],
                    columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (NULLs equal): the first row in ``order``.

    ``order`` should be a total order over the group's columns; exact ties keep an arbitrary one
    of the tied rows. Returns ``columns`` (default: all columns of ``df``) in that order.
    """
    columns = columns or df.columns
    sort_fields: list[Column] = []
    for i, key in enumerate(order):
        sort_fields.extend(_orderable(df, key, i))
    held = {key.name: f"_v{i}" for i, key in enumerate(order) if key.name and not key.descending}
    payload = [c for c in columns if c not in keys and c not in held]
    row = F.struct(*[F.col(c) for c in payload]) if payload else F.lit(None)
    if any("map<" in df.schema[c].dataType.simpleString() for c in payload):
        first = F.min_by(F.struct(row.alias("_rest"), *sort_fields), F.struct(*sort_fields))  # maps have no order
    else:
        first = F.min(F.struct(*sort_fields, row.alias("_rest")))
    aggregated = df.groupBy(*keys).agg(first.alias("_row"))
    return aggregated.select(*[F.col(c) if c in keys else F.col(f"_row.{held.get(c, f'_rest.{c}')}").alias(c)
                               for c in columns])


def last_per_group(df: DataFrame, keys: list[str], order: list[SortKey],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per group: the last row in ``order`` (the first in the reversed order)."""
    reverse = [SortKey(k.expr, not k.descending, not k.nulls_last, k.name) for k in order]
    return first_per_group(df, keys, reverse, columns)
