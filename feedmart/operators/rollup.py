"""Category-level parent rows whose attributes keep a value only when the group agrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unanimous_rollup(df: DataFrame, keys: list[str], attributes: list[str],
                     count_col: str | None = None) -> DataFrame:
    """One row per ``keys`` group. An attribute keeps its single distinct non-NULL value, else NULL.

    NULLs do not break agreement; values compare exactly. Written as ``min == max`` so the plan is
    one partial aggregate and one shuffle (no ``Expand`` for many distinct counts).
    """
    aggs = [F.when(F.min(a) == F.max(a), F.min(a)).alias(a) for a in attributes]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)
