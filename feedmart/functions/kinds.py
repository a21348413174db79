"""File kinds and the aliases that mark a contract's dimension names.

A dimension name is free text (``PROD_HIER``, ``market``, ``FACT_SALES``...). It belongs to a kind
when it contains one of the kind's aliases as a case-sensitive substring, so ``Product`` or
``MARKET`` match nothing. A name may match several kinds or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four file kinds, in reporting order, with their case-sensitive aliases.
KIND_ALIASES: dict[str, tuple[str, ...]] = {
    "prod": ("PROD", "product", "prod"),
    "mkt": ("MKT", "market", "mkt"),
    "time": ("TIME", "time"),
    "fact": ("FACT", "fact"),
}
KINDS: tuple[str, ...] = tuple(KIND_ALIASES)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_kind(name: Column | str, kind: str) -> Column:
    """True when the dimension name contains an alias of ``kind``."""
    n = _col(name)
    cond = F.lit(False)
    for alias in KIND_ALIASES[kind]:
        cond = cond | n.contains(alias)
    return cond


def kinds_of(name: Column | str) -> Column:
    """Array of the kinds a dimension name matches, in reporting order (possibly empty)."""
    n = _col(name)
    tagged = F.array(*[F.when(has_kind(n, k), F.lit(k)) for k in KINDS])
    return F.filter(tagged, lambda x: x.isNotNull())


def kind_list(kinds: Column) -> Column:
    """Join an array of kinds with ',' in reporting order (empty text for none)."""
    ordered = F.filter(F.array(*[F.when(F.array_contains(kinds, k), F.lit(k)) for k in KINDS]),
                       lambda x: x.isNotNull())
    return F.array_join(ordered, ",")


def with_kind(df: DataFrame, name_col: str = "dmnsn_name", kind: str | None = None,
              out: str = "file_kind") -> DataFrame:
    """One row per (row, matching kind); with ``kind`` given, only rows of that kind."""
    if kind is not None:
        if kind not in KIND_ALIASES:
            raise ValueError(f"unknown file kind {kind!r}; expected one of {KINDS}")
        return df.where(has_kind(name_col, kind)).withColumn(out, F.lit(kind))
    return df.withColumn(out, F.explode(kinds_of(name_col)))
