"""Conform a DataFrame to a target table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_schema(df: DataFrame, target: StructType, exclude: tuple[str, ...] = (),
                   drop_extra: bool = False) -> DataFrame:
    """Input columns first (shared ones cast to the target type), then the target's missing
    columns, except ``exclude``, as typed NULLs in target order. Extra input columns stay unless
    ``drop_extra``."""
    target_types = {f.name: f.dataType for f in target.fields}
    cols = []
    for name in df.columns:
        if name in target_types:
            cols.append(F.col(name).cast(target_types[name]).alias(name))
        elif not drop_extra:
            cols.append(F.col(name))
    present = set(df.columns)
    for f in target.fields:
        if f.name not in present and f.name not in exclude:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    out = df.select(*cols)
    if drop_extra:
        out = out.select(*[f.name for f in target.fields if f.name in out.columns])
    return out
