"""Table changes as pure functions from the current rows to the next rows.

Parquet tables cannot be updated in place; a job computes the next state with these operators and
writes it (see ``feedmart.sources.staging.replace_table``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.schema import conform_schema
from feedmart.session import ensure_checkpoint_dir


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``predicate`` is true; other rows stay unchanged."""
    cond = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(cond, v.cast(df.schema[c].dataType)).otherwise(F.col(c))
                           for c, v in assignments.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def append_once(table: DataFrame, rows: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Rows of runs that the table does not hold yet (an anti join on the run column)."""
    return rows.join(table.select(run_col).distinct(), run_col, "left_anti")


def fail_on_duplicate_keys(df: DataFrame, keys: list[str], what: str = "source") -> DataFrame:
    """Raise at execution when two rows share the same non-NULL ``keys``.

    The check guards the first key column's value (a projection that later steps read), so it
    survives column pruning; a CASE in a projection only evaluates the error branch when taken.
    """
    all_set = F.lit(True)
    for k in keys:
        all_set = all_set & F.col(k).isNotNull()
    msg = F.concat(F.lit(f"duplicate {what} key ("),
                   F.concat_ws(",", *[F.col(k).cast("string") for k in keys]), F.lit(")"))
    counted = df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    first = keys[0]
    guarded = F.when(all_set & (F.col("_n") > 1), F.raise_error(msg)).otherwise(F.col(first))
    return counted.withColumn(first, guarded.cast(df.schema[first].dataType)).drop("_n")


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str],
                 check_unique: bool = True) -> DataFrame:
    """Type-1 upsert: source rows replace target rows with equal ``keys`` whole, unmatched source
    rows are inserted, all other target rows stay. Columns absent from the source become NULL,
    extra source columns are dropped, NULL keys never match, duplicate non-NULL source keys fail.
    """
    src = conform_schema(source, target.schema, drop_extra=True)
    if check_unique:
        # The source is read twice (matched keys and inserted rows): validate and materialise
        # it once in the shared checkpoint folder, so a repeated key fails here, whatever plan
        # the caller builds on top.
        ensure_checkpoint_dir(src.sparkSession)
        src = fail_on_duplicate_keys(src, keys).checkpoint(eager=True)
    kept = target.join(src.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(src)
