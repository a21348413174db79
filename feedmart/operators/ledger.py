"""Claim ledger operators.

The ledger holds one row per claim: ``lock_path``, ``run_id``, ``lock_sttus`` (granted) and
``creat_date``. A path is headed by its earliest claim (NULL times last, ties to the smallest run
id); status is ignored and paths compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.selection import asc, first_per_group


def path_heads(ledger: DataFrame) -> DataFrame:
    """One row per path: ``lock_path, head_run_id, head_creat_date, head_granted``."""
    heads = first_per_group(
        ledger, ["lock_path"],
        [asc("creat_date"), asc("run_id"), asc("lock_sttus")],
        ["lock_path", "run_id", "creat_date", "lock_sttus"])
    return heads.select("lock_path", F.col("run_id").alias("head_run_id"),
                        F.col("creat_date").alias("head_creat_date"),
                        F.col("lock_sttus").alias("head_granted"))


def run_path_claims(ledger: DataFrame) -> DataFrame:
    """One row per distinct (lock_path, run_id): its earliest non-NULL claim time and row count."""
    return ledger.groupBy("lock_path", "run_id").agg(
        F.min("creat_date").alias("first_claim"), F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("lock_sttus").cast("int")).cast("boolean").alias("any_granted"))


def live_claims(ledger: DataFrame) -> DataFrame:
    """The claims of an append-only ledger that are not released.

    A release is a row without ``lock_sttus``; it ends the run's claims on the path up to its time.
    """
    ended = ledger.where("lock_sttus is null").groupBy("lock_path", "run_id").agg(
        F.max("creat_date").alias("_ended"))
    open_ = F.col("_ended").isNull() | (F.col("creat_date") > F.col("_ended"))
    return (ledger.where("lock_sttus is not null").join(ended, ["lock_path", "run_id"], "left")
            .where(F.coalesce(open_, F.lit(False))).select(ledger.columns))


def queue_claims(ledger: DataFrame, run_id: int, paths: list[str], claim_time) -> DataFrame:
    """The ledger plus one ungranted claim per distinct path of ``paths`` for ``run_id``."""
    spark = ledger.sparkSession
    distinct_paths = list(dict.fromkeys(paths))
    schema = ledger.schema
    if not distinct_paths:
        return ledger
    new = spark.createDataFrame([(p,) for p in distinct_paths], "lock_path string").select(
        F.col("lock_path").cast(schema["lock_path"].dataType),
        F.lit(run_id).cast(schema["run_id"].dataType).alias("run_id"),
        F.lit(False).alias("lock_sttus"),
        F.lit(claim_time).cast(schema["creat_date"].dataType).alias("creat_date"))
    return ledger.unionByName(new.select(*ledger.columns))


def release_claims(ledger: DataFrame, run_id: int, paths: list[str]) -> DataFrame:
    """The ledger without ``run_id``'s rows on ``paths`` (exact text, never patterns)."""
    if not paths:
        return ledger
    hit = (F.col("run_id") == F.lit(run_id)) & F.col("lock_path").isin(list(paths))
    return ledger.where(~F.coalesce(hit, F.lit(False)))
