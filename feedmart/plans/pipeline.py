"""The product flow of the landed deliveries, with writes, under claims.

1. Load the landed product files of one run or of all (selection, parsing, mapping, measure filter,
   de-duplication) and stage them with the contract's source system.
2. Claim the dimension and the key registry in the claim ledger; proceed only when the job heads both.
3. Find the new products as if the runs were replayed in run order, assign surrogate keys from the
   registry, tag security keys and upsert the dimension.
4. Register the new keys, write the dimension, then release the claims.

The tables that change (``prod_sdim``, ``prod_skid_seq``, ``run_lock``, ``prod_stage``) are shared by all
jobs that name the same work folder. A job that stops after registering its keys can be restarted: it
then finds its own keys and gives the same ids.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.security import contracts_of, resolve_security_keys
from feedmart.plans.keys import rebuild_dimension, register_new_keys, run_states
from feedmart.plans.ledger import claimed, read_claims
from feedmart.plans.loading import landed_runs, mapped_rows, parse_runs
from feedmart.plans.products import STAGE_COLUMNS
from feedmart.session import scratch_path
from feedmart.sources.delivery import Landing
from feedmart.sources.staging import path_exists, read_current, replace_table, write_runs
from feedmart.sources.tables import read_table


def open_work_folder(spark: SparkSession, folder: str, work: str) -> None:
    """Copy the dimension, the key registry and the claim ledger of ``folder`` to ``work`` where missing."""
    for name in ("prod_sdim", "prod_skid_seq", "run_lock"):
        if not path_exists(spark, f"{work}/{name}"):
            read_table(spark, folder, name).write.parquet(f"{work}/{name}")


def publish_staged(spark: SparkSession, folder: str, stage: DataFrame, work: str, job_run_id: int) -> DataFrame:
    """Publish the new products of ``stage`` to the tables in ``work`` under claims; returns the new
    dimension. A blocked job keeps its place in the queue."""
    dim_path, registry_path, ledger_path = (f"{work}/{n}" for n in ("prod_sdim", "prod_skid_seq", "run_lock"))
    with claimed(spark, ledger_path, job_run_id, [dim_path, registry_path]):
        keys = resolve_security_keys(contracts_of(stage, read_table(spark, folder, "contract")),
                                     read_table(spark, folder, "secure_key_lkp"))
        dim, assigned = rebuild_dimension(stage, read_current(spark, dim_path), spark.read.parquet(registry_path), keys)
        register_new_keys(assigned.checkpoint(eager=True), registry_path)
        replace_table(dim, dim_path)
    return read_current(spark, dim_path)


def run_product_load(spark: SparkSession, folder: str, work_dir: str, job_run_id: int | None = None,
                     cntrt_id: int | None = None, run_id: int | None = None) -> DataFrame:
    """Load, stage and publish the landed product runs of ``folder`` (or the one named) into the shared
    tables under ``work_dir``. Returns the new dimension."""
    work, landing = work_dir.rstrip("/"), Landing.from_folder(spark, folder)
    open_work_folder(spark, folder, work)
    systems = read_table(spark, folder, "contract").select("cntrt_id", "srce_sys_id")
    # Equal rows are removed from what is mapped, so lines captured twice needn't be searched for.
    parsed = parse_runs(landing, "prod", cntrt_id, run_id, captured_twice=True)
    rows = mapped_rows(parsed, "prod").join(systems, "cntrt_id").select(*STAGE_COLUMNS)
    runs = landed_runs(landing, "prod", cntrt_id, run_id)
    write_runs(rows, f"{work}/prod_stage", runs=runs)
    stage = spark.read.schema(rows.schema).parquet(f"{work}/prod_stage").join(runs, ["cntrt_id", "run_id"], "left_semi")
    return publish_staged(spark, folder, stage.select(*STAGE_COLUMNS), work, job_run_id or time.time_ns() // 1000)


def product_load_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The whole product flow over ``folder`` into a fresh work folder; the new dimension."""
    return run_product_load(spark, folder, scratch_path(spark, "product-load"))


def restart_runs_at(spark: SparkSession, folder: str, work_dir: str, job_run_id: int | None = None) -> DataFrame:
    """Publish every staged run of ``folder`` that the tables under ``work_dir`` don't hold as published:
    keyed runs reuse their registered ids, staged runs get new ones. Returns the new dimension; a
    second restart changes nothing."""
    work = work_dir.rstrip("/")
    open_work_folder(spark, folder, work)
    stage = read_table(spark, folder, "prod_stage")
    states = run_states(stage, spark.read.parquet(f"{work}/prod_skid_seq"), read_current(spark, f"{work}/prod_sdim"),
                        read_claims(spark, f"{work}/run_lock"))
    left = states.where(F.col("state") != "published").select("run_id").checkpoint()
    return publish_staged(spark, folder, stage.join(left, "run_id", "left_semi"), work,
                          job_run_id or time.time_ns() // 1000)


def restart_unpublished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after restarting all unpublished runs of ``folder`` in a fresh work folder."""
    return restart_runs_at(spark, folder, scratch_path(spark, "restart"))
