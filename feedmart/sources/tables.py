"""Read the warehouse and landing tables stored as parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONTRACT_TABLES = ("contract", "contract_file", "delimiter_lkp", "col_assign", "measure_lkp",
                   "secure_key_lkp")
LANDING_TABLES = ("delivery_file", "delivery_line")
PRODUCT_TABLES = ("prod_stage", "prod_sdim", "prod_skid_seq")
LEDGER_TABLES = ("run_lock",)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
