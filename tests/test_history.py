"""Product versions, periods, distribution and delivery monitoring. Hand-written rows are made up for the tests."""

import datetime as dt
import os

import pytest

from feedmart.operators.mapping import FACT_MEASURES
from feedmart.plans import history, monitoring
from feedmart.sources.tables import read_table


def test_returning_values_start_a_version_and_dates_do_not(spark, sf0001):
    schema = read_table(spark, sf0001, "prod_stage").schema
    rows = [(1, "red", "2024-1-5"), (2, "red", "2024-02-01"), (4, None, None), (5, None, "junk"), (7, "red", "2024-03-01"),
            (7, "old", "2024-02-01")]
    staged = [{"run_id": run, "srce_sys_id": 1, "cntrt_id": 9, "upc_txt": "u", "pg_categ_txt": "c", "pg_brand_txt": brand,
               "last_sellg_txt": date} for run, brand, date in rows]
    stage = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in staged], schema)
    found = history.attribute_versions(stage).orderBy("version_no").collect()
    assert [(r.version_no, r.from_run_id, r.to_run_id, r.n_runs, r.pg_brand_txt) for r in found] == [
        (1, 1, 4, 2, "red"), (2, 4, 7, 2, None), (3, 7, None, 1, "red")]


def test_measures_are_set_against_the_run_before(spark):
    columns = ", ".join(f"{m} string" for m in FACT_MEASURES)
    facts = spark.createDataFrame([(1, 10, " 2.5", None, "x", None, None), (1, 10, "1.5", "1e3", "-1", None, None),
                                   (1, 12, "1", None, None, None, None)], f"cntrt_id bigint, run_id bigint, {columns}")
    found = {(r.run_id, r.measure): tuple(r)[3:] for r in monitoring.measure_profiles(facts).collect()}
    assert len(found) == 10
    assert found[10, "sales_val"] == (2, 0, 0, 4.0, None, None, None)
    assert found[12, "sales_val"] == (1, 0, 0, 1.0, 10, 4.0, 0.25)
    assert found[10, "sales_units"] == (2, 1, 1, None, None, None, None)
    assert found[10, "sales_vol"] == (2, 0, 1, -1.0, None, None, None)
