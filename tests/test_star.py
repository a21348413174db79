"""Markets and sales in the star schema, by reference SQL and on rows made up for the tests."""

import os
import threading

import pytest
from feedmart.plans import ledger
from feedmart.session import scratch_path
from feedmart.sources.tables import read_table


def test_runs_that_ask_at_once_are_granted_one_by_one(spark, sf0001):
    path = scratch_path(spark, "ledger")
    read_table(spark, sf0001, "run_lock").limit(0).write.parquet(path)
    ready, granted = threading.Barrier(3), []

    def ask(run):
        ready.wait()
        try:
            ledger.queue_claims_at(spark, path, run, ["a"])
            ledger.acquire_claims_at(spark, path, run)
            granted.append(run)
        except ledger.ClaimBlockedError:
            pass

    threads = [threading.Thread(target=ask, args=(run,)) for run in (1, 2, 3)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert len(granted) == 1
