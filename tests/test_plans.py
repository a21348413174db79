"""Physical plan checks on the given tables."""

import pytest

from feedmart.plans import contracts, deliveries, keys, ledger, loading, products


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_new_products_use_an_anti_join(spark, sf001):
    assert "LeftAnti" in _plan(products.new_products(spark, sf001))


@pytest.mark.parametrize("fn", [
    loading.load_product_files, loading.load_fact_files, deliveries.parse_delivery_lines,
    deliveries.malformed_lines, products.new_products, products.product_snapshot_latest,
    keys.publish_product_dim, keys.assign_product_keys, ledger.claim_queue_positions,
    contracts.contract_readiness])
def test_no_python_evaluation(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_line_pass_broadcasts_the_per_file_table(spark, sf001):
    df = loading.load_fact_files(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan
