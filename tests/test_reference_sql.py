"""Each query against its reference SQL on DuckDB over the same tables (sf0.01 and odd rows)."""

import os

import pytest

from feedmart.plans import contracts, keys, ledger, products
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "earliest_claims": (ledger.earliest_claims, ledger.EARLIEST_CLAIMS_SQL),
    "claim_conflicts": (ledger.claim_conflicts, ledger.CLAIM_CONFLICTS_SQL),
    "acquire_run_claims": (ledger.acquire_run_claims, ledger.ACQUIRE_RUN_CLAIMS_SQL),
    "claim_queue_positions": (ledger.claim_queue_positions, ledger.CLAIM_QUEUE_POSITIONS_SQL),
    "stale_claims": (ledger.stale_claims, ledger.STALE_CLAIMS_SQL),
    "release_run_claims": (ledger.release_run_claims, ledger.RELEASE_RUN_CLAIMS_SQL),
    "contract_lookup": (contracts.contract_lookup, contracts.CONTRACT_LOOKUP_SQL),
    "contract_mappings": (contracts.contract_mappings, contracts.CONTRACT_MAPPINGS_SQL),
    "contract_file_delimiters": (contracts.contract_file_delimiters,
                                 contracts.CONTRACT_FILE_DELIMITERS_SQL),
    "mappings_for_kind": (contracts.mappings_for_kind, contracts.MAPPINGS_FOR_KIND_SQL),
    "mapping_target_lists": (contracts.mapping_target_lists, contracts.MAPPING_TARGET_LISTS_SQL),
    "contract_security_keys": (contracts.contract_security_keys,
                               contracts.CONTRACT_SECURITY_KEYS_SQL),
    "dimension_name_kinds": (contracts.dimension_name_kinds, contracts.DIMENSION_NAME_KINDS_SQL),
    "contract_readiness": (contracts.contract_readiness, contracts.CONTRACT_READINESS_SQL),
    "latest_product_versions": (products.latest_product_versions,
                                products.LATEST_PRODUCT_VERSIONS_SQL),
    "category_parent_rows": (products.category_parent_rows, products.CATEGORY_PARENT_ROWS_SQL),
    "new_products": (products.new_products, products.NEW_PRODUCTS_SQL),
    "product_snapshot_latest": (products.product_snapshot_latest,
                                products.PRODUCT_SNAPSHOT_LATEST_SQL),
    "changed_known_products": (products.changed_known_products,
                               products.CHANGED_KNOWN_PRODUCTS_SQL),
    "product_history": (products.product_history, products.PRODUCT_HISTORY_SQL),
    "natural_key_collisions": (products.natural_key_collisions,
                               products.NATURAL_KEY_COLLISIONS_SQL),
    "category_conflicts": (products.category_conflicts, products.CATEGORY_CONFLICTS_SQL),
    "selling_date_quality": (products.selling_date_quality, products.SELLING_DATE_QUALITY_SQL),
    "conform_products_to_dim": (products.conform_products_to_dim,
                                products.CONFORM_PRODUCTS_TO_DIM_SQL),
    "registry_orphans": (keys.registry_orphans, keys.REGISTRY_ORPHANS_SQL),
    "dimension_duplicate_keys": (keys.dimension_duplicate_keys, keys.DIMENSION_DUPLICATE_KEYS_SQL),
    "current_products": (keys.current_products, keys.CURRENT_PRODUCTS_SQL),
    "resume_interrupted_runs": (keys.resume_interrupted_runs, keys.RESUME_INTERRUPTED_RUNS_SQL),
    "publish_product_dim": (keys.publish_product_dim, keys.PUBLISH_PRODUCT_DIM_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    fn, sql = CASES[name]
    folder = os.path.join(data_dir(), scale)
    assert_same(fn(spark, folder), folder, sql)


LOAD_CASES = {
    "effective_run_files": ("feedmart.plans.deliveries:effective_run_files_report",
                            "feedmart.plans.loading:EFFECTIVE_RUN_FILES_SQL"),
    "load_product_files": ("feedmart.plans.loading:load_product_files",
                           "feedmart.plans.loading:LOAD_PRODUCT_FILES_SQL"),
    "load_market_files": ("feedmart.plans.loading:load_market_files",
                          "feedmart.plans.loading:LOAD_MARKET_FILES_SQL"),
    "load_time_files": ("feedmart.plans.loading:load_time_files",
                        "feedmart.plans.loading:LOAD_TIME_FILES_SQL"),
    "load_fact_files": ("feedmart.plans.loading:load_fact_files",
                        "feedmart.plans.loading:LOAD_FACT_FILES_SQL"),
}
for _name, _const in [("parse_delivery_lines", "PARSE_DELIVERY_LINES_SQL"),
                      ("file_header_columns", "FILE_HEADER_COLUMNS_SQL"),
                      ("malformed_lines", "MALFORMED_LINES_SQL"),
                      ("header_mismatch_files", "HEADER_MISMATCH_FILES_SQL"),
                      ("unmapped_file_columns", "UNMAPPED_FILE_COLUMNS_SQL"),
                      ("missing_mapped_columns", "MISSING_MAPPED_COLUMNS_SQL"),
                      ("dropped_measure_rows", "DROPPED_MEASURE_ROWS_SQL"),
                      ("duplicate_line_report", "DUPLICATE_LINE_REPORT_SQL"),
                      ("unmatched_files", "UNMATCHED_FILES_SQL"),
                      ("run_file_inventory", "RUN_FILE_INVENTORY_SQL"),
                      ("run_row_counts", "RUN_ROW_COUNTS_SQL"),
                      ("late_files", "LATE_FILES_SQL"),
                      ("shadowed_loose_files", "SHADOWED_LOOSE_FILES_SQL"),
                      ("fact_orphan_keys", "FACT_ORPHAN_KEYS_SQL"),
                      ("staging_reconciliation", "STAGING_RECONCILIATION_SQL")]:
    LOAD_CASES[_name] = (f"feedmart.plans.deliveries:{_name}", f"feedmart.plans.deliveries:{_const}")


def _resolve(ref):
    import importlib
    mod, attr = ref.split(":")
    return getattr(importlib.import_module(mod), attr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LOAD_CASES))
def test_delivery_queries_match_reference_sql(spark, name, scale):
    fn, sql = (_resolve(x) for x in LOAD_CASES[name])
    folder = os.path.join(data_dir(), scale)
    assert_same(fn(spark, folder), folder, sql)
