"""Jobs without reference SQL: properties, brute force and round trips on the given tables."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from feedmart.plans import deliveries, keys, loading, pipeline, products
from feedmart.operators import numbering
from feedmart.sources.delivery import Landing
from feedmart.sources.staging import read_current
from feedmart.sources.tables import read_table
from feedmart.streaming import deliveries as streams
from tests.compare import assert_same, duckdb_rows
from tests.conftest import data_dir


def _scratch():
    return tempfile.mkdtemp(prefix="feedmart-test-")


def test_assign_product_keys_properties_and_replay(spark, sf001):
    out = keys.assign_product_keys(spark, sf001).checkpoint()
    registry = read_table(spark, sf001, "prod_skid_seq")
    top = registry.agg(F.max("prod_skid")).first()[0]
    assert out.count() == out.select("run_id", "extrn_prod_id").distinct().count()
    assert out.count() == out.select("prod_skid").distinct().count()
    known = registry.groupBy("run_id", F.col("key").alias("extrn_prod_id")).agg(
        F.min("prod_skid").alias("reg"))
    joined = out.join(known, ["run_id", "extrn_prod_id"], "left")
    assert joined.where(F.col("reg").isNotNull() & (F.col("prod_skid") != F.col("reg"))).count() == 0
    assert joined.where(F.col("reg").isNotNull() & F.col("newly_registered")).count() == 0
    fresh = out.where("newly_registered")
    assert fresh.where(F.col("prod_skid") <= top).count() == 0
    # Register the new pairs, then replay against the grown registry: same ids, nothing new.
    reg_path = os.path.join(_scratch(), "registry")
    registry.write.parquet(reg_path)
    keys.register_new_keys(out, reg_path)
    keys.register_new_keys(out, reg_path)
    grown = spark.read.parquet(reg_path)
    assert grown.count() == registry.count() + fresh.count()
    pairs = keys.product_key_pairs(read_table(spark, sf001, "prod_stage"))
    again = keys.assign_keys(pairs, grown, ["run_id", "extrn_prod_id"], "prod_skid")
    assert again.where("newly_registered").count() == 0
    diff = again.join(out, ["run_id", "extrn_prod_id"]).where(
        again.prod_skid != out.prod_skid).count()
    assert diff == 0


def test_assign_market_keys_distinct_and_reproducible(spark, sf001):
    a = keys.assign_market_keys(spark, sf001).collect()
    b = keys.assign_market_keys(spark, sf001).collect()
    assert len({r.mkt_skid for r in a}) == len(a)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    cols, rows = duckdb_rows(sf001, "SELECT count(*) FROM (SELECT DISTINCT cntrt_id, run_id, "
                             f"extrn_mkt_id FROM ({loading.LOAD_MARKET_FILES_SQL}) "
                             "WHERE extrn_mkt_id IS NOT NULL)")
    assert rows[0][0] == len(a)


def _within(est, exact, n):
    return est <= n and abs(est - exact) <= 0.05 * exact + 0.5


def test_approx_distinct_products_per_run(spark, sf001):
    out = products.approx_distinct_products_per_run(spark, sf001)
    exact = read_table(spark, sf001, "prod_stage").groupBy("run_id", "srce_sys_id").agg(
        F.countDistinct("upc_txt").alias("u"), F.countDistinct("pg_categ_txt").alias("c"))
    rows = out.join(exact, ["run_id", "srce_sys_id"]).collect()
    good = sum(_within(r.approx_upcs, r.u, r.n_rows) and _within(r.approx_categories, r.c, r.n_rows)
               for r in rows)
    assert rows and good >= 0.95 * len(rows)


def test_approx_distinct_fact_products(spark, sf001):
    out = deliveries.approx_distinct_fact_products(spark, sf001).collect()
    facts = loading.load_fact_files(spark, sf001)
    assert sum(r.n_fact_rows for r in out) == facts.count()
    exact = {r.cntrt_id: (r.u, r.m) for r in facts.groupBy("cntrt_id").agg(
        F.countDistinct("upc_txt").alias("u"), F.countDistinct("extrn_mkt_id").alias("m")).collect()}
    per_contract = {}
    for r in out:
        per_contract.setdefault(r.cntrt_id, []).append(r)
    for c, rs in per_contract.items():
        if len(rs) == 1:
            u, m = exact[c]
            assert _within(rs[0].approx_upcs, u, rs[0].n_fact_rows)
            assert _within(rs[0].approx_markets, m, rs[0].n_fact_rows)


def test_stream_delivery_counts_restart_neither_loses_nor_doubles(spark, sf001):
    listing = read_table(spark, sf001, "delivery_file").orderBy("file_path").collect()
    schema = read_table(spark, sf001, "delivery_file").schema
    work = _scratch()
    landing, out, ckpt = (os.path.join(work, x) for x in ("landing", "counts", "ckpt"))
    cf = read_table(spark, sf001, "contract_file")
    third = len(listing) // 3
    chunks = [listing[:third], listing[third:2 * third], listing[2 * third:]]
    spark.createDataFrame(chunks[0], schema).write.mode("append").parquet(landing)
    streams.start_delivery_counts(spark, landing, cf, out, ckpt).awaitTermination()
    for chunk in chunks[1:]:
        spark.createDataFrame(chunk, schema).write.mode("append").parquet(landing)
    # Restart twice: the second restart finds nothing new.
    streams.start_delivery_counts(spark, landing, cf, out, ckpt).awaitTermination()
    streams.start_delivery_counts(spark, landing, cf, out, ckpt).awaitTermination()
    assert_same(streams.read_delivery_counts(spark, out), sf001, streams.DELIVERY_COUNTS_SQL)


def test_stream_product_staging_equals_batch_load(spark, sf001):
    assert_same(streams.stream_product_staging(spark, sf001), sf001,
                loading.LOAD_PRODUCT_FILES_SQL)


def test_stage_kind_writes_datasets_and_fails_on_unknown_delimiter(spark, sf001):
    root = _scratch()
    rejected = loading.stage_kind(spark, sf001, "time", root)
    staged = spark.read.parquet(os.path.join(root, "load_df_time_extrn"))
    assert staged.count() == loading.load_time_files(spark, sf001).count()
    raw = spark.read.parquet(os.path.join(root, "load_df_time_extrn_raw"))
    assert raw.count() >= staged.count()
    assert rejected.exceptAll(loading.load_rejections(spark, sf001).where("file_kind = 'time'")).count() == 0
    fact_root = _scratch()
    loading.stage_kind(spark, sf001, "fact", fact_root)
    assert spark.read.parquet(os.path.join(fact_root, "load_df_fact_extrn_dvm")).count() == \
        spark.read.parquet(os.path.join(fact_root, "load_df_fact_extrn")).count()
    with pytest.raises(loading.UnknownDelimiterError):
        loading.stage_kind(spark, sf001, "mkt", _scratch())


def test_staging_one_run_leaves_the_others(spark, sf001):
    root = _scratch()
    whole = loading.load_rejections(spark, sf001).where("file_kind = 'fact'")
    bad = whole.orderBy("cntrt_id", "run_id").first()
    good = loading.load_fact_files(spark, sf001).select("cntrt_id", "run_id").orderBy("cntrt_id", "run_id").first()

    def staged(name):
        path = os.path.join(root, f"load_df_fact_extrn{name}")
        return {(r.cntrt_id, r.run_id) for r in spark.read.schema("cntrt_id bigint, run_id bigint").parquet(path).collect()}

    # A rejected run comes first, so there are no rows yet.
    for run in (bad, good):
        try:
            loading.stage_kind(spark, sf001, "fact", root, cntrt_id=run.cntrt_id, run_id=run.run_id)
        except loading.UnknownDelimiterError:
            pass
    assert staged("_rejected") == {(bad.cntrt_id, bad.run_id)}
    assert staged("") == staged("_raw") == staged("_dvm") == {(good.cntrt_id, good.run_id)}


def test_one_run_is_found_by_its_paths(spark, sf001, capsys):
    run = loading.load_time_files(spark, sf001).first()
    loading.load_delivery(spark, sf001, "time", run.cntrt_id, run.run_id).explain()
    assert re.search(r"PushedFilters: \[[^\]]*In\(file_path|PushedFilters: \[[^\]]*EqualTo\(file_path", capsys.readouterr().out)


def test_export_new_products_one_file_per_run(spark, sf0001):
    out = os.path.join(_scratch(), "export")
    df = products.new_products(spark, sf0001)
    products.export_new_products(df, out)
    runs = [d for d in os.listdir(out) if d.startswith("run_id=")]
    assert len(runs) == df.select("run_id").distinct().count()
    for d in runs:
        assert len([f for f in os.listdir(os.path.join(out, d)) if f.endswith(".parquet")]) == 1
    # A run that has nothing new the next time loses its old export; the other runs keep theirs.
    run = df.select("run_id").first()[0]
    products.export_new_products(df.limit(0), out, df.where(F.col("run_id") == run).select("run_id"))
    left = spark.read.parquet(out)
    assert left.where(F.col("run_id") == run).count() == 0
    assert left.count() == df.where(F.col("run_id") != run).count() > 0


def test_product_load_end_to_end(spark, sf0001):
    work = _scratch()
    dim = pipeline.run_product_load(spark, sf0001, work, job_run_id=42)
    assert dim.count() == dim.select("srce_sys_id", "prod_skid").distinct().count()
    assert dim.where(F.col("secure_group_key").isNull()).count() == \
        read_table(spark, sf0001, "prod_sdim").where(F.col("secure_group_key").isNull()).count()
    from feedmart.plans.ledger import read_claims
    ledger = read_claims(spark, os.path.join(work, "run_lock"))
    assert ledger.where(F.col("run_id") == 42).count() == 0
    assert ledger.count() == read_table(spark, sf0001, "run_lock").count()


def test_queue_run_claims_appends_distinct_paths(spark, sf001):
    from feedmart.plans import ledger
    out = ledger.queue_run_claims(spark, sf001, 77, ("a", "b", "a"))
    base = read_table(spark, sf001, "run_lock").count()
    assert out.count() == base + 2
    new = out.where(F.col("run_id") == 77).collect()
    assert {r.lock_path for r in new} == {"a", "b"} and not any(r.lock_sttus for r in new)
    assert len({r.creat_date for r in new}) == 1


def test_granted_ledger_marks_only_runs_that_may_proceed(spark, sf001):
    from feedmart.plans import ledger
    base = read_table(spark, sf001, "run_lock")
    ok = {r.run_id for r in ledger.claim_decisions(base).where("may_proceed").collect()}
    out = ledger.granted_ledger(base)
    assert out.count() == base.count()
    for r in out.join(base.select("run_id").distinct(), "run_id").collect():
        if r.run_id in ok:
            assert r.lock_sttus


def test_restart_publishes_once(spark, sf001):
    work = _scratch()
    old = read_table(spark, sf001, "prod_sdim")
    first = pipeline.restart_runs_at(spark, sf001, work).collect()
    registry = spark.read.parquet(os.path.join(work, "prod_skid_seq"))
    assert len(first) > old.count() and registry.count() > read_table(spark, sf001, "prod_skid_seq").count()
    assert registry.select("prod_skid").distinct().count() == registry.count()
    again = pipeline.restart_runs_at(spark, sf001, work)
    assert sorted(map(str, first)) == sorted(map(str, again.collect()))
    assert spark.read.parquet(os.path.join(work, "prod_skid_seq")).count() == registry.count()


def test_product_runs_load_one_by_one_into_shared_tables(spark, sf0001):
    work = _scratch()
    runs = loading.load_product_files(spark, sf0001).select("cntrt_id", "run_id").distinct().orderBy("run_id").head(2)
    sizes = [pipeline.run_product_load(spark, sf0001, work, None, *run).count() for run in runs]
    assert read_table(spark, sf0001, "prod_sdim").count() <= sizes[0] <= sizes[1]
    assert pipeline.run_product_load(spark, sf0001, work, None, *runs[0]).count() == sizes[1]
    staged = spark.read.parquet(os.path.join(work, "prod_stage")).select("cntrt_id", "run_id").distinct()
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, runs))


def test_more_products_are_spread_over_more_tasks(spark, sf0001, monkeypatch):
    tables = [read_table(spark, sf0001, name) for name in ("prod_stage", "prod_sdim")]
    usual = keys.replay_new_products(*tables)
    monkeypatch.setattr(numbering, "ROWS_PER_TASK", -(-tables[0].count() // 19))
    spread = keys.replay_new_products(*tables)
    assert (usual.rdd.getNumPartitions(), spread.rdd.getNumPartitions()) == (8, 19)
    assert sorted(map(str, spread.collect())) == sorted(map(str, usual.collect()))
    published = sorted(map(str, keys.backfill_product_dim(spark, sf0001).collect()))
    monkeypatch.undo()
    assert published == sorted(map(str, keys.backfill_product_dim(spark, sf0001).collect()))


def test_product_load_does_not_search_for_repeated_lines(spark, sf0001, monkeypatch):
    expected = pipeline.product_load_end_to_end(spark, sf0001).count()
    monkeypatch.delattr(Landing, "unique_lines")
    assert pipeline.product_load_end_to_end(spark, sf0001).count() == expected


def test_late_files_do_not_depend_on_the_block_size(spark, sf001, monkeypatch):
    monkeypatch.setattr(deliveries, "RUN_BLOCK", 2)
    assert_same(deliveries.late_files(spark, sf001), sf001, deliveries.LATE_FILES_SQL)


def test_claim_grant_rounds_on_given_ledgers(spark):
    from tests.test_operators import _simulate_rounds
    from feedmart.plans import ledger
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_dir(), scale)
        rows = [tuple(r) for r in read_table(spark, folder, "run_lock").select(
            "lock_path", "run_id", "lock_sttus", "creat_date").collect()]
        out = {r.run_id: r.grant_round for r in ledger.claim_grant_rounds(spark, folder).collect()}
        assert out == _simulate_rounds(rows)


def test_publish_under_claim_writes_and_releases(spark, sf0001):
    from feedmart.plans import ledger
    work = _scratch()
    dim_path, ledger_path = os.path.join(work, "dim"), os.path.join(work, "ledger")
    read_table(spark, sf0001, "run_lock").limit(0).write.parquet(ledger_path)
    keys.publish_product_dim_at(spark, sf0001, dim_path, ledger_path, run_id=5)
    assert ledger.read_claims(spark, ledger_path).count() == 0
    assert_same(read_current(spark, dim_path), sf0001, keys.PUBLISH_PRODUCT_DIM_SQL)
    # A run already heading the path blocks the next one, which keeps its place in the queue.
    ledger.queue_claims_at(spark, ledger_path, 4, [dim_path])
    with pytest.raises(ledger.ClaimBlockedError):
        keys.publish_product_dim_at(spark, sf0001, dim_path, ledger_path, run_id=6)
    left = ledger.read_claims(spark, ledger_path).collect()
    assert sorted((r.run_id, r.lock_path) for r in left) == [(4, dim_path), (6, dim_path)]


def test_runs_that_queue_at_once_lose_no_claim(spark, sf0001):
    from concurrent.futures import ThreadPoolExecutor

    from feedmart.plans import ledger
    path = os.path.join(_scratch(), "ledger")
    read_table(spark, sf0001, "run_lock").limit(0).write.parquet(path)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda run: ledger.queue_claims_at(spark, path, run, ["a", "b"]), range(1, 7)))
    assert ledger.read_claims(spark, path).count() == 12
    order = []
    while (waiting := {r.run_id for r in ledger.read_claims(spark, path).collect()}):
        granted = []
        for run in sorted(waiting):
            try:
                ledger.acquire_claims_at(spark, path, run)
                granted.append(run)
            except ledger.ClaimBlockedError:
                pass
        assert len(granted) == 1
        ledger.release_claims_at(spark, path, granted[0], ["a", "b"])
        order += granted
    assert sorted(order) == [1, 2, 3, 4, 5, 6]


def test_market_keys_on_odd_tables_and_filters_on_loaded_columns(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "odd")
    assert keys.assign_market_keys(spark, folder).where("extrn_mkt_id is null").count() == 0
    markets = loading.load_market_files(spark, folder)
    for column in markets.columns:
        assert markets.where(F.col(column).isNull()).count() + markets.where(
            F.col(column).isNotNull()).count() == markets.count()


def test_one_run_loads_like_the_batch(spark, sf001):
    whole = loading.load_delivery(spark, sf001, "prod")
    run = whole.select("cntrt_id", "run_id").orderBy("run_id").first()
    one = loading.load_delivery(spark, sf001, "prod", run.cntrt_id, run.run_id)
    expected = whole.where((F.col("cntrt_id") == run.cntrt_id) & (F.col("run_id") == run.run_id))
    assert one.count() == expected.count() > 0 and one.exceptAll(expected).count() == 0


def test_market_key_registry_replay(spark, sf001):
    path = os.path.join(_scratch(), "mkt_registry")
    first = keys.register_market_keys(spark, sf001, path).collect()
    size = spark.read.parquet(path).count()
    again = keys.register_market_keys(spark, sf001, path).collect()
    assert size == len(first)
    assert spark.read.parquet(path).count() == size
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_stream_product_staging_restages_runs_as_files_land(spark, sf001):
    listing = read_table(spark, sf001, "delivery_file")
    schema = listing.schema
    rows = listing.orderBy("landed_ts", "file_path").collect()
    work = _scratch()
    landing_dir, out, landed, ckpt = (os.path.join(work, x)
                                      for x in ("landing", "out", "landed", "ckpt"))
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], schema).write.mode("append").parquet(landing_dir)
    streams.start_product_staging(spark, landing_dir, sf001, out, landed, ckpt).awaitTermination()
    spark.createDataFrame(rows[half:], schema).write.mode("append").parquet(landing_dir)
    streams.start_product_staging(spark, landing_dir, sf001, out, landed, ckpt).awaitTermination()
    staged = streams.read_staged_products(spark, out).select(
        *loading.load_product_files(spark, sf001).columns)
    assert_same(staged, sf001, loading.LOAD_PRODUCT_FILES_SQL)


def test_streams_read_a_listing_of_part_files(spark, sf001):
    folder = _scratch()
    for name in ("delivery_file", "delivery_line", "contract_file", "delimiter_lkp", "col_assign", "measure_lkp"):
        read_table(spark, sf001, name).repartition(2).write.parquet(os.path.join(folder, f"{name}.parquet"))
    counts = streams.stream_delivery_counts(spark, folder)
    assert counts.exceptAll(streams.stream_delivery_counts(spark, sf001)).count() == 0 < counts.count()
