"""Operators on small hand-built rows (all values are made up for the tests)."""

import random

import pytest
from pyspark.sql import functions as F

from feedmart.operators.changes import delete_where, merge_upsert, update_where
from feedmart.operators.ledger import path_heads, queue_claims, release_claims
from feedmart.operators.mapping import file_slots, kind_mappings, mapped_measures, slot_value
from feedmart.operators.members import new_members
from feedmart.operators.numbering import number_rows, number_within_groups
from feedmart.operators.rollup import unanimous_rollup
from feedmart.operators.schema import conform_schema
from feedmart.operators.selection import asc, desc, first_per_group
from feedmart.plans.ledger import grant_rounds


def test_first_per_group_order_ties_and_null_keys(spark):
    rows = [(1, None, "2024-01-02", "B"), (1, None, "2024-01-02", "A"), (1, None, None, "C"),
            (2, "x", None, "Z"), (2, "x", None, "Y")]
    df = spark.createDataFrame(rows, "g int, k string, d string, brand string")
    for parts in (1, 3):
        out = first_per_group(df.repartition(parts), ["g", "k"],
                              [desc("d"), asc("brand")]).orderBy("g").collect()
        assert [(r.g, r.k, r.d, r.brand) for r in out] == [(1, None, "2024-01-02", "A"),
                                                            (2, "x", None, "Y")]


def test_unanimous_rollup_agreement_rules(spark):
    rows = [("g1", "x"), ("g1", "x"), ("g2", "x"), ("g2", None), ("g3", "x"), ("g3", "y"),
            ("g4", None)]
    df = spark.createDataFrame(rows, "g string, a string")
    out = {r.g: (r.a, r.n) for r in unanimous_rollup(df, ["g"], ["a"], "n").collect()}
    assert out == {"g1": ("x", 2), "g2": ("x", 2), "g3": (None, 2), "g4": (None, 1)}


def test_unanimous_rollup_plan_has_no_expand(spark):
    df = spark.createDataFrame([("g", "x", "y")], "g string, a string, b string")
    plan = unanimous_rollup(df, ["g"], ["a", "b"])._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_conform_schema_casts_adds_and_keeps(spark):
    src = spark.createDataFrame([("7", "x")], "a string, extra string")
    target = spark.createDataFrame([], "a bigint, b string, run_id bigint").schema
    out = conform_schema(src, target, exclude=("run_id",))
    assert out.columns == ["a", "extra", "b"]
    assert dict(out.dtypes) == {"a": "bigint", "extra": "string", "b": "string"}
    assert out.collect()[0].asDict() == {"a": 7, "extra": "x", "b": None}


def test_new_members_only_checks_the_systems_partition(spark):
    dim = spark.createDataFrame([("k1", 1, 1), ("k2", 2, 2), ("k3", 1, None)],
                                "extrn_prod_id string, srce_sys_id bigint, part_srce_sys_id bigint")
    rows = spark.createDataFrame([("k1", 1), ("k2", 1), ("k3", 1)],
                                 "extrn_prod_id string, srce_sys_id bigint")
    out = sorted(r.extrn_prod_id for r in new_members(rows, dim).collect())
    assert out == ["k2", "k3"]


def test_merge_upsert_replaces_inserts_keeps(spark):
    target = spark.createDataFrame([(1, 10, "old", "keep"), (1, 11, "old", "keep"),
                                    (1, None, "nullkey", "t")],
                                   "sys bigint, id bigint, v string, w string")
    source = spark.createDataFrame([(1, 10, "new"), (1, 12, "ins"), (1, None, "nullsrc")],
                                   "sys bigint, id bigint, v string")
    out = merge_upsert(target, source, ["sys", "id"])
    assert out.columns == target.columns
    got = sorted((r.id if r.id is not None else -1, r.v, r.w) for r in out.collect())
    assert got == [(-1, "nullkey", "t"), (-1, "nullsrc", None), (10, "new", None),
                   (11, "old", "keep"), (12, "ins", None)]


def test_merge_upsert_fails_on_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, 1, "a")], "sys bigint, id bigint, v string")
    source = spark.createDataFrame([(1, 2, "x"), (1, 2, "y")], "sys bigint, id bigint, v string")
    with pytest.raises(Exception, match="duplicate source key"):
        merge_upsert(target, source, ["sys", "id"]).collect()


def test_update_and_delete_where_keep_null_predicates(spark):
    df = spark.createDataFrame([(1, False), (2, False), (None, False)], "r bigint, s boolean")
    upd = update_where(df, F.col("r") == 1, {"s": F.lit(True)}).orderBy("r").collect()
    assert [(r.r, r.s) for r in upd] == [(None, False), (1, True), (2, False)]
    kept = delete_where(df, F.col("r") == 2).collect()
    assert sorted(r.r if r.r is not None else -1 for r in kept) == [-1, 1]


def test_number_rows_is_consecutive_and_ordered(spark):
    keys = [(random.randint(0, 5), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(keys, "run bigint, key string").repartition(7)
    out = number_rows(df, ["run", "key"], "n", num_ranges=5).collect()
    ordered = sorted(out, key=lambda r: (r.run, r.key))
    assert [r.n for r in ordered] == list(range(1, 501))


def test_number_within_groups_with_one_hot_group(spark):
    rows = [("hot", i) for i in range(300)] + [("cold", i) for i in range(3)] + [(None, 5)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    out = number_within_groups(df, ["g"], ["v"], "pos", num_ranges=6).collect()
    by = {}
    for r in out:
        by.setdefault(r.g, []).append((r.v, r.pos))
    assert sorted(by["hot"]) == [(i, i + 1) for i in range(300)]
    assert sorted(by["cold"]) == [(0, 1), (1, 2), (2, 3)]
    assert by[None] == [(5, 1)]


def _ledger(spark, rows):
    return spark.createDataFrame(rows, "lock_path string, run_id bigint, lock_sttus boolean, "
                                       "creat_date timestamp")


def test_claims_queue_and_release_exact_paths(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    ledger = _ledger(spark, [("p", 1, False, t), ("q", 1, False, t), ("p ", 1, False, t),
                             ("p", 2, False, t)])
    queued = queue_claims(ledger, 3, ["a", "a", "b"], t)
    assert queued.count() == 6
    released = release_claims(ledger, 1, ["p"]).collect()
    assert sorted((r.lock_path, r.run_id) for r in released) == [("p", 2), ("p ", 1), ("q", 1)]
    assert release_claims(ledger, 1, ["%"]).count() == 4


def test_path_heads_null_times_last_and_ties_to_smaller_run(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    ledger = _ledger(spark, [("p", 5, False, None), ("p", 7, True, t), ("p", 6, False, t),
                             ("q", 9, False, None), ("q", 8, False, None)])
    heads = {r.lock_path: r.head_run_id for r in path_heads(ledger).collect()}
    assert heads == {"p": 6, "q": 8}


def _simulate_rounds(rows):
    """Brute force: grant round by round exactly as the rule states."""
    remaining = list(rows)
    rounds, rnd = {}, 0
    while remaining:
        rnd += 1
        heads = {}
        for path, run, _, ts in remaining:
            key = (ts is None, ts, run)
            if path not in heads or key < heads[path][0]:
                heads[path] = (key, run)
        paths_of = {}
        for path, run, _, _ in remaining:
            paths_of.setdefault(run, set()).add(path)
        granted = {r for r, ps in paths_of.items() if all(heads[p][1] == r for p in ps)}
        if not granted:
            break
        for r in granted:
            rounds[r] = rnd
        remaining = [x for x in remaining if x[1] not in granted]
    return {run: rounds.get(run) for _, run, _, _ in rows}


def test_grant_rounds_match_simulation(spark):
    import datetime as dt
    rng = random.Random(7)
    for trial in range(3):
        rows = []
        for run in range(1, 25):
            start = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 30))
            for path in rng.sample(["a", "b", "c", "d", "e", "f"], rng.randint(1, 3)):
                ts = None if rng.random() < 0.1 else start + dt.timedelta(
                    minutes=rng.choice([0, 0, 5]))
                rows.append((path, run, False, ts))
        out = {r.run_id: r.grant_round for r in grant_rounds(_ledger(spark, rows)).collect()}
        assert out == _simulate_rounds(rows), f"trial {trial}"


def test_grant_rounds_cycle_gets_null(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("a", 1, False, t1), ("b", 1, False, t2), ("a", 2, False, t2), ("b", 2, False, t1),
            ("c", 3, False, t1)]
    out = {r.run_id: r.grant_round for r in grant_rounds(_ledger(spark, rows)).collect()}
    assert out == {1: None, 2: None, 3: 1}


def test_mapping_fan_out_and_split_parts(spark):
    # Made-up contract 1: vendor columns feed one or several targets, parts #1 and #2 merge.
    col_assign = spark.createDataFrame(
        [(1, "PROD", "A", "upc_txt"), (1, "PROD", "A", "pg_sku_num_txt"),
         (1, "PROD", "D1", "pg_sku_base_desc_txt#1"), (1, "PROD", "D2", "pg_sku_base_desc_txt#2"),
         (1, "PROD", "P", "AVG_PRICE"), (1, "PROD", "Gone", "pg_brand_txt"),
         (1, "PROD", "X", "")],
        "cntrt_id bigint, dmnsn_name string, file_col_name string, db_col_name string")
    measures = spark.createDataFrame([("avg_price",)], "measr_phys_name string")
    files = spark.createDataFrame([(1, "f1", ["A", "D2", "D1", "P", "X"])],
                                  "cntrt_id bigint, file_path string, names array<string>")
    maps = kind_mappings(col_assign, "prod")
    cols = ["upc_txt", "pg_sku_num_txt", "pg_sku_base_desc_txt", "avg_price", "pg_brand_txt"]
    slots = file_slots(files, maps, mapped_measures(maps, measures), cols)
    line = slots.withColumn("fields", F.array(F.lit("u1"), F.lit(None).cast("string"),
                                              F.lit("left"), F.lit("9.5"), F.lit("x")))
    out = line.select(*[slot_value(F.col(f"slot_{c}"), F.col("fields"), True, 2).alias(c)
                        for c in cols]).first().asDict()
    assert out == {"upc_txt": "u1", "pg_sku_num_txt": "u1", "pg_sku_base_desc_txt": "left:",
                   "avg_price": "9.5", "pg_brand_txt": None}
    fact = line.select(slot_value(F.col("slot_pg_sku_base_desc_txt"), F.col("fields"), False, 2)
                       .alias("v")).first().v
    assert fact == "left"


def test_columns_that_no_file_splits_are_plain_lookups(spark):
    line = spark.sql("SELECT named_struct('is_split', false, 'positions', array(2)) AS slot, array('a', 'b') AS fields, "
                     "CAST(NULL AS STRUCT<is_split: BOOLEAN, positions: ARRAY<INT>>) AS none")
    values = [slot_value(F.col(c), F.col("fields"), True, 0) for c in ("slot", "none")]
    assert tuple(line.select(*values).first()) == ("b", None)
    assert "concat_ws" not in str(values[0])
