"""Property tests of core operators against plain-Python versions (generated rows)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmart.operators.numbering import number_within_groups
from feedmart.operators.rollup import unanimous_rollup
from feedmart.operators.selection import asc, desc, first_per_group

KEYS = st.sampled_from(["a", "b", None])
DATES = st.sampled_from(["2024-01-05", "2024-02-01", "2023-12-31", None])
BRANDS = st.sampled_from(["X", "Y", "x ", None])
ROWS = st.lists(st.tuples(KEYS, DATES, BRANDS, st.integers(0, 3)), min_size=1, max_size=30)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sort_key(row):
    _, d, brand, n = row
    # latest date first (NULL last), then brand ascending (NULL last), then n ascending
    return (d is None, [-ord(c) for c in d] if d else [], brand is None, brand or "", n)


@SETTINGS
@given(rows=ROWS)
def test_first_per_group_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, d string, brand string, n int").repartition(3)
    got = {r.k: (r.d, r.brand, r.n) for r in first_per_group(
        df, ["k"], [desc("d"), asc("brand"), asc("n")]).collect()}
    want = {}
    for row in sorted(rows, key=_sort_key):
        want.setdefault(row[0], row[1:])
    assert got == want


@SETTINGS
@given(rows=ROWS)
def test_unanimous_rollup_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, d string, brand string, n int")
    got = {r.k: r.brand for r in unanimous_rollup(df, ["k"], ["brand"]).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        values = {r[2] for r in rows if r[0] == k and r[2] is not None}
        want[k] = values.pop() if len(values) == 1 else None
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(KEYS, st.integers(0, 50)), min_size=1, max_size=40, unique=True))
def test_number_within_groups_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int")
    got = {(r.g, r.v): r.pos for r in number_within_groups(df, ["g"], ["v"], "pos",
                                                            num_ranges=4).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, v in enumerate(sorted(r[1] for r in rows if r[0] == g), start=1):
            want[(g, v)] = i
    assert got == want


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    from feedmart.plans import keys, loading, products

    def run():
        return {
            "facts": sorted(map(tuple, loading.load_fact_files(spark, sf0001).collect()),
                            key=repr),
            "latest": sorted(map(tuple, products.latest_product_versions(spark, sf0001)
                                 .collect()), key=repr),
            "keys": sorted(map(tuple, keys.assign_product_keys(spark, sf0001).collect()),
                           key=repr),
        }

    before = run()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
