"""File selection and loading rules on a hand-built landing (all rows are made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from feedmart.plans.loading import mapped_rows, parse_kind
from feedmart.sources.delivery import Landing, effective_run_files

T0 = dt.datetime(2024, 1, 1)


def _landing(spark, files, lines, patterns, mappings, measures=()):
    df = spark.createDataFrame(
        [(p, p.rsplit("/", 1)[-1], a, 1, T0 + dt.timedelta(hours=h)) for p, a, h in files],
        "file_path string, file_name string, archive_name string, size_bytes bigint, "
        "landed_ts timestamp")
    dl = spark.createDataFrame(lines, "file_path string, line_no bigint, line string")
    cf = spark.createDataFrame(patterns, "cntrt_id bigint, dmnsn_name string, file_patrn string, "
                                         "dlmtr_id bigint")
    delims = spark.createDataFrame([(1, ",", "comma"), (2, "|", "pipe")],
                                   "dlmtr_id bigint, dlmtr_val string, dlmtr_desc string")
    ca = spark.createDataFrame(mappings, "cntrt_id bigint, dmnsn_name string, "
                                         "file_col_name string, db_col_name string")
    ml = spark.createDataFrame([(m, "TP") for m in measures] or [("none", "TP")],
                               "measr_phys_name string, fact_type_code string")
    return Landing(df, dl, cf, delims, ca, ml)


def test_selection_rules(spark):
    files = [("W/x_prod_12.csv", None, 0), ("W/x_prod_123.csv", None, 0),
             ("W/x_prod_12_part2.csv", None, 0), ("W/x_fact_12.csv.gz", None, 0),
             ("W/x_12.zip", None, 0), ("W/x_13.ZIP", None, 0),
             ("W/x_13/x_prod_13.csv", "x_13.ZIP", 1), ("W/x_prod_13.csv", None, 0),
             ("W/x_prodx_14.csv", None, 0), ("W/y_prod_15.csv", None, 0),
             ("W/readme.txt", None, 0)]
    patterns = [(1, "PROD_HIER", "x_prod_%.csv", 1), (1, "PROD_HIER", "x_prod_%.csv", 1),
                (1, "fact", "x_fact_%.csv", 1), (2, "Product", "y_prod_%.csv", 1)]
    land = _landing(spark, files, [], patterns, [])
    got = sorted((r.cntrt_id, r.file_kind, r.run_id, r.file_path, r.from_archive)
                 for r in effective_run_files(land).collect())
    assert got == [
        (1, "fact", 12, "W/x_fact_12.csv.gz", False),
        (1, "prod", 12, "W/x_prod_12.csv", False),
        (1, "prod", 12, "W/x_prod_12_part2.csv", False),
        (1, "prod", 13, "W/x_13/x_prod_13.csv", True),
        (1, "prod", 123, "W/x_prod_123.csv", False),
    ]


def test_load_rules_split_measures_and_header_mismatch(spark):
    files = [("W/a_prod_1.csv", None, 0), ("W/a_prod_2_p1.csv", None, 0),
             ("W/a_prod_2_p2.csv", None, 0), ("W/a_fact_1.txt", None, 0)]
    lines = [
        ("W/a_prod_1.csv", 1, " UPC , Cat ,D1,D2,Price,Extra"),
        ("W/a_prod_1.csv", 2, "u1,c,left,,1.5,z"),
        ("W/a_prod_1.csv", 2, "u1,c,left,,1.5,z"),            # captured twice
        ("W/a_prod_1.csv", 3, "u1,c,left,,1.5,zz"),           # same mapped row again
        ("W/a_prod_1.csv", 4, "u2,c,l2,r2,,z"),               # empty measure: dropped
        ("W/a_prod_1.csv", 5, ""),                            # blank line
        ("W/a_prod_1.csv", 6, "u3"),                          # truncated line
        ("W/a_prod_2_p1.csv", 1, "UPC,Cat"), ("W/a_prod_2_p1.csv", 2, "u9,c"),
        ("W/a_prod_2_p2.csv", 1, "Cat,UPC"), ("W/a_prod_2_p2.csv", 2, "c,u9"),
        ("W/a_fact_1.txt", 1, "UPC|T1|T2"), ("W/a_fact_1.txt", 2, "u1||b"),
        ("W/a_fact_1.txt", 3, "u1||b"),
    ]
    patterns = [(1, "PROD", "a_prod_%", 1), (1, "FACT", "a_fact_%", 2)]
    mappings = [(1, "PROD", "UPC", "upc_txt"), (1, "PROD", "Cat", "PG_CATEG_TXT"),
                (1, "PROD", "D1", "pg_sku_base_desc_txt#1"),
                (1, "PROD", "D2", "pg_sku_base_desc_txt#2"), (1, "PROD", "Price", "avg_price"),
                (1, "PROD", "Extra", ""), (1, "FACT", "UPC", "upc_txt"),
                (1, "FACT", "T1", "promo_type#1"), (1, "FACT", "T2", "promo_type#2")]
    # A mapped measure that the file lacks drops no row.
    mappings += [(1, "PROD", "Gone", "acv_mm_val")]
    land = _landing(spark, files, lines, patterns, mappings, ["avg_price", "acv_mm_val"])
    prod = parse_kind(land, "prod")
    rows = sorted(mapped_rows(prod, "prod").select(
        "run_id", "upc_txt", "pg_categ_txt", "pg_sku_base_desc_txt", "avg_price").collect())
    assert [tuple(r) for r in rows] == [(1, "u1", "c", "left:", "1.5")]
    rejected = [tuple(r) for r in prod.rejected.select("run_id", "reason").collect()]
    assert rejected == [(2, "files of the run have different header lists")]
    fact = mapped_rows(parse_kind(land, "fact"), "fact").orderBy("line_no").collect()
    assert [(r.line_no, r.upc_txt, r.promo_type) for r in fact] == [(2, "u1", "b"), (3, "u1", "b")]


def test_first_per_group_carries_sort_columns_once(spark, capsys):
    from feedmart.operators.selection import asc, desc, first_per_group
    df = spark.createDataFrame([(1, 2, "b", {"x": 1}), (1, 2, "a", {"x": 2}), (1, 1, None, {"x": 3})],
                               "k int, n int, v string, m map<string, int>")
    order = [desc("n"), asc("v")]
    kept = first_per_group(df, ["k"], order, ["v", "k", "n"])
    assert kept.columns == ["v", "k", "n"] and [tuple(r) for r in kept.collect()] == [("a", 1, 2)]
    kept.explain()
    assert "min_by" not in capsys.readouterr().out
    # Maps have no order, but can be carried along.
    assert first_per_group(df, ["k"], order).first().m == {"x": 2}
