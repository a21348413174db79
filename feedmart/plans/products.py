"""Jobs over staged products (``prod_stage``) and the product dimension (``prod_sdim``).

The new-product flow: keep each product's latest version within a run, derive one category-level
parent row per (category, super-category) whose attributes keep a value only when the group
agrees, build natural keys and keep the keys that the run's source system does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.dates import date_class, normalize_date
from feedmart.functions.keys import natural_key, parent_key
from feedmart.operators.mapping import PRODUCT_ATTRIBUTES, PRODUCT_COLUMNS
from feedmart.operators.members import new_members
from feedmart.operators.rollup import unanimous_rollup
from feedmart.operators.schema import conform_schema
from feedmart.operators.selection import asc, desc, first_per_group
from feedmart.sources.staging import write_run_files
from feedmart.sources.tables import read_table

STAGE_COLUMNS = ["run_id", "srce_sys_id", "cntrt_id", *PRODUCT_COLUMNS]
VERSION_KEYS = ["run_id", "pg_categ_txt", "pg_super_categ_txt", "upc_txt"]
# System columns of the dimension that a staged row never carries.
DIMENSION_SYSTEM_COLUMNS = ("prod_skid", "run_id", "cntrt_id", "srce_sys_id", "part_srce_sys_id")


def latest_versions(stage: DataFrame) -> DataFrame:
    """One row per (run, category, super-category, UPC), NULLs equal: the latest normalised
    selling date (NULL last), ties broken by the remaining staged columns ascending, NULLs last.
    Rows without a category are dropped afterwards. ``last_sellg_txt`` comes back normalised."""
    dated = stage.withColumn("_date", normalize_date("last_sellg_txt"))
    tie_break = [c for c in STAGE_COLUMNS if c not in VERSION_KEYS]
    kept = first_per_group(dated, VERSION_KEYS,
                           [desc("_date"), *[asc(c) for c in tie_break]],
                           [*STAGE_COLUMNS, "_date"])
    return (kept.where(F.col("pg_categ_txt").isNotNull())
            .withColumn("last_sellg_txt", F.col("_date")).drop("_date")
            .select(*STAGE_COLUMNS))


def parent_rows(leaves: DataFrame, count_col: str | None = None) -> DataFrame:
    """Category-level parents of kept leaves, per run (and its source system and contract)."""
    return unanimous_rollup(
        leaves, ["run_id", "srce_sys_id", "cntrt_id", "pg_categ_txt", "pg_super_categ_txt"],
        PRODUCT_ATTRIBUTES, count_col)


def keyed_products(stage: DataFrame) -> DataFrame:
    """Kept leaves plus parents, with ``extrn_prod_id`` (a UPC-less leaf and its parent share it)."""
    leaves = latest_versions(stage)
    parents = parent_rows(leaves)
    stacked = leaves.unionByName(parents, allowMissingColumns=True)
    return stacked.withColumn("extrn_prod_id", natural_key())


def new_products_frame(stage: DataFrame, dimension: DataFrame) -> DataFrame:
    """Keyed products whose (key, source system) the dimension's system partition lacks."""
    fresh = new_members(keyed_products(stage), dimension)
    return fresh.select(
        F.lit(None).cast("bigint").alias("prod_skid"), "extrn_prod_id", "run_id",
        F.lit(0).cast("int").alias("cntrt_id"), "srce_sys_id", *PRODUCT_COLUMNS)


def new_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every staged run: latest versions plus parents, keyed, minus known products."""
    return new_products_frame(read_table(spark, folder, "prod_stage"),
                              read_table(spark, folder, "prod_sdim"))


def export_new_products(df: DataFrame, out: str, runs: DataFrame | None = None) -> None:
    """Export each run's new products as a single parquet file under ``out/run_id=<run>/``.

    ``runs`` (``run_id``) names all runs that were searched: one that has no new products now, but was
    exported before, is left with an empty export.
    """
    write_run_files(df, out, runs)


def latest_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Within each staged run, the most recently sold version of every product."""
    return latest_versions(read_table(spark, folder, "prod_stage"))


def category_parent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One parent row per run, category and super-category, with unanimous attributes."""
    leaves = latest_versions(read_table(spark, folder, "prod_stage"))
    parents = unanimous_rollup(leaves, ["run_id", "pg_categ_txt", "pg_super_categ_txt"],
                               PRODUCT_ATTRIBUTES, "n_leaves")
    return parents.select("run_id", "pg_categ_txt", "pg_super_categ_txt",
                          parent_key().alias("extrn_prod_id"), "n_leaves", *PRODUCT_ATTRIBUTES)


def product_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged row with its natural key, normalised date, date class and whether it can be
    keyed (rows without a category cannot)."""
    stage = read_table(spark, folder, "prod_stage")
    return stage.select(
        *STAGE_COLUMNS,
        natural_key().alias("extrn_prod_id"),
        normalize_date("last_sellg_txt").alias("last_sellg_date"),
        date_class("last_sellg_txt").alias("date_class"),
        F.col("pg_categ_txt").isNotNull().alias("keyable"),
        F.when(F.col("pg_categ_txt").isNull(), F.lit("no category")).alias("unkeyed_reason"),
        F.when(F.col("upc_txt").isNull(), F.lit("parent-level")).otherwise(F.lit("leaf"))
        .alias("key_level"))


def product_snapshot_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per source system and natural key over all runs: the latest version (date, then run)."""
    stage = read_table(spark, folder, "prod_stage").where(F.col("pg_categ_txt").isNotNull())
    dated = stage.withColumn("_date", normalize_date("last_sellg_txt")) \
        .withColumn("extrn_prod_id", natural_key())
    rest = ["cntrt_id", "upc_txt", "pg_categ_txt", "pg_super_categ_txt", "last_sellg_txt",
            *PRODUCT_ATTRIBUTES]
    kept = first_per_group(dated, ["srce_sys_id", "extrn_prod_id"],
                           [desc("_date"), desc("run_id"), *[asc(c) for c in rest]],
                           ["srce_sys_id", "extrn_prod_id", "run_id", "_date", *PRODUCT_ATTRIBUTES])
    return kept.select("srce_sys_id", "extrn_prod_id", "run_id",
                       F.col("_date").alias("last_sellg_txt"), *PRODUCT_ATTRIBUTES)


def changed_known_products(spark: SparkSession, folder: str) -> DataFrame:
    """Kept leaves already in the dimension whose attributes differ, one row per column."""
    leaves = latest_versions(read_table(spark, folder, "prod_stage")) \
        .where(F.col("upc_txt").isNotNull()).withColumn("extrn_prod_id", natural_key())
    dim = read_table(spark, folder, "prod_sdim").where(
        F.col("part_srce_sys_id") == F.col("srce_sys_id"))
    pairs = leaves.alias("s").join(dim.alias("d"), ["extrn_prod_id", "srce_sys_id"])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"d.{c}").alias("old_value"),
                 F.col(f"s.{c}").alias("new_value")) for c in PRODUCT_ATTRIBUTES]))
    return (pairs.select(F.col("s.run_id").alias("run_id"), "extrn_prod_id",
                         F.col("d.prod_skid").alias("prod_skid"), stacked.alias("c"))
            .where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
            .select("run_id", "extrn_prod_id", "prod_skid", "c.column_name", "c.old_value",
                    "c.new_value"))


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per source system and natural key: first and last run, runs, rows and distinct brands."""
    stage = read_table(spark, folder, "prod_stage").where(F.col("pg_categ_txt").isNotNull())
    return stage.withColumn("extrn_prod_id", natural_key()).groupBy(
        "srce_sys_id", "extrn_prod_id").agg(
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
        F.countDistinct("run_id").alias("n_runs"), F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("pg_brand_txt").alias("n_brands"))


def natural_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of a run that stand for both a UPC-less product and a parent, or for several leaves."""
    stage = read_table(spark, folder, "prod_stage").where(F.col("pg_categ_txt").isNotNull())
    leaf_keys = stage.withColumn("extrn_prod_id", natural_key()).groupBy(
        "run_id", "extrn_prod_id").agg(
        F.count(F.lit(1)).alias("n_leaf_rows"),
        F.count(F.when(F.col("upc_txt").isNull(), F.lit(1))).alias("_n_upcless"),
        F.min(F.struct("upc_txt", "pg_categ_txt", "pg_super_categ_txt")).alias("_lo"),
        F.max(F.struct("upc_txt", "pg_categ_txt", "pg_super_categ_txt")).alias("_hi"))
    parents = stage.select("run_id", parent_key().alias("extrn_prod_id")).distinct() \
        .withColumn("has_parent", F.lit(True))
    joined = leaf_keys.join(parents, ["run_id", "extrn_prod_id"], "left").withColumn(
        "has_parent", F.coalesce("has_parent", F.lit(False)))
    collide = (F.col("has_parent") & (F.col("_n_upcless") > 0)) | ~F.col("_lo").eqNullSafe(F.col("_hi"))
    return joined.where(collide).select("run_id", "extrn_prod_id", "n_leaf_rows", "has_parent")


def category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Categories staged under two or more super-categories within a source system."""
    stage = read_table(spark, folder, "prod_stage").where(
        F.col("pg_categ_txt").isNotNull() & F.col("pg_super_categ_txt").isNotNull())
    per_super = stage.groupBy("srce_sys_id", "pg_categ_txt", "pg_super_categ_txt").agg(
        F.count(F.lit(1)).alias("_rows"))
    return (per_super.groupBy("srce_sys_id", "pg_categ_txt").agg(
        F.count(F.lit(1)).alias("n_supers"),
        F.array_join(F.array_sort(F.collect_list("pg_super_categ_txt")), ",").alias("supers"),
        F.sum("_rows").alias("n_rows"))
        .where(F.col("n_supers") >= 2))


def selling_date_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged run: how many selling dates are valid, sentinel, invalid, missing or padded."""
    stage = read_table(spark, folder, "prod_stage")
    cls = date_class("last_sellg_txt")
    raw = F.col("last_sellg_txt")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return stage.groupBy("run_id").agg(
        n(cls == "valid").alias("n_valid"), n(cls == "sentinel").alias("n_sentinel"),
        n(cls == "invalid").alias("n_invalid"), n(cls == "missing").alias("n_missing"),
        n(raw.isNotNull() & (F.trim(raw) != raw)).alias("n_padded"))


def approx_distinct_products_per_run(spark: SparkSession, folder: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Per staged run and source system: rows, and HyperLogLog++ estimates of distinct UPCs and
    categories (never above the row count)."""
    stage = read_table(spark, folder, "prod_stage")
    out = stage.groupBy("run_id", "srce_sys_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("upc_txt", rsd).alias("approx_upcs"),
        F.approx_count_distinct("pg_categ_txt", rsd).alias("approx_categories"))
    return out.select("run_id", "srce_sys_id", "n_rows",
                      F.least("approx_upcs", "n_rows").alias("approx_upcs"),
                      F.least("approx_categories", "n_rows").alias("approx_categories"))


def conform_products_to_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows shaped to the dimension: input columns first, then the dimension's missing
    columns (except its system columns) as typed NULLs."""
    stage = read_table(spark, folder, "prod_stage")
    dim_schema = read_table(spark, folder, "prod_sdim").schema
    return conform_schema(stage, dim_schema, exclude=DIMENSION_SYSTEM_COLUMNS)


# Reference SQL (DuckDB dialect) over the same tables, used by the tests.

_ATTRS_SQL = ", ".join(PRODUCT_ATTRIBUTES)
_ATTRS_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in PRODUCT_ATTRIBUTES)
NORMALIZED_DATE_SQL = """CASE
    WHEN trim(last_sellg_txt) = 'NOT APPLICABLE' THEN '1991-04-15'
    WHEN regexp_full_match(trim(last_sellg_txt), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        THEN strftime(try_strptime(trim(last_sellg_txt), '%Y-%m-%d'), '%Y-%m-%d') END"""
NATURAL_KEY_SQL = """CASE
    WHEN upc_txt IS NOT NULL AND pg_super_categ_txt IS NOT NULL
        THEN upc_txt || ';' || pg_categ_txt || ';' || pg_super_categ_txt
    WHEN upc_txt IS NOT NULL THEN upc_txt || ';' || pg_categ_txt || ';NOT APPLICABLE'
    WHEN pg_super_categ_txt IS NOT NULL THEN pg_categ_txt || ';' || pg_super_categ_txt
    ELSE pg_categ_txt END"""
PARENT_KEY_SQL = """CASE WHEN pg_super_categ_txt IS NOT NULL
    THEN pg_categ_txt || ';' || pg_super_categ_txt ELSE pg_categ_txt END"""
_UNANIMOUS_SQL = ", ".join(f"CASE WHEN min({c}) = max({c}) THEN min({c}) END AS {c}"
                           for c in PRODUCT_ATTRIBUTES)

LATEST_VERSIONS_CTE_SQL = f"""
latest AS (
    SELECT run_id, srce_sys_id, cntrt_id, upc_txt, pg_categ_txt, pg_super_categ_txt,
           d AS last_sellg_txt, {_ATTRS_SQL}
    FROM (SELECT *, row_number() OVER (
              PARTITION BY run_id, pg_categ_txt, pg_super_categ_txt, upc_txt
              ORDER BY d DESC NULLS LAST, srce_sys_id ASC NULLS LAST, cntrt_id ASC NULLS LAST,
                       last_sellg_txt ASC NULLS LAST, {_ATTRS_ORDER_SQL}) AS rn
          FROM (SELECT *, {NORMALIZED_DATE_SQL} AS d FROM prod_stage))
    WHERE rn = 1 AND pg_categ_txt IS NOT NULL)"""

LATEST_PRODUCT_VERSIONS_SQL = f"WITH {LATEST_VERSIONS_CTE_SQL} SELECT * FROM latest"

CATEGORY_PARENT_ROWS_SQL = f"""
WITH {LATEST_VERSIONS_CTE_SQL}
SELECT run_id, pg_categ_txt, pg_super_categ_txt, {PARENT_KEY_SQL} AS extrn_prod_id,
       count(*)::BIGINT AS n_leaves, {_UNANIMOUS_SQL}
FROM latest GROUP BY run_id, pg_categ_txt, pg_super_categ_txt
"""

NEW_PRODUCTS_SQL = f"""
WITH {LATEST_VERSIONS_CTE_SQL},
parents AS (SELECT run_id, srce_sys_id, cntrt_id, NULL::VARCHAR AS upc_txt, pg_categ_txt,
                   pg_super_categ_txt, NULL::VARCHAR AS last_sellg_txt, {_UNANIMOUS_SQL}
            FROM latest GROUP BY run_id, srce_sys_id, cntrt_id, pg_categ_txt, pg_super_categ_txt),
keyed AS (SELECT {NATURAL_KEY_SQL} AS extrn_prod_id, *
          FROM (SELECT * FROM latest UNION ALL SELECT * FROM parents))
SELECT NULL::BIGINT AS prod_skid, extrn_prod_id, run_id, 0::INTEGER AS cntrt_id, srce_sys_id,
       upc_txt, pg_categ_txt, pg_super_categ_txt, last_sellg_txt, {_ATTRS_SQL}
FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM prod_sdim d WHERE d.extrn_prod_id = k.extrn_prod_id
                  AND d.srce_sys_id = k.srce_sys_id AND d.part_srce_sys_id = k.srce_sys_id)
"""

PRODUCT_SNAPSHOT_LATEST_SQL = f"""
SELECT srce_sys_id, extrn_prod_id, run_id, d AS last_sellg_txt, {_ATTRS_SQL}
FROM (SELECT *, row_number() OVER (
          PARTITION BY srce_sys_id, extrn_prod_id
          ORDER BY d DESC NULLS LAST, run_id DESC, cntrt_id ASC NULLS LAST,
                   upc_txt ASC NULLS LAST, pg_categ_txt ASC NULLS LAST,
                   pg_super_categ_txt ASC NULLS LAST, last_sellg_txt ASC NULLS LAST,
                   {_ATTRS_ORDER_SQL}) AS rn
      FROM (SELECT *, {NORMALIZED_DATE_SQL} AS d, {NATURAL_KEY_SQL} AS extrn_prod_id
            FROM prod_stage WHERE pg_categ_txt IS NOT NULL))
WHERE rn = 1
"""

CHANGED_KNOWN_PRODUCTS_SQL = f"""
WITH {LATEST_VERSIONS_CTE_SQL},
pairs AS (SELECT s.run_id, d.prod_skid, s.extrn_prod_id,
                 {", ".join(f"s.{c} AS s_{c}, d.{c} AS d_{c}" for c in PRODUCT_ATTRIBUTES)}
          FROM (SELECT *, {NATURAL_KEY_SQL} AS extrn_prod_id FROM latest
                WHERE upc_txt IS NOT NULL) s
          JOIN prod_sdim d ON d.extrn_prod_id = s.extrn_prod_id
               AND d.srce_sys_id = s.srce_sys_id AND d.part_srce_sys_id = s.srce_sys_id)
{" UNION ALL ".join(
    f"SELECT run_id, extrn_prod_id, prod_skid, '{c}' AS column_name, d_{c} AS old_value, "
    f"s_{c} AS new_value FROM pairs WHERE d_{c} IS DISTINCT FROM s_{c}"
    for c in PRODUCT_ATTRIBUTES)}
"""

PRODUCT_HISTORY_SQL = f"""
SELECT srce_sys_id, extrn_prod_id, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       count(DISTINCT run_id)::BIGINT AS n_runs, count(*)::BIGINT AS n_rows,
       count(DISTINCT pg_brand_txt)::BIGINT AS n_brands
FROM (SELECT *, {NATURAL_KEY_SQL} AS extrn_prod_id FROM prod_stage
      WHERE pg_categ_txt IS NOT NULL)
GROUP BY srce_sys_id, extrn_prod_id
"""

NATURAL_KEY_COLLISIONS_SQL = f"""
WITH s AS (SELECT *, {NATURAL_KEY_SQL} AS k, {PARENT_KEY_SQL} AS pk FROM prod_stage
           WHERE pg_categ_txt IS NOT NULL),
lk AS (SELECT run_id, k, count(*) AS n_leaf_rows,
              count(*) FILTER (WHERE upc_txt IS NULL) AS n_upcless,
              count(DISTINCT coalesce(upc_txt, chr(0)) || chr(1) || pg_categ_txt || chr(1) ||
                             coalesce(pg_super_categ_txt, chr(0))) AS n_triples
       FROM s GROUP BY run_id, k),
pk AS (SELECT DISTINCT run_id, pk FROM s)
SELECT lk.run_id, lk.k AS extrn_prod_id, lk.n_leaf_rows::BIGINT AS n_leaf_rows,
       pk.pk IS NOT NULL AS has_parent
FROM lk LEFT JOIN pk ON lk.run_id = pk.run_id AND lk.k = pk.pk
WHERE (pk.pk IS NOT NULL AND lk.n_upcless > 0) OR lk.n_triples > 1
"""

CATEGORY_CONFLICTS_SQL = """
SELECT srce_sys_id, pg_categ_txt, count(DISTINCT pg_super_categ_txt)::BIGINT AS n_supers,
       array_to_string(list_sort(list(DISTINCT pg_super_categ_txt)), ',') AS supers,
       count(*)::BIGINT AS n_rows
FROM prod_stage WHERE pg_categ_txt IS NOT NULL AND pg_super_categ_txt IS NOT NULL
GROUP BY srce_sys_id, pg_categ_txt HAVING count(DISTINCT pg_super_categ_txt) >= 2
"""

SELLING_DATE_QUALITY_SQL = """
WITH c AS (
    SELECT run_id, last_sellg_txt AS raw, trim(last_sellg_txt) AS t,
           CASE WHEN trim(last_sellg_txt) IS NULL OR trim(last_sellg_txt) = '' THEN 'missing'
                WHEN trim(last_sellg_txt) = 'NOT APPLICABLE' THEN 'sentinel'
                WHEN regexp_full_match(trim(last_sellg_txt), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     AND try_strptime(trim(last_sellg_txt), '%Y-%m-%d') IS NOT NULL THEN 'valid'
                ELSE 'invalid' END AS cls
    FROM prod_stage)
SELECT run_id, count(*) FILTER (WHERE cls = 'valid')::BIGINT AS n_valid,
       count(*) FILTER (WHERE cls = 'sentinel')::BIGINT AS n_sentinel,
       count(*) FILTER (WHERE cls = 'invalid')::BIGINT AS n_invalid,
       count(*) FILTER (WHERE cls = 'missing')::BIGINT AS n_missing,
       count(*) FILTER (WHERE raw IS NOT NULL AND t <> raw)::BIGINT AS n_padded
FROM c GROUP BY run_id
"""

CONFORM_PRODUCTS_TO_DIM_SQL = """
SELECT *, NULL::VARCHAR AS extrn_prod_id, NULL::BIGINT AS secure_group_key FROM prod_stage
"""
