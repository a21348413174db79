"""Surrogate keys and the product dimension.

Surrogate ids belong to a (run, natural key) pair and live in a registry (``prod_skid_seq``). Pairs
already registered reuse their smallest id; new pairs get ids above every registered id, numbered
in (run, key) order by the parallel row numbering, so a replay computes the same ids and, once the
pairs are registered, registers nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.dates import normalize_date
from feedmart.functions.keys import natural_key, parent_key
from feedmart.operators.changes import merge_upsert
from feedmart.operators.mapping import PRODUCT_ATTRIBUTES, PRODUCT_COLUMNS
from feedmart.operators.members import new_members
from feedmart.operators.numbering import number_rows, spread, tasks_for
from feedmart.operators.security import add_security_key, contracts_of, resolve_security_keys
from feedmart.operators.selection import asc, desc, first_per_group
from feedmart.plans.ledger import claimed
from feedmart.plans.loading import load_kind
from feedmart.plans.products import (NATURAL_KEY_SQL, NORMALIZED_DATE_SQL, STAGE_COLUMNS, VERSION_KEYS,
                                     latest_versions, parent_rows)
from feedmart.session import ensure_checkpoint_dir
from feedmart.sources.staging import exclusive, path_exists, read_current, replace_table
from feedmart.sources.tables import read_table

DIMENSION_KEYS = ["srce_sys_id", "prod_skid"]


def assign_keys(pairs: DataFrame, registry: DataFrame, pair_cols: list[str], id_col: str,
                registry_key: str = "key", registry_id: str | None = None,
                taken: DataFrame | None = None) -> DataFrame:
    """Give each distinct pair an id: the registry's smallest id for the pair, else a new id
    above the registry's largest, numbered in pair order. Adds ``newly_registered``. New ids also lie
    above those of ``taken``, a table with the same id column."""
    registry_id = registry_id or id_col
    run_col, key_col = pair_cols
    reg = registry.groupBy(F.col("run_id").alias(run_col), F.col(registry_key).alias(key_col)).agg(
        F.min(registry_id).alias("_known"))
    ids = registry.select(registry_id)
    ids = ids if taken is None else ids.unionByName(taken.select(registry_id))
    top = ids.agg(F.coalesce(F.max(registry_id), F.lit(0)).alias("_top"))
    known = pairs.join(reg, [run_col, key_col], "left")
    old = known.where(F.col("_known").isNotNull()).select(
        *pairs.columns, F.col("_known").alias(id_col), F.lit(False).alias("newly_registered"))
    fresh = number_rows(known.where(F.col("_known").isNull()).drop("_known"),
                        [run_col, key_col], "_n")
    fresh = fresh.crossJoin(F.broadcast(top)).select(
        *pairs.columns, (F.col("_top") + F.col("_n")).cast("bigint").alias(id_col),
        F.lit(True).alias("newly_registered"))
    return old.unionByName(fresh)


def product_key_pairs(stage: DataFrame) -> DataFrame:
    """Distinct (run_id, extrn_prod_id) of staged rows with a category, plus each run's parent
    keys (raw text)."""
    s = stage.where(F.col("pg_categ_txt").isNotNull())
    leaves = s.select("run_id", natural_key().alias("extrn_prod_id"))
    parents = s.select("run_id", parent_key().alias("extrn_prod_id"))
    return leaves.unionByName(parents).distinct()


def assign_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate ids for every natural product key of each staged run."""
    pairs = product_key_pairs(read_table(spark, folder, "prod_stage"))
    out = assign_keys(pairs, read_table(spark, folder, "prod_skid_seq"),
                      ["run_id", "extrn_prod_id"], "prod_skid")
    return out.select("run_id", "extrn_prod_id", "prod_skid", "newly_registered")


def register_new_keys(assigned: DataFrame, registry_path: str, id_col: str = "prod_skid",
                      key_col: str = "extrn_prod_id") -> None:
    """Append the newly registered pairs to the registry folder (``id, run_id, key``).

    Pairs already in the registry are skipped, so a replayed run registers nothing.
    """
    spark = assigned.sparkSession
    new = assigned.where("newly_registered").select(
        F.col(id_col), F.col("run_id").cast("bigint"), F.col(key_col).alias("key"))
    try:
        existing = spark.read.parquet(registry_path)
        new = new.join(existing.select("run_id", "key"), ["run_id", "key"], "left_anti")
    except Exception as exc:  # the registry folder does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    new.write.mode("append").parquet(registry_path)


def publish_product_dim_at(spark: SparkSession, folder: str, dim_path: str, ledger_path: str,
                           run_id: int) -> None:
    """Publish into the dimension table at ``dim_path`` under a claim in the ledger at
    ``ledger_path``: queue the claim, proceed only when the run heads it, write the upserted
    dimension, then release the claim (also when the write fails). A blocked
    run keeps its place in the queue."""
    with claimed(spark, ledger_path, run_id, [dim_path]):
        current = (read_current(spark, dim_path) if path_exists(spark, dim_path)
                   else read_table(spark, folder, "prod_sdim"))
        replace_table(merge_upsert(current, publish_source(spark, folder), DIMENSION_KEYS),
                      dim_path)


def market_key_pairs(markets: DataFrame) -> DataFrame:
    return markets.where(F.col("extrn_mkt_id").isNotNull()).select(
        "cntrt_id", "run_id", "extrn_mkt_id").distinct()


def assign_market_keys(spark: SparkSession, folder: str, registry: DataFrame | None = None) -> DataFrame:
    """Surrogate market ids for every (run, market) of the landed market deliveries."""
    pairs = market_key_pairs(load_kind(spark, folder, "mkt"))
    if registry is None:
        registry = spark.createDataFrame([], "mkt_skid bigint, run_id bigint, key string")
    out = assign_keys(pairs, registry, ["run_id", "extrn_mkt_id"], "mkt_skid")
    return out.select("cntrt_id", "run_id", "extrn_mkt_id", "mkt_skid")


def register_market_keys(spark: SparkSession, folder: str, registry_path: str) -> DataFrame:
    """Assign market keys against the registry at ``registry_path`` (created when missing) and
    append the new (run, market) pairs; a replayed run registers nothing and gets the same ids. A lock
    file beside the registry makes jobs that register at once take turns."""
    pairs = market_key_pairs(load_kind(spark, folder, "mkt"))
    with exclusive(spark, f"{registry_path.rstrip('/')}.lock", wait=3600):
        registry = (spark.read.parquet(registry_path) if path_exists(spark, registry_path)
                    else spark.createDataFrame([], "mkt_skid bigint, run_id bigint, key string"))
        assigned = assign_keys(pairs, registry, ["run_id", "extrn_mkt_id"], "mkt_skid").checkpoint()
        register_new_keys(assigned, registry_path, id_col="mkt_skid", key_col="extrn_mkt_id")
    return assigned.select("cntrt_id", "run_id", "extrn_mkt_id", "mkt_skid")


def leaf_versions_by_key(stage: DataFrame) -> DataFrame:
    """Per (run, leaf key): the latest staged row (leaves have a UPC and a category)."""
    leaves = (stage.where(F.col("upc_txt").isNotNull() & F.col("pg_categ_txt").isNotNull())
              .withColumn("extrn_prod_id", natural_key())
              .withColumn("_date", normalize_date("last_sellg_txt")))
    rest = [c for c in STAGE_COLUMNS if c != "run_id"]
    kept = first_per_group(leaves, ["run_id", "extrn_prod_id"],
                           [desc("_date"), *[asc(c) for c in rest]],
                           ["run_id", "extrn_prod_id", *STAGE_COLUMNS[1:], "_date"])
    return kept.withColumn("last_sellg_txt", F.col("_date")).drop("_date")


def dimension_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Shape keyed rows as dimension rows, tagged with their run contract's security key."""
    tagged = add_security_key(df, keys)
    return tagged.select(
        "prod_skid", "extrn_prod_id", "run_id", F.lit(0).cast("bigint").alias("cntrt_id"),
        "srce_sys_id", F.col("srce_sys_id").alias("part_srce_sys_id"), *PRODUCT_COLUMNS,
        "secure_group_key")


def publish_source(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed, security-tagged staged leaves for every registry row of a staged run."""
    stage = read_table(spark, folder, "prod_stage")
    registry = read_table(spark, folder, "prod_skid_seq").select(
        "prod_skid", "run_id", F.col("key").alias("extrn_prod_id"))
    keyed = registry.join(leaf_versions_by_key(stage), ["run_id", "extrn_prod_id"])
    keys = resolve_security_keys(contracts_of(keyed, read_table(spark, folder, "contract")),
                                 read_table(spark, folder, "secure_key_lkp"))
    return dimension_rows(keyed, keys)


def publish_product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The new product dimension after upserting the keyed staged leaves."""
    dim = read_table(spark, folder, "prod_sdim")
    return merge_upsert(dim, publish_source(spark, folder), DIMENSION_KEYS)


def replay_new_products(stage: DataFrame, dim: DataFrame) -> DataFrame:
    """New products of every run as if runs were replayed in run order.

    A key is new in run R when the dimension's system partition lacks it and no earlier run of
    the same system delivered it, so one pass (first occurrence per key) replaces the sequential
    replay. A UPC-less leaf and its parent share a key; the parent is kept.

    Rows are spread over at least as many tasks as ``spark.sql.shuffle.partitions`` says, also when there are
    few, and over more when there are many: each task sorts whole product rows several times, which takes
    many times their stored size.
    """
    tasks = tasks_for(stage.count(), stage.sparkSession)
    leaves = latest_versions(stage.repartition(tasks, *VERSION_KEYS)).withColumn("_parent", F.lit(False))
    parents = parent_rows(leaves.drop("_parent")).withColumn("_parent", F.lit(True))
    keyed = leaves.unionByName(parents, allowMissingColumns=True).withColumn(
        "extrn_prod_id", natural_key()).repartition(tasks, "srce_sys_id", "extrn_prod_id")
    fresh = new_members(keyed, dim)
    firsts = fresh.groupBy("srce_sys_id", "extrn_prod_id").agg(F.min("run_id").alias("_first"))
    fresh = fresh.join(firsts, ["srce_sys_id", "extrn_prod_id"]).where(
        F.col("run_id") == F.col("_first")).drop("_first")
    return first_per_group(fresh, ["srce_sys_id", "run_id", "extrn_prod_id"],
                           [desc(F.col("_parent").cast("int")),
                            *[asc(c) for c in ["cntrt_id", *PRODUCT_COLUMNS]]],
                           [*STAGE_COLUMNS, "extrn_prod_id"])


def rebuild_dimension(stage: DataFrame, dim: DataFrame, registry: DataFrame,
                      keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new dimension, assigned keys) after replaying ``stage`` against ``dim``."""
    ensure_checkpoint_dir(stage.sparkSession)
    fresh = replay_new_products(stage, dim).checkpoint()  # read for the keys, the registry and the dimension
    pair, n_fresh = ["run_id", "extrn_prod_id"], fresh.count()
    assigned = assign_keys(fresh.select(*pair).distinct(), registry, pair, "prod_skid")
    keyed = dimension_rows(spread(fresh, pair, n_fresh).join(assigned, pair), keys)
    return merge_upsert(spread(dim, DIMENSION_KEYS, dim.count()), spread(keyed, DIMENSION_KEYS, n_fresh),
                        DIMENSION_KEYS), assigned


def backfill_product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension rebuilt by replaying all staged runs in run order."""
    keys = resolve_security_keys(contracts_of(read_table(spark, folder, "prod_stage"),
                                              read_table(spark, folder, "contract")),
                                 read_table(spark, folder, "secure_key_lkp"))
    dim, _ = rebuild_dimension(read_table(spark, folder, "prod_stage"),
                               read_table(spark, folder, "prod_sdim"),
                               read_table(spark, folder, "prod_skid_seq"), keys)
    return dim


def run_states(stage: DataFrame, registry: DataFrame, dim: DataFrame, claims: DataFrame) -> DataFrame:
    """Per staged run: how far it got (staged, keyed or published) and its open claims."""
    counted = [df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name)) for df, name in (
        (stage, "n_staged_rows"), (registry, "n_registered"), (dim, "n_published"), (claims, "open_claims"))]
    j = counted[0]
    for counts in counted[1:]:
        j = j.join(counts, "run_id", "left")
    j = j.fillna(0, ["n_registered", "n_published", "open_claims"])
    state = (F.when(F.col("n_published") > 0, F.lit("published"))
             .when(F.col("n_registered") > 0, F.lit("keyed")).otherwise(F.lit("staged")))
    return j.select("run_id", state.alias("state"), "n_staged_rows", "n_registered",
                    "n_published", "open_claims")


def resume_interrupted_runs(spark: SparkSession, folder: str) -> DataFrame:
    """How far each staged run of ``folder`` got (see ``run_states``)."""
    return run_states(*(read_table(spark, folder, name) for name in (
        "prod_stage", "prod_skid_seq", "prod_sdim", "run_lock")))


def registry_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Ids only in the registry or only in the dimension, and ids whose key or run disagree."""
    reg = read_table(spark, folder, "prod_skid_seq").select(
        "prod_skid", F.col("run_id").alias("reg_run_id"), F.col("key").alias("reg_key"))
    dim = read_table(spark, folder, "prod_sdim").select(
        "prod_skid", F.col("run_id").alias("dim_run_id"), F.col("extrn_prod_id").alias("dim_key"))
    j = reg.join(dim, "prod_skid", "full_outer").withColumn("_r", F.col("reg_key").isNotNull()) \
        .withColumn("_d", F.col("dim_key").isNotNull())
    issue = (F.when(~F.col("_d"), F.lit("registry_only"))
             .when(~F.col("_r"), F.lit("dimension_only"))
             .when(~F.col("reg_key").eqNullSafe(F.col("dim_key"))
                   | ~F.col("reg_run_id").eqNullSafe(F.col("dim_run_id")), F.lit("mismatch")))
    return j.select("prod_skid", issue.alias("issue"), "reg_run_id", "reg_key", "dim_run_id",
                    "dim_key").where(F.col("issue").isNotNull())


def dimension_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys holding more than one surrogate id within a source system."""
    dim = read_table(spark, folder, "prod_sdim")
    attrs = F.struct(*PRODUCT_COLUMNS)
    g = dim.groupBy("srce_sys_id", "extrn_prod_id").agg(
        F.countDistinct("prod_skid").alias("n_skids"), F.min("prod_skid").alias("min_skid"),
        F.max("prod_skid").alias("max_skid"), F.countDistinct("run_id").alias("n_runs"),
        F.min(attrs).alias("_lo"), F.max(attrs).alias("_hi"))
    return g.where(F.col("n_skids") >= 2).select(
        "srce_sys_id", "extrn_prod_id", "n_skids", "min_skid", "max_skid", "n_runs",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("attrs_differ"))


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    """One dimension row per (source system, natural key): the latest run's, then highest id."""
    dim = read_table(spark, folder, "prod_sdim")
    return first_per_group(dim, ["srce_sys_id", "extrn_prod_id"],
                           [desc("run_id"), desc("prod_skid")], dim.columns)


# Reference SQL (DuckDB dialect) over the same tables, used by the tests.

_DIM_COLUMNS_SQL = ", ".join(PRODUCT_COLUMNS)

REGISTRY_ORPHANS_SQL = """
SELECT coalesce(r.prod_skid, d.prod_skid) AS prod_skid,
       CASE WHEN d.prod_skid IS NULL THEN 'registry_only'
            WHEN r.prod_skid IS NULL THEN 'dimension_only' ELSE 'mismatch' END AS issue,
       r.run_id AS reg_run_id, r.key AS reg_key, d.run_id AS dim_run_id, d.extrn_prod_id AS dim_key
FROM prod_skid_seq r FULL OUTER JOIN prod_sdim d ON r.prod_skid = d.prod_skid
WHERE r.prod_skid IS NULL OR d.prod_skid IS NULL
   OR r.key IS DISTINCT FROM d.extrn_prod_id OR r.run_id IS DISTINCT FROM d.run_id
"""

DIMENSION_DUPLICATE_KEYS_SQL = f"""
SELECT srce_sys_id, extrn_prod_id, count(DISTINCT prod_skid)::BIGINT AS n_skids,
       min(prod_skid) AS min_skid, max(prod_skid) AS max_skid,
       count(DISTINCT run_id)::BIGINT AS n_runs,
       count(DISTINCT ({_DIM_COLUMNS_SQL})) > 1 AS attrs_differ
FROM prod_sdim GROUP BY srce_sys_id, extrn_prod_id HAVING count(DISTINCT prod_skid) >= 2
"""

CURRENT_PRODUCTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY srce_sys_id, extrn_prod_id
                                 ORDER BY run_id DESC, prod_skid DESC) AS rn FROM prod_sdim)
WHERE rn = 1
"""

RESUME_INTERRUPTED_RUNS_SQL = """
WITH s AS (SELECT run_id, count(*) AS n FROM prod_stage GROUP BY 1),
r AS (SELECT run_id, count(*) AS n FROM prod_skid_seq GROUP BY 1),
p AS (SELECT run_id, count(*) AS n FROM prod_sdim GROUP BY 1),
c AS (SELECT run_id, count(*) AS n FROM run_lock GROUP BY 1)
SELECT s.run_id,
       CASE WHEN p.n > 0 THEN 'published' WHEN r.n > 0 THEN 'keyed' ELSE 'staged' END AS state,
       s.n::BIGINT AS n_staged_rows, coalesce(r.n, 0)::BIGINT AS n_registered,
       coalesce(p.n, 0)::BIGINT AS n_published, coalesce(c.n, 0)::BIGINT AS open_claims
FROM s LEFT JOIN r ON s.run_id = r.run_id LEFT JOIN p ON s.run_id = p.run_id
LEFT JOIN c ON s.run_id = c.run_id
"""

PUBLISH_PRODUCT_DIM_SQL = f"""
WITH leaves AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_id, k
            ORDER BY d DESC NULLS LAST, srce_sys_id ASC NULLS LAST, cntrt_id ASC NULLS LAST,
                     upc_txt ASC NULLS LAST, pg_categ_txt ASC NULLS LAST,
                     pg_super_categ_txt ASC NULLS LAST, last_sellg_txt ASC NULLS LAST,
                     {", ".join(f"{c} ASC NULLS LAST" for c in PRODUCT_ATTRIBUTES)}) AS rn
        FROM (SELECT *, {NATURAL_KEY_SQL} AS k, {NORMALIZED_DATE_SQL} AS d FROM prod_stage
              WHERE upc_txt IS NOT NULL AND pg_categ_txt IS NOT NULL))
    WHERE rn = 1),
own AS (SELECT secur_grp_key_id, min(secure_group_key) AS k FROM secure_key_lkp
        WHERE secur_grp_key_id IS NOT NULL GROUP BY 1),
dflt AS (SELECT min(secure_group_key) AS k FROM secure_key_lkp WHERE secur_grp_key_id IS NULL),
src AS (
    SELECT r.prod_skid, r.key AS extrn_prod_id, r.run_id, 0::BIGINT AS cntrt_id, l.srce_sys_id,
           l.srce_sys_id AS part_srce_sys_id, l.upc_txt, l.pg_categ_txt, l.pg_super_categ_txt,
           l.d AS last_sellg_txt, {", ".join(f"l.{c}" for c in PRODUCT_ATTRIBUTES)},
           coalesce(own.k, dflt.k)::BIGINT AS secure_group_key
    FROM prod_skid_seq r JOIN leaves l ON l.run_id = r.run_id AND l.k = r.key
    LEFT JOIN contract c ON c.cntrt_id = l.cntrt_id
    LEFT JOIN own ON own.secur_grp_key_id = c.secur_grp_key_id CROSS JOIN dflt)
SELECT * FROM prod_sdim t WHERE NOT EXISTS (
    SELECT 1 FROM src WHERE src.srce_sys_id = t.srce_sys_id AND src.prod_skid = t.prod_skid)
UNION ALL SELECT * FROM src
"""
