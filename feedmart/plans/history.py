"""The attribute history of products, which the dimension overwrites with every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import normalize_date
from feedmart.functions.keys import natural_key
from feedmart.operators.mapping import PRODUCT_ATTRIBUTES
from feedmart.operators.selection import asc, desc, first_per_group
from feedmart.plans.products import NATURAL_KEY_SQL, NORMALIZED_DATE_SQL, STAGE_COLUMNS
from feedmart.session import scratch_path
from feedmart.sources.staging import read_current, replace_table
from feedmart.sources.tables import read_table

PRODUCT = ["srce_sys_id", "extrn_prod_id"]


def attribute_versions(stage: DataFrame) -> DataFrame:
    """One row per product and stretch of runs that deliver it with the same attributes.

    A run counts with its most recently sold row of the product. ``to_run_id`` is the run that brings the next
    version, NULL for the current one. Values that return later make a new version; a run without the product
    ends none. Rows without a category have no natural key and are left out.
    """
    keyed = stage.where("pg_categ_txt is not null").withColumns(
        {"extrn_prod_id": natural_key(), "_date": normalize_date("last_sellg_txt")})
    delivered = first_per_group(keyed, [*PRODUCT, "run_id"], [desc("_date"), *[asc(c) for c in STAGE_COLUMNS]],
                                [*PRODUCT, "run_id", *PRODUCT_ATTRIBUTES])
    # A product has one row per run here, so no window holds more rows than there are runs.
    runs = Window.partitionBy(*PRODUCT).orderBy("run_id")
    values = F.struct(*PRODUCT_ATTRIBUTES)
    changed = F.coalesce(~values.eqNullSafe(F.lag(values).over(runs)), F.lit(True))
    versions = (delivered.withColumn("_changed", changed.cast("int"))
                .withColumn("version_no", F.sum("_changed").over(runs).cast("int"))
                .groupBy(*PRODUCT, "version_no")
                .agg(F.min("run_id").alias("from_run_id"), F.count(F.lit(1)).alias("n_runs"),
                     F.min_by(values, "run_id").alias("_values")))
    following = F.lead("from_run_id").over(Window.partitionBy(*PRODUCT).orderBy("version_no"))
    return versions.withColumn("to_run_id", following).select(
        *PRODUCT, "version_no", "from_run_id", "to_run_id", "n_runs", "_values.*")


def write_product_versions(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Bring the history table at ``path`` up to date with all staged runs of ``folder`` and return it."""
    replace_table(attribute_versions(read_table(spark, folder, "prod_stage")), path)
    return read_current(spark, path)


def product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The history of all staged products, written to a fresh folder."""
    return write_product_versions(spark, folder, scratch_path(spark, "product-versions"))


# Reference SQL (DuckDB dialect) over the same tables, used by the tests.

PRODUCT_VERSIONS_SQL = f"""
WITH delivered AS (
    SELECT * FROM (SELECT *, {NATURAL_KEY_SQL} AS extrn_prod_id, {NORMALIZED_DATE_SQL} AS d FROM prod_stage
                   WHERE pg_categ_txt IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY srce_sys_id, extrn_prod_id, run_id
        ORDER BY d DESC NULLS LAST, {", ".join(f"{c} ASC NULLS LAST" for c in STAGE_COLUMNS)}) = 1),
marked AS (
    SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in PRODUCT_ATTRIBUTES)}
        AS changed FROM delivered WINDOW w AS (PARTITION BY srce_sys_id, extrn_prod_id ORDER BY run_id)),
numbered AS (SELECT *, sum(changed::INT) OVER (PARTITION BY srce_sys_id, extrn_prod_id ORDER BY run_id)::INT AS version_no
             FROM marked),
sizes AS (SELECT srce_sys_id, extrn_prod_id, version_no, count(*) AS n_runs FROM numbered GROUP BY ALL)
SELECT srce_sys_id, extrn_prod_id, version_no, run_id AS from_run_id,
       lead(run_id) OVER (PARTITION BY srce_sys_id, extrn_prod_id ORDER BY version_no) AS to_run_id, n_runs,
       {", ".join(PRODUCT_ATTRIBUTES)}
FROM numbered JOIN sizes USING (srce_sys_id, extrn_prod_id, version_no) WHERE changed
"""
