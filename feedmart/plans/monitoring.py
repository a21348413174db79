"""Reports that follow vendors' deliveries over time: measure totals run by run, and rejected runs by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_date
from feedmart.functions.kinds import with_kind
from feedmart.functions.numbers import NUMBER_SQL, number
from feedmart.operators.mapping import FACT_MEASURES
from feedmart.plans.deliveries import HEADER_MISMATCH_FILES_SQL, header_mismatch_files
from feedmart.plans.loading import EFFECTIVE_FILES_CTES_SQL, LOAD_FACT_FILES_SQL, load_kind
from feedmart.sources.delivery import Landing, is_archive, match_prefix, pattern_prefixes


def measure_profiles(facts: DataFrame) -> DataFrame:
    """Per run and measure of the staged ``facts``: missing and invalid values, the total, and the total of the
    contract's run before, so that a broken or partial delivery stands out."""
    counts = [F.count(F.lit(1)).alias("n_rows")]
    for m in FACT_MEASURES:
        value = number(m)
        counts.append(F.struct(
            F.lit(m).alias("measure"), F.count_if(F.col(m).isNull()).alias("n_null"),
            F.count_if(F.col(m).isNotNull() & value.isNull()).alias("n_invalid"), F.sum(value).alias("total")).alias(f"_{m}"))
    # All measures come from one pass; what follows handles a row per run.
    runs = facts.groupBy("cntrt_id", "run_id").agg(*counts)
    found = runs.select("cntrt_id", "run_id", "n_rows", F.inline(F.array(*[f"_{m}" for m in FACT_MEASURES])))
    before = Window.partitionBy("cntrt_id", "measure").orderBy("run_id")
    return found.withColumns({"prev_run_id": F.lag("run_id").over(before), "prev_total": F.lag("total").over(before)}).select(
        "cntrt_id", "run_id", "measure", "n_rows", "n_null", "n_invalid", "total", "prev_run_id", "prev_total",
        (F.col("total") / F.nullif("prev_total", F.lit(0.0))).alias("ratio"))


def validate_fact_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measure profiles of every landed sales delivery."""
    return measure_profiles(load_kind(spark, folder, "fact"))


def unreadable_files(landing: Landing) -> DataFrame:
    """Files of runs, per kind, for which every pattern that selects them names an unknown delimiter."""
    known = landing.contract_file.join(landing.delimiter_lkp, "dlmtr_id", "left_semi")
    readable = match_prefix(landing.delivery_file.where(~is_archive()), with_kind(pattern_prefixes(known)), digit_after=True)
    return landing.effective_files().join(readable, ["cntrt_id", "file_kind", "run_id", "file_path"], "left_anti")


def run_rejections_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per contract and month of landing: how many runs the loader rejects, for differing headers or an unknown
    delimiter. A run belongs to the month in which its first file landed."""
    landing, keys = Landing.from_folder(spark, folder), ["cntrt_id", "run_id"]
    faults = [header_mismatch_files(spark, folder).select(*keys).distinct().withColumn("_header", F.lit(1)),
              unreadable_files(landing).select(*keys).distinct().withColumn("_delimiter", F.lit(1))]
    runs = landing.effective_files().groupBy(*keys).agg(
        F.trunc(utc_date(F.min("landed_ts")), "month").alias("landed_month"))
    for fault in faults:
        runs = runs.join(fault, keys, "left")
    months = runs.groupBy("cntrt_id", "landed_month").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count(F.coalesce("_header", "_delimiter")).alias("n_rejected"),
        F.count("_header").alias("n_header"), F.count("_delimiter").alias("n_delimiter"))
    return months.withColumn("rejected_share", F.col("n_rejected") / F.col("n_runs"))


# Reference SQL (DuckDB dialect) over the same tables, used by the tests.


def _profile_sql(measure: str) -> str:
    value = NUMBER_SQL.format(measure)
    return f"""SELECT cntrt_id, run_id, '{measure}' AS measure, count(*) AS n_rows, count(*) - count({measure}) AS n_null,
       count({measure}) - count({value}) AS n_invalid, sum({value}) AS total FROM loaded GROUP BY cntrt_id, run_id"""


VALIDATE_FACT_MEASURES_SQL = f"""
WITH loaded AS MATERIALIZED ({LOAD_FACT_FILES_SQL}), found AS ({" UNION ALL ".join(map(_profile_sql, FACT_MEASURES))})
SELECT *, lag(run_id) OVER w AS prev_run_id, lag(total) OVER w AS prev_total, total / nullif(lag(total) OVER w, 0) AS ratio
FROM found WINDOW w AS (PARTITION BY cntrt_id, measure ORDER BY run_id)
"""

RUN_REJECTIONS_HISTORY_SQL = f"""
WITH {EFFECTIVE_FILES_CTES_SQL},
header AS (SELECT DISTINCT cntrt_id, run_id FROM ({HEADER_MISMATCH_FILES_SQL})),
delimiter AS (
    SELECT DISTINCT cntrt_id, run_id FROM eff e WHERE NOT EXISTS (
        SELECT 1 FROM m JOIN delimiter_lkp d ON d.dlmtr_id = m.dlmtr_id
        WHERE m.cntrt_id = e.cntrt_id AND m.file_kind = e.file_kind AND m.file_path = e.file_path AND m.digits <> '')),
found AS (SELECT cntrt_id, run_id, date_trunc('month', min(landed_ts))::DATE AS landed_month FROM eff GROUP BY ALL),
judged AS (SELECT f.*, h.run_id IS NOT NULL AS h, d.run_id IS NOT NULL AS d FROM found f
           LEFT JOIN header h ON h.cntrt_id = f.cntrt_id AND h.run_id = f.run_id
           LEFT JOIN delimiter d ON d.cntrt_id = f.cntrt_id AND d.run_id = f.run_id)
SELECT cntrt_id, landed_month, count(*) AS n_runs, count(*) FILTER (h OR d) AS n_rejected, count(*) FILTER (h) AS n_header,
       count(*) FILTER (d) AS n_delimiter, count(*) FILTER (h OR d) / count(*) AS rejected_share
FROM judged GROUP BY cntrt_id, landed_month
"""
