"""Streaming jobs fed by the landing listing (``delivery_file``) as it grows.

Both jobs read the listing folder as a parquet file stream and keep their progress in a checkpoint
location, so a restart resumes after the last committed micro-batch: no file is lost or counted
twice. Sinks are written in ``foreachBatch`` with idempotent overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_date
from feedmart.operators.mapping import KIND_COLUMNS
from feedmart.plans.loading import mapped_rows, parse_kind
from feedmart.session import scratch_path
from feedmart.sources.delivery import Landing, match_prefix, pattern_prefixes
from feedmart.sources.tables import read_table, table_path

LISTING_SCHEMA = ("file_path string, file_name string, archive_name string, size_bytes bigint, "
                  "landed_ts timestamp")


def listing_stream(spark: SparkSession, listing_dir: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing listing as a stream of appended rows (parquet files under ``listing_dir``)."""
    reader = spark.readStream.schema(LISTING_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(listing_dir)


def listing_pattern(folder: str) -> str:
    """The landing listing of a folder as a pattern that matches just its path: a stream can then
    read it as one file or as a folder of part files."""
    path = table_path(folder, "delivery_file")
    return f"{path[:-1]}[{path[-1]}]"


def contract_day_counts(listing: DataFrame, contract_file: DataFrame) -> DataFrame:
    """Files and bytes per contract and landing day of a batch of listing rows; a file counts
    once per contract it matches (pattern prefix followed by a digit)."""
    patterns = pattern_prefixes(contract_file).select("cntrt_id", "prefix").distinct()
    matched = match_prefix(listing, patterns, digit_after=True)
    per_contract = matched.select("file_path", "cntrt_id", "size_bytes", "landed_ts") \
        .dropDuplicates(["file_path", "cntrt_id"])
    return per_contract.groupBy(
        "cntrt_id", utc_date("landed_ts").alias("landed_day")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("n_bytes"))


def start_delivery_counts(spark: SparkSession, listing_dir: str, contract_file: DataFrame,
                          out: str, checkpoint: str, glob: str | None = None,
                          available_now: bool = True):
    """Start the counting stream.

    Each micro-batch writes its partial counts to ``out/epoch=<id>`` with a dynamic partition
    overwrite: a batch replayed after a failure replaces its own partial counts, so the totals
    (``read_delivery_counts``) neither lose nor double-count files. No streaming state is kept.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        (contract_day_counts(batch, contract_file).withColumn("epoch", F.lit(epoch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(out))

    writer = (listing_stream(spark, listing_dir, glob).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_delivery_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current totals per contract and landing day from the partial counts of all batches."""
    return spark.read.parquet(out).groupBy("cntrt_id", "landed_day").agg(
        F.sum("n_files").cast("bigint").alias("n_files"),
        F.sum("n_bytes").cast("bigint").alias("n_bytes"))


def stream_delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the counting stream over the landing listing of ``folder`` to completion and return
    the counts."""
    out = scratch_path(spark, "delivery-counts")
    q = start_delivery_counts(spark, listing_pattern(folder), read_table(spark, folder, "contract_file"), out,
                              scratch_path(spark, "delivery-counts-ckpt"))
    q.awaitTermination()
    return read_delivery_counts(spark, out)


def start_product_staging(spark: SparkSession, listing_dir: str, folder: str, out: str,
                          landed: str, checkpoint: str, glob: str | None = None,
                          available_now: bool = True):
    """Start the product staging stream.

    Each micro-batch appends the newly listed files to the ``landed`` listing, then re-stages
    every (contract, run) touched by the batch from all files landed so far (so archive
    precedence, late files and header checks see the whole run). The batch writes the runs'
    rows to ``out/rows`` and one version marker per touched run to ``out/versions``, both under
    ``epoch=<batch id>`` with a dynamic partition overwrite, so a replayed batch rewrites only its
    own output. ``read_staged_products`` serves each run's latest version; a run that became
    rejected has an empty latest version. The lines and contracts in ``folder`` are opened anew in
    each micro-batch, so a file may land any time before it is listed.
    """

    def stage(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        batch.write.mode("append").parquet(landed)
        listing = spark.read.parquet(landed).dropDuplicates(["file_path"])
        landing = Landing.from_folder(spark, folder)
        now = Landing(listing, landing.delivery_line, landing.contract_file,
                      landing.delimiter_lkp, landing.col_assign, landing.measure_lkp)
        touched = match_prefix(batch.select("file_path", "file_name"),
                               pattern_prefixes(landing.contract_file), digit_after=True).select(
            "cntrt_id", "run_id").distinct()
        rows = mapped_rows(parse_kind(now.of_runs(touched), "prod", runs=touched), "prod")
        for name, df in (("rows", rows), ("versions", touched)):
            (df.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("epoch")
             .parquet(f"{out}/{name}"))

    writer = (listing_stream(spark, listing_dir, glob).writeStream.foreachBatch(stage)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_staged_products(spark: SparkSession, out: str) -> DataFrame:
    """Staged product rows: for each (contract, run), the rows of its latest staged version."""
    latest = spark.read.parquet(f"{out}/versions").groupBy("cntrt_id", "run_id").agg(
        F.max("epoch").alias("epoch"))
    rows = spark.read.parquet(f"{out}/rows")
    return rows.join(latest, ["cntrt_id", "run_id", "epoch"], "left_semi").drop("epoch")


def stream_product_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage product deliveries of ``folder`` as their listing rows arrive; return the staged rows."""
    out = scratch_path(spark, "product-staging")
    q = start_product_staging(spark, listing_pattern(folder), folder, out,
                              scratch_path(spark, "product-landed"),
                              scratch_path(spark, "product-staging-ckpt"))
    q.awaitTermination()
    cols = ["cntrt_id", "run_id", *KIND_COLUMNS["prod"]]
    return read_staged_products(spark, out).select(*cols)


# Reference SQL (DuckDB dialect) for the final counts over the whole listing, used by the tests.
DELIVERY_COUNTS_SQL = """
WITH pat AS (SELECT DISTINCT cntrt_id, split_part(file_patrn, '%', 1) AS prefix FROM contract_file),
m AS (SELECT DISTINCT f.file_path, p.cntrt_id, f.size_bytes, f.landed_ts
      FROM delivery_file f JOIN pat p ON starts_with(f.file_name, p.prefix)
      AND regexp_matches(substr(f.file_name, length(p.prefix) + 1), '^[0-9]'))
SELECT cntrt_id, CAST(timezone('UTC', landed_ts) AS DATE) AS landed_day,
       count(*)::BIGINT AS n_files, sum(size_bytes)::BIGINT AS n_bytes
FROM m GROUP BY cntrt_id, CAST(timezone('UTC', landed_ts) AS DATE)
"""
