"""Read a landing folder of delivered files into the listing and line layout the jobs use.

``delivery_file`` gets one row per file (path relative to the folder's parent, name, size,
modification time). ``delivery_line`` gets one row per text line with its 1-based number in the
file. Spark's text source splits large files across tasks, so line numbers are rebuilt in
parallel: every row is tagged with its split's byte offset and its position in the task, those tags
are checkpointed, and each split's offset among the splits of its file (a table with one row per
split) is added. Gzipped files are read decompressed (one split each). Zip archives are read by
``feedmart.sources.archives``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.session import ensure_checkpoint_dir


def landing_listing(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """One row per file under ``root``: file_path, file_name, archive_name (NULL), size_bytes,
    landed_ts (modification time). File contents are not read."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    rel = _strip_root(F.col("path"), root)
    return files.select(rel.alias("file_path"), F.regexp_extract("path", r"([^/]+)$", 1)
                        .alias("file_name"), F.lit(None).cast("string").alias("archive_name"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("landed_ts"))


def _strip_root(path_col, root: str):
    parent = posixpath.dirname(root.rstrip("/"))
    no_scheme = F.regexp_replace(path_col, r"^file:(?://)?", "")
    return F.when(no_scheme.startswith(parent + "/"),
                  F.substr(no_scheme, F.lit(len(parent) + 2))).otherwise(no_scheme)


def _decoded(path_col):
    """A path as it is named: file metadata escapes spaces and other characters, listings don't."""
    return F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))


def landing_lines(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """One row per line of every file under ``root``: file_path, line_no, line."""
    ensure_checkpoint_dir(spark)
    raw = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
           .text(root)
           .select(F.col("value").alias("line"), _decoded(F.col("_metadata.file_path")).alias("path"),
                   F.col("_metadata.file_block_start").alias("block"))
           .withColumn("_task", F.spark_partition_id())
           .withColumn("_pos", F.monotonically_increasing_id())
           .checkpoint(eager=True))
    blocks = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("_n"),
                                              F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(offsets, ["path", "block"]).select(
        _strip_root(F.col("path"), root).alias("file_path"),
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_no"), "line")
    return numbered
