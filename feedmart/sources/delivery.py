"""Landed deliveries.

The landing listing (``delivery_file``) names every landed file; ``delivery_line`` holds the text of
every file, one row per line, with the first line being the header. A contract's file patterns
(``contract_file.file_patrn``, ``%`` standing for the run id) decide which files belong to which
contract, file kind and run.

Every file name is expanded into its own prefixes, which meet the pattern prefixes in an equi-join, so
a short pattern of one contract doesn't widen the search for the others.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.kinds import with_kind
from feedmart.session import scratch_path
from feedmart.functions.text import split_fields, strip_space
from feedmart.sources.staging import path_exists
from feedmart.sources.tables import read_table, table_path


@dataclass
class Landing:
    """The landing tables and the contract metadata that reads them."""

    delivery_file: DataFrame
    delivery_line: DataFrame
    contract_file: DataFrame
    delimiter_lkp: DataFrame
    col_assign: DataFrame | None = None
    measure_lkp: DataFrame | None = None
    _memo: dict = field(default_factory=dict, repr=False)

    def memo(self, key: str, build) -> DataFrame:
        """Build a small per-file table once and write it as parquet under the shared checkpoint
        folder: later plans read it as a leaf whose file size lets Spark broadcast it, instead of
        re-deriving it in every branch."""
        spark = self.delivery_file.sparkSession
        path, table = self._memo.get(key, (None, None))
        if path is None or not path_exists(spark, path):  # the folder may have been cleaned since
            digest = hashlib.sha1(key.encode()).hexdigest()[:10]
            path = scratch_path(spark, f"landing-{key.split(':')[0]}-{digest}")
            build().write.parquet(path)
            table = spark.read.parquet(path)
            self._memo[key] = path, table
        return table

    def remember(self, key: str, compute):
        """A small value derived from the landing (e.g. a count), computed once."""
        if key not in self._memo:
            self._memo[key] = compute()
        return self._memo[key]

    def effective_files(self) -> DataFrame:
        """Files each contract run reads, for every kind (see ``effective_run_files``)."""
        return self.memo("effective", lambda: effective_run_files(self))

    def pattern_files(self) -> DataFrame:
        """Pattern-matched files with their delimiter (see ``pattern_files``)."""
        return self.memo("pattern", lambda: pattern_files(self))

    def headers(self) -> DataFrame:
        """Per listed file: ``header_no`` (smallest line number) and ``header_line`` (its text), for all
        kinds at once. The first pass reads no text; the second fetches just the header lines."""
        lines = self.delivery_line
        numbers = self.memo("header_numbers", lambda: (
            lines.groupBy("file_path").agg(F.min("line_no").alias("header_no"))
            .join(self.delivery_file.select("file_path"), "file_path", "left_semi")))
        at_header = (lines["file_path"] == numbers["file_path"]) & (lines["line_no"] == numbers["header_no"])
        return self.memo("headers", lambda: (
            lines.join(numbers, at_header).groupBy(numbers["file_path"], "header_no")
            .agg(F.array_min(F.collect_set("line")).alias("header_line"))))

    def repeated_lines(self) -> DataFrame:
        """The places (``file_path``, ``line_no``) of listed files that were captured more than once. Their
        text isn't read."""
        return self.memo("repeated_lines", lambda: (
            self.delivery_line.join(self.delivery_file.select("file_path"), "file_path", "left_semi")
            .groupBy("file_path", "line_no").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")))

    def unique_lines(self, files: DataFrame | None = None) -> DataFrame:
        """One row per (``file_path``, ``line_no``), of all listed files or only of ``files``.

        Rows equal in both are copies of one captured line. Only lines at repeated places are shuffled
        to remove them; all others go straight on.
        """
        lines = self.delivery_line.select("file_path", "line_no", "line")
        if files is not None:
            lines = lines.join(files.select("file_path").distinct(), "file_path", "left_semi")
        repeated = self.repeated_lines()
        if self.remember("no_repeats", repeated.isEmpty):
            return lines
        place = ["file_path", "line_no"]
        return lines.join(repeated, place, "left_anti").unionByName(
            lines.join(repeated, place, "left_semi").dropDuplicates(place))

    def of_runs(self, runs: DataFrame) -> "Landing":
        """The landing cut down to the files that match these runs (``cntrt_id``, ``run_id``).

        The paths of up to LISTED_PATHS files filter the line table as literals, so a scan skips the row
        groups of other files.
        """
        matched = match_prefix(self.delivery_file.select("file_path", "file_name"),
                               pattern_prefixes(self.contract_file), digit_after=True)
        files = matched.join(runs, ["cntrt_id", "run_id"], "left_semi").select("file_path").distinct()
        paths = [r["file_path"] for r in files.limit(LISTED_PATHS + 1).collect()]
        lines = self.delivery_line
        if len(paths) <= LISTED_PATHS:
            lines = lines.where(F.col("file_path").isin(paths))
        return Landing(self.delivery_file.join(files, "file_path", "left_semi"), lines,
                       self.contract_file, self.delimiter_lkp, self.col_assign, self.measure_lkp)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Landing":
        """The landing tables of ``folder``. Within a session the same instance (with its
        written per-file tables) is reused while the tables' sizes and modification times are
        unchanged, so jobs over one folder derive the per-file metadata once."""
        signature = _signature(spark, folder)
        key = (id(spark), folder)
        cached = _LANDINGS.get(key)
        if cached is not None and signature is not None and cached[0] == signature:
            return cached[1]
        landing = cls(*(read_table(spark, folder, n) for n in LANDING_INPUTS))
        _LANDINGS[key] = (signature, landing)
        return landing


#: Files whose paths are put into a plan, at most.
LISTED_PATHS = 1_000
LANDING_INPUTS = ("delivery_file", "delivery_line", "contract_file", "delimiter_lkp", "col_assign",
                  "measure_lkp")
_LANDINGS: dict = {}


def _signature(spark: SparkSession, folder: str):
    """Sizes and modification times of the landing tables (None when they cannot be read)."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        out = []
        for name in LANDING_INPUTS:
            path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
            fs = path.getFileSystem(conf)
            status = fs.getFileStatus(path)
            summary = fs.getContentSummary(path)
            out.append((name, int(status.getModificationTime()), int(summary.getLength()),
                        int(summary.getFileCount())))
        return tuple(out)
    except Exception:
        return None


def pattern_prefixes(contract_file: DataFrame) -> DataFrame:
    """Contract file rows with ``prefix``: the pattern text before its first ``%`` (or all of it)."""
    return contract_file.select("cntrt_id", "dmnsn_name", "file_patrn", "dlmtr_id",
                                F.substring_index("file_patrn", "%", 1).alias("prefix"))


def is_archive(file_name: str = "file_name"):
    return F.lower(F.col(file_name)).endswith(".zip")


def match_prefix(files: DataFrame, patterns: DataFrame, digit_after: bool) -> DataFrame:
    """Pairs of a file and a pattern whose prefix starts the file name.

    With ``digit_after`` the prefix must be followed by a digit, and ``run_id`` is the whole digit
    run that follows it. Columns: all of ``files`` and of ``patterns`` (plus ``run_id``).
    """
    own = files.withColumn("_size", F.explode(F.sequence(F.lit(0), F.length("file_name"))))
    own = own.withColumn("_own", F.substring("file_name", F.lit(1), F.col("_size")))
    if digit_after:
        tail = F.substr(F.col("file_name"), F.col("_size") + 1)
        digits = F.regexp_extract(tail, r"^([0-9]+)", 1)
        own = (own.withColumn("_digits", digits).where(F.col("_digits") != "")
               .withColumn("run_id", F.col("_digits").try_cast("bigint")).drop("_digits"))
    return own.join(patterns, own["_own"] == patterns["prefix"]).drop("_own", "_size")


def effective_run_files(landing: Landing, kind: str | None = None) -> DataFrame:
    """Files each contract run reads, per file kind.

    A file belongs to contract C, kind K and run R when its name starts with the prefix of a K
    pattern of C followed by R's digits. If any file of (C, R) comes from an archive, only archive
    members are kept for (C, R); otherwise only loose files. Zip files themselves never match.
    Columns: cntrt_id, file_kind, run_id, file_path, from_archive, file_name, archive_name,
    size_bytes, landed_ts, dlmtr_id (smallest of the matching patterns), dlmtr_val (NULL when
    the delimiter id is unknown).
    """
    patterns = with_kind(pattern_prefixes(landing.contract_file))
    files = landing.delivery_file.where(~is_archive())
    matched = match_prefix(files, patterns, digit_after=True).where(F.col("run_id").isNotNull())
    per_file = matched.groupBy("cntrt_id", "file_kind", "run_id", "file_path").agg(
        F.first("file_name").alias("file_name"), F.first("archive_name").alias("archive_name"),
        F.first("size_bytes").alias("size_bytes"), F.first("landed_ts").alias("landed_ts"),
        F.min("dlmtr_id").alias("dlmtr_id"))
    per_file = per_file.withColumn("from_archive", F.col("archive_name").isNotNull())
    runs = per_file.groupBy("cntrt_id", "run_id").agg(
        F.max(F.col("from_archive").cast("int")).cast("boolean").alias("_run_has_archive"))
    kept = (per_file.join(runs, ["cntrt_id", "run_id"])
            .where(F.col("from_archive") == F.col("_run_has_archive")).drop("_run_has_archive"))
    if kind is not None:
        kept = kept.where(F.col("file_kind") == kind)
    delims = landing.delimiter_lkp.select("dlmtr_id", "dlmtr_val")
    return kept.join(delims, "dlmtr_id", "left").select(
        "cntrt_id", "file_kind", "run_id", "file_path", "from_archive", "file_name",
        "archive_name", "size_bytes", "landed_ts", "dlmtr_id", "dlmtr_val")


def pattern_files(landing: Landing, known_delimiter: bool = True,
                  digit_after: bool = False) -> DataFrame:
    """Every listed file whose name starts with some pattern prefix, with the smallest matching
    delimiter id (among known delimiters) and the smallest matching contract id.

    Columns: file_path, file_name, cntrt_id, dlmtr_id, dlmtr_val.
    """
    patterns = pattern_prefixes(landing.contract_file)
    delims = landing.delimiter_lkp.select("dlmtr_id", "dlmtr_val")
    if known_delimiter:
        patterns = patterns.join(delims, "dlmtr_id", "left_semi")
    matched = match_prefix(landing.delivery_file.select("file_path", "file_name"), patterns,
                           digit_after)
    per_file = matched.groupBy("file_path", "file_name").agg(
        F.min("cntrt_id").alias("cntrt_id"), F.min("dlmtr_id").alias("dlmtr_id"))
    return per_file.join(delims, "dlmtr_id", "left").select(
        "file_path", "file_name", "cntrt_id", "dlmtr_id", "dlmtr_val")


def header_names(header_line: str = "header_line", delimiter: str = "dlmtr_val"):
    """Array of trimmed header names (quoted names unquoted)."""
    return F.transform(split_fields(header_line, delimiter), strip_space)


def data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines other than the header whose text is not empty, with the file's header info."""
    return (lines.join(headers, "file_path")
            .where((F.col("line_no") != F.col("header_no")) & (F.col("line") != "")))
