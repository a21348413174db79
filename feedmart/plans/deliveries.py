"""Jobs that inspect landed deliveries before and after loading: which files a run reads, their
headers and lines, malformed or repeated lines, unmatched, late and shadowed files, and the
referential integrity of fact deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_date
from feedmart.functions.kinds import KINDS, with_kind
from feedmart.functions.text import raw_fields, split_fields
from feedmart.plans.loading import (EFFECTIVE_FILES_CTES_SQL, HEADER_NAMES_SQL,
                                    LOAD_FACT_FILES_SQL, LOAD_MARKET_FILES_SQL,
                                    LOAD_PRODUCT_FILES_SQL, LOAD_TIME_FILES_SQL,
                                    MEASURE_MISSING_SQL, SPLIT_FIELDS_SQL, mapped_rows,
                                    parse_kind, parsed_lines_ctes_sql)
from feedmart.sources.archives import unpack_files
from feedmart.sources.delivery import (Landing, header_names, is_archive,
                                       match_prefix, pattern_prefixes)
from feedmart.sources.tables import read_table

RUN_KEYS = ["cntrt_id", "file_kind", "run_id"]
#: Runs of a contract that are searched together for the first one that started before a file landed.
RUN_BLOCK = 256


def unpack_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and listing of all files of the inbox, archives unpacked."""
    return unpack_files(read_table(spark, folder, "inbox_file"))


def _landing(spark: SparkSession, folder: str) -> Landing:
    return Landing.from_folder(spark, folder)


def effective_run_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which landed files each contract run reads per file kind."""
    return _landing(spark, folder).effective_files().select(
        "cntrt_id", "file_kind", "run_id", "file_path", "from_archive")


def _selected_headers(landing: Landing) -> DataFrame:
    """Effective files of every kind with their trimmed header names (files with lines only)."""

    def build() -> DataFrame:
        files = landing.effective_files().where(F.col("dlmtr_val").isNotNull())
        return (files.join(landing.headers(), "file_path")
                .withColumn("names", header_names()))

    return landing.memo("selected_headers", build)


def parse_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every pattern-matched file as (col_pos, col_name, value) fields."""
    landing = _landing(spark, folder)
    files = landing.pattern_files()
    lines = landing.unique_lines(files)
    meta = files.join(landing.headers(), "file_path").withColumn(
        "names", header_names())
    rows = (lines.join(meta.select("file_path", "dlmtr_val", "header_no", "names"), "file_path")
            .where((F.col("line_no") != F.col("header_no")) & (F.col("line") != ""))
            .withColumn("fields", split_fields("line", "dlmtr_val")))
    return rows.select("file_path", "line_no", "fields",
                       F.posexplode("names").alias("p0", "col_name")).select(
        "file_path", "line_no", (F.col("p0") + 1).cast("int").alias("col_pos"), "col_name",
        F.try_element_at("fields", F.col("p0") + 1).alias("value"))


def file_header_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Header columns of every pattern-matched file, raw and trimmed."""
    landing = _landing(spark, folder)
    files = landing.pattern_files()
    meta = files.join(landing.headers(), "file_path").withColumn(
        "raw", split_fields("header_line", "dlmtr_val"))
    out = meta.select("file_path", "cntrt_id", F.posexplode("raw").alias("p0", "raw_name"))
    col_name = F.regexp_replace("raw_name", r"^\s+|\s+$", "")
    return out.select("file_path", "cntrt_id", (F.col("p0") + 1).cast("int").alias("col_pos"),
                      "raw_name", col_name.alias("col_name"),
                      (~F.col("raw_name").eqNullSafe(col_name)).alias("padded"))


def header_mismatch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose header list differs from the run's reference file (smallest path)."""
    h = _selected_headers(_landing(spark, folder))
    ref = h.groupBy(*RUN_KEYS).agg(F.min_by(F.struct("file_path", "names"), "file_path").alias("_ref"))
    j = h.join(ref, RUN_KEYS).where(F.col("file_path") != F.col("_ref.file_path"))
    j = j.where(~F.col("names").eqNullSafe(F.col("_ref.names")))
    same = F.array_sort(F.col("names")).eqNullSafe(F.array_sort(F.col("_ref.names")))
    return j.select(*RUN_KEYS, "file_path", F.col("_ref.file_path").alias("reference_path"),
                    same.alias("same_names"))


def _header_columns(h: DataFrame) -> DataFrame:
    return h.select(*RUN_KEYS, "file_path", F.explode(F.array_distinct("names")).alias("col_name"))


def _kind_mappings_all(landing: Landing) -> DataFrame:
    return with_kind(landing.col_assign).select("cntrt_id", "file_kind", "file_col_name")


def unmapped_file_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor columns that arrive in files but that no mapping of the contract and kind uses."""
    landing = _landing(spark, folder)
    cols = _header_columns(_selected_headers(landing)).where(F.col("col_name").isNotNull())
    maps = _kind_mappings_all(landing).select(
        "cntrt_id", "file_kind", F.col("file_col_name").alias("col_name")).distinct()
    return (cols.join(maps, ["cntrt_id", "file_kind", "col_name"], "left_anti")
            .groupBy("cntrt_id", "file_kind", "col_name").agg(
                F.countDistinct("file_path").alias("n_files"), F.min("run_id").alias("first_run_id")))


def missing_mapped_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped vendor columns absent from the header of at least one selected file."""
    landing = _landing(spark, folder)
    h = _selected_headers(landing)
    keys = ["cntrt_id", "file_kind"]
    totals = h.groupBy(*keys).agg(F.countDistinct("file_path").alias("n_files"))
    # Files that have a column are counted first, so a mapping meets one row and not every file.
    present = _header_columns(h).groupBy(*keys, F.col("col_name").alias("file_col_name")).agg(
        F.countDistinct("file_path").alias("_present"))
    return (_kind_mappings_all(landing).distinct().join(totals, keys)
            .join(present, [*keys, "file_col_name"], "left")
            .withColumn("n_files_missing", F.col("n_files") - F.coalesce("_present", F.lit(0)))
            .where("n_files_missing > 0").select(*keys, "file_col_name", "n_files_missing", "n_files"))


def malformed_line_frame(landing: Landing) -> DataFrame:
    files = landing.pattern_files()
    lines = landing.unique_lines(files)
    meta = files.join(landing.headers(), "file_path")
    rows = (lines.join(meta.select("file_path", "dlmtr_val", "header_no", "header_line"), "file_path")
            .where((F.col("line_no") != F.col("header_no")) & (F.col("line") != "")))
    counted = rows.select(
        "file_path", "line_no", "line",
        F.size(raw_fields("line", "dlmtr_val")).cast("int").alias("n_fields"),
        F.size(raw_fields("header_line", "dlmtr_val")).cast("int").alias("n_header"))
    return counted.where(F.col("n_fields") != F.col("n_header")).select(
        "file_path", "line_no", "n_fields", "n_header", "line")


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    return malformed_line_frame(_landing(spark, folder))


def quarantine_malformed_lines(spark: SparkSession, folder: str, out: str) -> None:
    """Write the malformed lines to a quarantine table at ``out`` (replacing it)."""
    malformed_lines(spark, folder).write.mode("overwrite").parquet(out)


def dropped_measure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and market run: delivered rows, rows dropped for an empty measure, and the mapped
    measures that its files have."""
    landing = _landing(spark, folder)
    out = []
    for kind in ("prod", "mkt"):
        parsed = parse_kind(landing, kind)
        measures = parsed.files.select("cntrt_id", "run_id", F.explode("measure_names").alias("name")).groupBy(
            "cntrt_id", "run_id").agg(F.array_join(F.array_sort(F.collect_set("name")), ",").alias("measures"))
        counts = parsed.lines.groupBy("cntrt_id", "run_id").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("measure_missing"), F.lit(1))).alias("n_dropped"))
        out.append(counts.join(measures, ["cntrt_id", "run_id"], "left").select(
            "cntrt_id", F.lit(kind).alias("file_kind"), "run_id", "n_rows", "n_dropped",
            F.coalesce("measures", F.lit("")).alias("measures")))
    return out[0].unionByName(out[1])


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows, rows captured twice, data lines, distinct texts and repeats."""
    lines = _landing(spark, folder).delivery_line
    # A text whose last place is the header's occurs in no data line.
    texts = (lines.where((F.col("line") != "") & F.col("line_no").isNotNull())
             .groupBy("file_path", "line").agg(F.max("line_no").alias("_last"))
             .groupBy("file_path").agg(F.count(F.lit(1)).alias("_texts"), F.min("_last").alias("_least")))
    only_header = (F.col("_least") == F.col("header_no")).cast("bigint")
    distinct = F.coalesce(F.col("_texts") - only_header, F.lit(0)).cast("bigint")
    return (line_counts(lines).join(texts, "file_path", "left").withColumn("n_distinct_text", distinct)
            .select("file_path", "n_rows", (F.col("n_rows") - F.col("n_lines")).alias("n_captured_twice"),
                    "n_data_lines", "n_distinct_text",
                    (F.col("n_data_lines") - F.col("n_distinct_text")).alias("n_repeated")))


def line_counts(lines: DataFrame) -> DataFrame:
    """Per file: rows, lines (repeated captures count once), data lines, blank lines and the header's
    number. Only flags of the text are shuffled."""
    filled = F.coalesce((F.col("line") != "") & F.col("line_no").isNotNull(), F.lit(False))
    per_line = lines.select("file_path", "line_no", filled.alias("filled"),
                            F.coalesce(F.col("line") == "", F.lit(False)).alias("blank")).groupBy(
        "file_path", "line_no").agg(F.count(F.lit(1)).alias("copies"), F.max("filled").alias("filled"),
                                    F.max("blank").alias("blank"))
    header = F.coalesce(F.min_by("filled", "line_no").cast("bigint"), F.lit(0))
    return per_line.groupBy("file_path").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"),
        (F.count_if("filled") - header).alias("n_data_lines"), F.count_if("blank").alias("n_blank"),
        F.min("line_no").alias("header_no"))


def unmatched_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that no contract pattern claims (archives aside), with their line counts."""
    landing = _landing(spark, folder)
    files = landing.delivery_file.where(~is_archive())
    matched = match_prefix(files.select("file_path", "file_name"),
                           pattern_prefixes(landing.contract_file), digit_after=True)
    rest = files.join(matched.select("file_path"), "file_path", "left_anti")
    counts = landing.delivery_line.join(rest.select("file_path"), "file_path", "left_semi") \
        .groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
    return rest.join(counts, "file_path", "left").select(
        "file_path", "file_name", "size_bytes", "landed_ts",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))


def run_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per contract run: files per kind, missing kinds, archive form, lines and landing times."""
    landing = _landing(spark, folder)
    files = landing.effective_files()
    lines = (landing.delivery_line.join(files.select("file_path").distinct(), "file_path", "left_semi")
             .select("file_path", "line_no").distinct()
             .groupBy("file_path").agg(F.count(F.lit(1)).alias("_lines")))
    per_path = files.select("cntrt_id", "run_id", "file_path", "from_archive", "landed_ts") \
        .distinct().join(lines, "file_path", "left")
    totals = per_path.groupBy("cntrt_id", "run_id").agg(
        F.max(F.col("from_archive").cast("int")).cast("boolean").alias("from_archive"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.min("landed_ts").alias("first_landed"), F.max("landed_ts").alias("last_landed"))
    kinds = files.groupBy("cntrt_id", "run_id").agg(
        *[F.count(F.when(F.col("file_kind") == k, F.lit(1))).alias(f"n_{k}") for k in KINDS])
    missing = F.array_join(F.filter(
        F.array(*[F.when(F.col(f"n_{k}") == 0, F.lit(k)) for k in KINDS]),
        lambda x: x.isNotNull()), ",")
    return kinds.join(totals, ["cntrt_id", "run_id"]).select(
        "cntrt_id", "run_id", *[f"n_{k}" for k in KINDS], missing.alias("missing_kinds"),
        "from_archive", "n_lines", "first_landed", "last_landed")


def run_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per contract run and kind: files, raw rows, data lines and blank lines."""
    landing = _landing(spark, folder)
    files = landing.effective_files().select(*RUN_KEYS, "file_path")
    raw = landing.delivery_line.join(files.select("file_path").distinct(), "file_path", "left_semi")
    return files.join(line_counts(raw), "file_path", "left").groupBy(*RUN_KEYS).agg(
        F.count(F.lit(1)).alias("n_files"),
        *[F.coalesce(F.sum(source), F.lit(0)).cast("bigint").alias(name) for source, name in (
            ("n_rows", "n_raw_rows"), ("n_data_lines", "n_data_lines"), ("n_blank", "n_blank"))])


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Selected files that landed after a newer run of the same contract had started landing."""
    files = _landing(spark, folder).effective_files().select(
        *RUN_KEYS, "file_path", "landed_ts")
    starts = files.groupBy("cntrt_id", "run_id").agg(F.min("landed_ts").alias("start"))
    order = Window.partitionBy("cntrt_id").orderBy("run_id")
    starts = starts.withColumn("block", F.floor(F.row_number().over(order) / F.lit(RUN_BLOCK)))
    timed = files.join(starts, ["cntrt_id", "run_id"])
    # The first newer run that started earlier is in the file's own block, or else in the first later
    # block that holds an early enough start.
    blocks = starts.groupBy("cntrt_id", F.col("block").alias("later")).agg(F.min("start").alias("_earliest"))
    later = timed.join(blocks, "cntrt_id").where(
        (F.col("later") > F.col("block")) & (F.col("landed_ts") > F.col("_earliest")))
    later = later.groupBy(*timed.columns).agg(F.min("later").alias("later")).withColumn("block", F.col("later"))
    other = starts.select("cntrt_id", "block", F.col("run_id").alias("newer_run_id"),
                          F.col("start").alias("_newer_start"))
    hits = timed.unionByName(later.drop("later")).join(other, ["cntrt_id", "block"]).where(
        (F.col("newer_run_id") > F.col("run_id")) & (F.col("landed_ts") > F.col("_newer_start")))
    lag = F.floor((F.unix_micros("landed_ts") - F.unix_micros("start")) / F.lit(1_000_000))
    return hits.groupBy(*RUN_KEYS, "file_path", "landed_ts", "start").agg(
        F.min("newer_run_id").alias("newer_run_id")).select(
        *RUN_KEYS, "file_path", "landed_ts", "newer_run_id", lag.cast("bigint").alias("lag_seconds"))


def shadowed_loose_files(spark: SparkSession, folder: str) -> DataFrame:
    """Loose files that an archive member of the same name overrides, with line comparisons."""
    landing = _landing(spark, folder)
    df = landing.delivery_file
    loose = df.where(F.col("archive_name").isNull()).select(
        "file_name", F.col("file_path").alias("loose_path"), F.col("landed_ts").alias("_lts"))
    member = df.where(F.col("archive_name").isNotNull()).select(
        "file_name", F.col("file_path").alias("member_path"), "archive_name",
        F.col("landed_ts").alias("_mts"))
    pairs = loose.join(member, "file_name")
    paths = pairs.select(F.col("loose_path").alias("file_path")).union(
        pairs.select(F.col("member_path").alias("file_path"))).distinct()
    lines = landing.unique_lines(paths).select("file_path", "line_no", "line")
    ll = lines.select(F.col("file_path").alias("loose_path"), "line_no", F.col("line").alias("_ll"))
    ml = lines.select(F.col("file_path").alias("member_path"), "line_no", F.col("line").alias("_ml"))
    pl = pairs.select("loose_path", "member_path")
    left = pl.join(ll, "loose_path")
    right = pl.join(ml, "member_path")
    cmp = left.join(right, ["loose_path", "member_path", "line_no"], "full_outer")
    stats = cmp.groupBy("loose_path", "member_path").agg(
        F.count("_ll").alias("loose_lines"), F.count("_ml").alias("member_lines"),
        F.count(F.when(~F.col("_ll").eqNullSafe(F.col("_ml")), F.lit(1))).alias("_diff"))
    return pairs.join(stats, ["loose_path", "member_path"], "left").select(
        "loose_path", "member_path", "archive_name",
        F.coalesce("loose_lines", F.lit(0)).alias("loose_lines"),
        F.coalesce("member_lines", F.lit(0)).alias("member_lines"),
        (F.coalesce("_diff", F.lit(0)) == 0).alias("same_text"),
        (F.col("_mts") > F.col("_lts")).alias("member_newer"))


def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact run: fact rows whose product, market or period is missing from the same run."""
    landing = _landing(spark, folder)
    facts = mapped_rows(parse_kind(landing, "fact"), "fact")
    runs = ["cntrt_id", "run_id"]
    checks = {"upc_txt": ("prod", "n_orphan_upc"), "extrn_mkt_id": ("mkt", "n_orphan_mkt"),
              "extrn_time_id": ("time", "n_orphan_time")}
    # Facts are counted per key before the join, so a frequent key is one row of it.
    counted = facts.select(*runs, F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(c).alias("key")) for c, (kind, _) in checks.items()]))
        .alias("k")).groupBy(*runs, "k.kind", "k.key").agg(F.count(F.lit(1)).alias("n"))
    known = None
    for col, (kind, _) in checks.items():
        # The distinct keys of the rows kept by the measure filter equal those of the
        # de-duplicated staged rows; the per-file metadata is shared with the loaders.
        lines = parse_kind(landing, kind).lines.where(~F.col("measure_missing") & F.col(col).isNotNull())
        keys = lines.select(*runs, F.lit(kind).alias("kind"), F.col(col).alias("key")).distinct()
        known = keys if known is None else known.unionByName(keys)
    flagged = counted.join(known.withColumn("known", F.lit(True)), [*runs, "kind", "key"], "left")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    return flagged.groupBy(*runs).agg(
        total(F.col("kind") == "prod").alias("n_fact_rows"),
        *[total((F.col("kind") == kind) & F.col("known").isNull()).alias(name) for kind, name in checks.values()])


def staging_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per contract run: product rows the landed files produce (as the product loader stages
    them) against rows already in ``prod_stage``, to spot runs staged from other files, runs
    never staged and staged runs whose files are gone."""
    landed = mapped_rows(parse_kind(_landing(spark, folder), "prod"), "prod").groupBy(
        "cntrt_id", "run_id").agg(F.count(F.lit(1)).alias("n_landed_rows"),
                                  F.countDistinct("upc_txt").alias("n_landed_upcs"))
    staged = read_table(spark, folder, "prod_stage").groupBy("cntrt_id", "run_id").agg(
        F.count(F.lit(1)).alias("n_staged_rows"), F.countDistinct("upc_txt").alias("n_staged_upcs"))
    j = landed.join(staged, ["cntrt_id", "run_id"], "full_outer")
    status = (F.when(F.col("n_landed_rows").isNull(), F.lit("staged_only"))
              .when(F.col("n_staged_rows").isNull(), F.lit("landed_only"))
              .otherwise(F.lit("both")))
    return j.select("cntrt_id", "run_id", status.alias("status"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                      ("n_landed_rows", "n_staged_rows", "n_landed_upcs", "n_staged_upcs")])


def approx_distinct_fact_products(spark: SparkSession, folder: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Per contract and landing month of the run's fact files: fact rows and HyperLogLog++
    estimates of distinct products and markets."""
    landing = _landing(spark, folder)
    facts = mapped_rows(parse_kind(landing, "fact"), "fact")
    months = landing.effective_files().where(F.col("file_kind") == "fact").groupBy("cntrt_id", "run_id").agg(
        F.trunc(utc_date(F.min("landed_ts")), "month").alias("landed_month"))
    return facts.join(months, ["cntrt_id", "run_id"]).groupBy("cntrt_id", "landed_month").agg(
        F.count(F.lit(1)).alias("n_fact_rows"),
        F.approx_count_distinct("upc_txt", rsd).alias("approx_upcs"),
        F.approx_count_distinct("extrn_mkt_id", rsd).alias("approx_markets"))


# Reference SQL (DuckDB dialect) over the same tables, used by the tests.

_RAW_FIELDS_SQL = ("regexp_extract_all({d} || {line}, '\\Q' || {d} || '\\E(\"(?:[^\"]|\"\")*\"?|[^'"
                   " || {d} || ']*)', 1)")

_PATTERN_FILES_CTES_SQL = """
pat AS (SELECT cntrt_id, dlmtr_id, split_part(file_patrn, '%', 1) AS prefix FROM contract_file
        WHERE dlmtr_id IN (SELECT dlmtr_id FROM delimiter_lkp)),
pfile AS (SELECT f.file_path, min(p.cntrt_id) AS cntrt_id, min(p.dlmtr_id) AS dlmtr_id
          FROM delivery_file f JOIN pat p ON starts_with(f.file_name, p.prefix)
          GROUP BY f.file_path),
pfd AS (SELECT pfile.*, d.dlmtr_val FROM pfile JOIN delimiter_lkp d ON pfile.dlmtr_id = d.dlmtr_id),
ul AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM delivery_line
       WHERE file_path IN (SELECT file_path FROM pfd)),
hdr AS (SELECT file_path, min(line_no) AS header_no, arg_min(line, line_no) AS header_line
        FROM ul GROUP BY file_path)"""

PARSE_DELIVERY_LINES_SQL = f"""
WITH {_PATTERN_FILES_CTES_SQL},
meta AS (SELECT p.file_path, p.dlmtr_val, h.header_no,
                {HEADER_NAMES_SQL.format(d="p.dlmtr_val", line="h.header_line")} AS names
         FROM pfd p JOIN hdr h ON p.file_path = h.file_path),
dl AS (SELECT ul.file_path, ul.line_no, m.names,
              {SPLIT_FIELDS_SQL.format(d="m.dlmtr_val", line="ul.line")} AS fields
       FROM ul JOIN meta m ON ul.file_path = m.file_path
       WHERE ul.line_no <> m.header_no AND ul.line <> '')
SELECT file_path, line_no, CAST(i AS INTEGER) AS col_pos, names[i] AS col_name, fields[i] AS value
FROM (SELECT *, unnest(range(1, len(names) + 1)) AS i FROM dl)
"""

FILE_HEADER_COLUMNS_SQL = f"""
WITH {_PATTERN_FILES_CTES_SQL},
raw AS (SELECT p.file_path, p.cntrt_id,
               {SPLIT_FIELDS_SQL.format(d="p.dlmtr_val", line="h.header_line")} AS names
        FROM pfd p JOIN hdr h ON p.file_path = h.file_path)
SELECT file_path, cntrt_id, CAST(i AS INTEGER) AS col_pos, names[i] AS raw_name,
       regexp_replace(names[i], '^\\s+|\\s+$', '', 'g') AS col_name,
       names[i] IS DISTINCT FROM regexp_replace(names[i], '^\\s+|\\s+$', '', 'g') AS padded
FROM (SELECT *, unnest(range(1, len(names) + 1)) AS i FROM raw)
"""

MALFORMED_LINES_SQL = f"""
WITH {_PATTERN_FILES_CTES_SQL},
counted AS (
    SELECT ul.file_path, ul.line_no, ul.line,
           CAST(len({_RAW_FIELDS_SQL.format(d="p.dlmtr_val", line="ul.line")}) AS INTEGER) AS n_fields,
           CAST(len({_RAW_FIELDS_SQL.format(d="p.dlmtr_val", line="h.header_line")}) AS INTEGER)
               AS n_header
    FROM ul JOIN pfd p ON ul.file_path = p.file_path JOIN hdr h ON ul.file_path = h.file_path
    WHERE ul.line_no <> h.header_no AND ul.line <> '')
SELECT file_path, line_no, n_fields, n_header, line FROM counted WHERE n_fields <> n_header
"""

_SELECTED_HEADERS_CTES_SQL = f"""
{EFFECTIVE_FILES_CTES_SQL},
sel AS (SELECT e.cntrt_id, e.file_kind, e.run_id, e.file_path, d.dlmtr_val FROM eff e
        JOIN delimiter_lkp d ON e.dlmtr_id = d.dlmtr_id),
ul AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM delivery_line
       WHERE file_path IN (SELECT file_path FROM sel)),
hdr AS (SELECT file_path, min(line_no) AS header_no, arg_min(line, line_no) AS header_line
        FROM ul GROUP BY file_path),
sh AS (SELECT s.*, {HEADER_NAMES_SQL.format(d="s.dlmtr_val", line="h.header_line")} AS names
       FROM sel s JOIN hdr h ON s.file_path = h.file_path)"""

HEADER_MISMATCH_FILES_SQL = f"""
WITH {_SELECTED_HEADERS_CTES_SQL},
ref AS (SELECT cntrt_id, file_kind, run_id, min(file_path) AS reference_path FROM sh
        GROUP BY cntrt_id, file_kind, run_id)
SELECT s.cntrt_id, s.file_kind, s.run_id, s.file_path, r.reference_path,
       list_sort(s.names) IS NOT DISTINCT FROM list_sort(rs.names) AS same_names
FROM sh s JOIN ref r ON s.cntrt_id = r.cntrt_id AND s.file_kind = r.file_kind AND s.run_id = r.run_id
JOIN sh rs ON rs.cntrt_id = r.cntrt_id AND rs.file_kind = r.file_kind AND rs.run_id = r.run_id
          AND rs.file_path = r.reference_path
WHERE s.file_path <> r.reference_path AND s.names IS DISTINCT FROM rs.names
"""

UNMAPPED_FILE_COLUMNS_SQL = f"""
WITH {_SELECTED_HEADERS_CTES_SQL},
cols AS (SELECT DISTINCT cntrt_id, file_kind, run_id, file_path, unnest(names) AS col_name FROM sh),
maps AS (SELECT DISTINCT a.cntrt_id, k.file_kind, a.file_col_name FROM col_assign a
         JOIN k ON strpos(a.dmnsn_name, k.alias) > 0)
SELECT c.cntrt_id, c.file_kind, c.col_name, count(DISTINCT c.file_path)::BIGINT AS n_files,
       min(c.run_id) AS first_run_id
FROM cols c WHERE c.col_name IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM maps m WHERE m.cntrt_id = c.cntrt_id AND m.file_kind = c.file_kind
                           AND m.file_col_name = c.col_name)
GROUP BY c.cntrt_id, c.file_kind, c.col_name
"""

MISSING_MAPPED_COLUMNS_SQL = f"""
WITH {_SELECTED_HEADERS_CTES_SQL},
maps AS (SELECT DISTINCT a.cntrt_id, k.file_kind, a.file_col_name FROM col_assign a
         JOIN k ON strpos(a.dmnsn_name, k.alias) > 0),
totals AS (SELECT cntrt_id, file_kind, count(DISTINCT file_path)::BIGINT AS n_files FROM sh
           GROUP BY cntrt_id, file_kind)
SELECT m.cntrt_id, m.file_kind, m.file_col_name,
       count(DISTINCT s.file_path)::BIGINT AS n_files_missing, t.n_files
FROM maps m JOIN sh s ON s.cntrt_id = m.cntrt_id AND s.file_kind = m.file_kind
JOIN totals t ON t.cntrt_id = m.cntrt_id AND t.file_kind = m.file_kind
WHERE NOT coalesce(list_contains(s.names, m.file_col_name), false)
GROUP BY m.cntrt_id, m.file_kind, m.file_col_name, t.n_files
"""


def _dropped_measure_sql(kind: str) -> str:
    return f"""SELECT * FROM (WITH {parsed_lines_ctes_sql(kind)},
mm AS (SELECT DISTINCT fi.cntrt_id, fi.run_id, s.target FROM fi JOIN slots s ON s.file_path = fi.file_path
       JOIN meas ON s.target = meas.measr_phys_name WHERE s.part = 0 AND s.pos IS NOT NULL)
SELECT dl.cntrt_id, '{kind}' AS file_kind, dl.run_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE {MEASURE_MISSING_SQL})::BIGINT AS n_dropped,
       coalesce((SELECT string_agg(mm.target, ',' ORDER BY mm.target) FROM mm
                 WHERE mm.cntrt_id = dl.cntrt_id AND mm.run_id = dl.run_id), '') AS measures
FROM dl GROUP BY dl.cntrt_id, dl.run_id)"""


DROPPED_MEASURE_ROWS_SQL = _dropped_measure_sql("prod") + "\nUNION ALL\n" + _dropped_measure_sql("mkt")

DUPLICATE_LINE_REPORT_SQL = """
WITH pairs AS (SELECT file_path, line_no, count(*) AS copies, any_value(line) AS line
               FROM delivery_line GROUP BY file_path, line_no),
h AS (SELECT file_path, min(line_no) AS hdr FROM pairs GROUP BY file_path)
SELECT p.file_path, sum(p.copies)::BIGINT AS n_rows, sum(p.copies - 1)::BIGINT AS n_captured_twice,
       count(*) FILTER (WHERE p.line_no <> h.hdr AND p.line <> '')::BIGINT AS n_data_lines,
       count(DISTINCT p.line) FILTER (WHERE p.line_no <> h.hdr AND p.line <> '')::BIGINT
           AS n_distinct_text,
       (count(*) FILTER (WHERE p.line_no <> h.hdr AND p.line <> '')
        - count(DISTINCT p.line) FILTER (WHERE p.line_no <> h.hdr AND p.line <> ''))::BIGINT
           AS n_repeated
FROM pairs p JOIN h ON p.file_path = h.file_path GROUP BY p.file_path
"""

UNMATCHED_FILES_SQL = """
WITH pat AS (SELECT DISTINCT split_part(file_patrn, '%', 1) AS prefix FROM contract_file)
SELECT f.file_path, f.file_name, f.size_bytes, f.landed_ts,
       (SELECT count(*) FROM delivery_line l WHERE l.file_path = f.file_path)::BIGINT AS n_lines
FROM delivery_file f
WHERE NOT (lower(f.file_name) LIKE '%.zip')
  AND NOT EXISTS (SELECT 1 FROM pat WHERE starts_with(f.file_name, pat.prefix)
                  AND regexp_matches(substr(f.file_name, length(pat.prefix) + 1), '^[0-9]'))
"""

RUN_FILE_INVENTORY_SQL = f"""
WITH {EFFECTIVE_FILES_CTES_SQL},
nl AS (SELECT file_path, count(DISTINCT line_no) AS n FROM delivery_line
       WHERE file_path IN (SELECT file_path FROM eff) GROUP BY file_path),
paths AS (SELECT DISTINCT cntrt_id, run_id, file_path, archive_name IS NOT NULL AS arc, landed_ts
          FROM eff)
SELECT e.cntrt_id, e.run_id,
       count(*) FILTER (WHERE e.file_kind = 'prod')::BIGINT AS n_prod,
       count(*) FILTER (WHERE e.file_kind = 'mkt')::BIGINT AS n_mkt,
       count(*) FILTER (WHERE e.file_kind = 'time')::BIGINT AS n_time,
       count(*) FILTER (WHERE e.file_kind = 'fact')::BIGINT AS n_fact,
       concat_ws(',', CASE WHEN count(*) FILTER (WHERE e.file_kind = 'prod') = 0 THEN 'prod' END,
                      CASE WHEN count(*) FILTER (WHERE e.file_kind = 'mkt') = 0 THEN 'mkt' END,
                      CASE WHEN count(*) FILTER (WHERE e.file_kind = 'time') = 0 THEN 'time' END,
                      CASE WHEN count(*) FILTER (WHERE e.file_kind = 'fact') = 0 THEN 'fact' END)
           AS missing_kinds,
       (SELECT bool_or(p.arc) FROM paths p WHERE p.cntrt_id = e.cntrt_id AND p.run_id = e.run_id)
           AS from_archive,
       (SELECT coalesce(sum(nl.n), 0) FROM paths p LEFT JOIN nl ON p.file_path = nl.file_path
        WHERE p.cntrt_id = e.cntrt_id AND p.run_id = e.run_id)::BIGINT AS n_lines,
       min(e.landed_ts) AS first_landed, max(e.landed_ts) AS last_landed
FROM eff e GROUP BY e.cntrt_id, e.run_id
"""

RUN_ROW_COUNTS_SQL = f"""
WITH {EFFECTIVE_FILES_CTES_SQL},
pairs AS (SELECT file_path, line_no, count(*) AS copies, any_value(line) AS line FROM delivery_line
          WHERE file_path IN (SELECT file_path FROM eff) GROUP BY file_path, line_no),
h AS (SELECT file_path, min(line_no) AS hdr FROM pairs GROUP BY file_path),
pf2 AS (SELECT p.file_path, sum(p.copies) AS raw_rows,
               count(*) FILTER (WHERE p.line_no <> h.hdr AND p.line <> '') AS data_lines,
               count(*) FILTER (WHERE p.line = '') AS blank
        FROM pairs p JOIN h ON p.file_path = h.file_path GROUP BY p.file_path)
SELECT e.cntrt_id, e.file_kind, e.run_id, count(*)::BIGINT AS n_files,
       coalesce(sum(x.raw_rows), 0)::BIGINT AS n_raw_rows,
       coalesce(sum(x.data_lines), 0)::BIGINT AS n_data_lines,
       coalesce(sum(x.blank), 0)::BIGINT AS n_blank
FROM eff e LEFT JOIN pf2 x ON e.file_path = x.file_path
GROUP BY e.cntrt_id, e.file_kind, e.run_id
"""

LATE_FILES_SQL = f"""
WITH {EFFECTIVE_FILES_CTES_SQL},
starts AS (SELECT cntrt_id, run_id, min(landed_ts) AS start FROM eff GROUP BY cntrt_id, run_id)
SELECT e.cntrt_id, e.file_kind, e.run_id, e.file_path, e.landed_ts,
       min(o.run_id) AS newer_run_id,
       CAST(floor((epoch_us(e.landed_ts) - epoch_us(s.start)) / 1000000) AS BIGINT) AS lag_seconds
FROM eff e JOIN starts s ON e.cntrt_id = s.cntrt_id AND e.run_id = s.run_id
JOIN starts o ON o.cntrt_id = e.cntrt_id AND o.run_id > e.run_id AND e.landed_ts > o.start
GROUP BY e.cntrt_id, e.file_kind, e.run_id, e.file_path, e.landed_ts, s.start
"""

SHADOWED_LOOSE_FILES_SQL = """
WITH pairs AS (SELECT l.file_path AS loose_path, m.file_path AS member_path, m.archive_name,
                      m.landed_ts > l.landed_ts AS member_newer
               FROM delivery_file l JOIN delivery_file m ON l.file_name = m.file_name
               WHERE l.archive_name IS NULL AND m.archive_name IS NOT NULL),
ul AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM delivery_line)
SELECT p.loose_path, p.member_path, p.archive_name,
       (SELECT count(*) FROM ul WHERE ul.file_path = p.loose_path)::BIGINT AS loose_lines,
       (SELECT count(*) FROM ul WHERE ul.file_path = p.member_path)::BIGINT AS member_lines,
       NOT EXISTS (
           SELECT 1 FROM (SELECT line_no, line FROM ul WHERE file_path = p.loose_path) a
           FULL OUTER JOIN (SELECT line_no, line FROM ul WHERE file_path = p.member_path) b
           ON a.line_no = b.line_no
           WHERE a.line IS DISTINCT FROM b.line) AS same_text,
       p.member_newer
FROM pairs p
"""

FACT_ORPHAN_KEYS_SQL = f"""
WITH facts AS ({LOAD_FACT_FILES_SQL}),
prods AS ({LOAD_PRODUCT_FILES_SQL}),
mkts AS ({LOAD_MARKET_FILES_SQL}),
times AS ({LOAD_TIME_FILES_SQL})
SELECT f.cntrt_id, f.run_id, count(*)::BIGINT AS n_fact_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM prods p WHERE p.cntrt_id = f.cntrt_id
           AND p.run_id = f.run_id AND p.upc_txt = f.upc_txt))::BIGINT AS n_orphan_upc,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM mkts m WHERE m.cntrt_id = f.cntrt_id
           AND m.run_id = f.run_id AND m.extrn_mkt_id = f.extrn_mkt_id))::BIGINT AS n_orphan_mkt,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM times t WHERE t.cntrt_id = f.cntrt_id
           AND t.run_id = f.run_id AND t.extrn_time_id = f.extrn_time_id))::BIGINT
           AS n_orphan_time
FROM facts f GROUP BY f.cntrt_id, f.run_id
"""

STAGING_RECONCILIATION_SQL = f"""
WITH landed AS (SELECT cntrt_id, run_id, count(*) AS n, count(DISTINCT upc_txt) AS u
                FROM ({LOAD_PRODUCT_FILES_SQL}) GROUP BY cntrt_id, run_id),
staged AS (SELECT cntrt_id, run_id, count(*) AS n, count(DISTINCT upc_txt) AS u FROM prod_stage
           GROUP BY cntrt_id, run_id)
SELECT coalesce(l.cntrt_id, s.cntrt_id) AS cntrt_id, coalesce(l.run_id, s.run_id) AS run_id,
       CASE WHEN l.n IS NULL THEN 'staged_only' WHEN s.n IS NULL THEN 'landed_only'
            ELSE 'both' END AS status,
       coalesce(l.n, 0)::BIGINT AS n_landed_rows, coalesce(s.n, 0)::BIGINT AS n_staged_rows,
       coalesce(l.u, 0)::BIGINT AS n_landed_upcs, coalesce(s.u, 0)::BIGINT AS n_staged_upcs
FROM landed l FULL OUTER JOIN staged s ON l.cntrt_id = s.cntrt_id AND l.run_id = s.run_id
"""
