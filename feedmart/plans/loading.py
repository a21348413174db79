"""Loading landed deliveries into staged warehouse rows.

For each contract run and file kind: select the run's files (pattern prefix, run digits, archive
precedence), parse their lines with the contract's delimiter and each file's own header, map
vendor columns to warehouse columns, merge split columns, drop non-fact rows that lack a measure and
de-duplicate non-fact rows. A run whose files disagree on their header list is rejected whole, and a
run whose pattern names an unknown delimiter cannot be parsed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.mapping import (KIND_COLUMNS, file_slots, kind_mappings, mapped_measures,
                                        measure_missing, slot_value)
from feedmart.functions.text import split_fields
from feedmart.session import scratch_path
from feedmart.sources.delivery import Landing, header_names
from feedmart.sources.staging import scratch_table, write_runs

RUN_KEYS = ["cntrt_id", "file_kind", "run_id"]
REJECTED_SCHEMA = "file_kind string, reason string, cntrt_id bigint, run_id bigint"


@dataclass
class ParsedDelivery:
    """Intermediate results of loading one file kind."""

    files: DataFrame      # selected files with delimiter, header names and run status
    lines: DataFrame      # one row per data line: keys, fields, warehouse columns, measure flag
    rejected: DataFrame   # cntrt_id, file_kind, run_id, reason
    columns: list[str]    # warehouse columns of the kind


def file_meta(landing: Landing, kind: str, columns: list[str] | None = None) -> DataFrame:
    """Per selected file of a kind (known delimiter, at least one line): contract, run,
    delimiter, header line number and trimmed names, and the header positions feeding each
    warehouse column (``slot_<column>``) and each mapped measure. One row per file, written once
    to the shared checkpoint folder."""
    columns = columns or KIND_COLUMNS[kind]

    def build() -> DataFrame:
        files = landing.effective_files().where(
            (F.col("file_kind") == kind) & F.col("dlmtr_val").isNotNull())
        finfo = files.join(landing.headers(), "file_path").withColumn("names", header_names())
        mappings = kind_mappings(landing.col_assign, kind)
        measures = mapped_measures(mappings, landing.measure_lkp)
        slots = file_slots(finfo.select("cntrt_id", "file_path", "names"), mappings, measures,
                           columns)
        return finfo.join(slots, "file_path", "left").select(
            "file_path", *RUN_KEYS, "dlmtr_val", "header_no", "names",
            *[f"slot_{c}" for c in columns], "measure_slots", "measure_names")

    return landing.memo(f"meta:{kind}:{','.join(columns)}", build)


def run_checks(landing: Landing, kind: str, columns: list[str] | None = None
               ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-file metadata of a kind, the runs whose files disagree on their header list, and all
    rejected runs with the reason (header lists differ, or unknown delimiter id)."""
    meta = file_meta(landing, kind, columns)
    layouts = meta.groupBy(*RUN_KEYS).agg(F.min("names").alias("_lo"), F.max("names").alias("_hi"))
    mismatched = layouts.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        *RUN_KEYS, F.lit("files of the run have different header lists").alias("reason"))
    files = landing.effective_files().where(F.col("file_kind") == kind)
    unknown = files.where(F.col("dlmtr_val").isNull()).groupBy(*RUN_KEYS).agg(
        F.concat(F.lit("unknown delimiter id "),
                 F.coalesce(F.min("dlmtr_id").cast("string"), F.lit("NULL"))).alias("reason"))
    return meta, mismatched, mismatched.unionByName(unknown)


def parse_kind(landing: Landing, kind: str, columns: list[str] | None = None,
               runs: DataFrame | None = None, captured_twice: bool = False) -> ParsedDelivery:
    """Select, parse and map every landed run of one file kind (or only ``runs``, a DataFrame of
    cntrt_id and run_id, whose files alone then reach the line pass).

    The per-file metadata (selected files, headers, column slots) is small, one row per file,
    and is written once; the data lines then pass through a single broadcast join with it. With
    ``captured_twice`` lines that were captured twice stay so, for callers that remove equal rows anyway.
    """
    columns = columns or KIND_COLUMNS[kind]
    meta, mismatched, rejected = run_checks(landing, kind, columns)
    good = meta.join(mismatched.select(*RUN_KEYS), RUN_KEYS, "left_anti").drop("file_kind")
    if runs is not None:
        runs = runs.select("cntrt_id", "run_id").distinct()
        good = good.join(runs, ["cntrt_id", "run_id"], "left_semi")
        rejected = rejected.join(runs, ["cntrt_id", "run_id"], "left_semi")
    lines = landing.delivery_line if captured_twice else landing.unique_lines(good)
    rows = (lines.join(good, "file_path")
            .where((F.col("line_no") != F.col("header_no")) & (F.col("line") != ""))
            .withColumn("fields", split_fields("line", "dlmtr_val")))
    fact = kind == "fact"
    parts = landing.remember(
        f"max_parts:{kind}:{','.join(columns)}",
        lambda: meta.agg(*[F.max(F.when(F.col(f"slot_{c}.is_split"), F.size(f"slot_{c}.positions"))).alias(c)
                           for c in columns]).first().asDict())
    values = {c: slot_value(F.col(f"slot_{c}"), F.col("fields"), not fact, parts[c] or 0) for c in columns}
    max_measures = landing.remember(
        f"max_measures:{kind}:{','.join(columns)}",
        lambda: meta.agg(F.max(F.size("measure_slots"))).first()[0] or 0)
    parsed = rows.select(
        "cntrt_id", "run_id", "file_path", "line_no", "names", "fields",
        *[v.alias(c) for c, v in values.items()],
        measure_missing(F.coalesce(F.col("measure_slots"), F.array().cast("array<int>")),
                        F.col("fields"), max_measures).alias("measure_missing"))
    return ParsedDelivery(meta, parsed, rejected, columns)


def mapped_rows(parsed: ParsedDelivery, kind: str) -> DataFrame:
    """Staged warehouse rows: facts keep every line, other kinds drop rows lacking a measure and
    keep one row per distinct row of each run."""
    if kind == "fact":
        return parsed.lines.select("cntrt_id", "run_id", "file_path", "line_no", *parsed.columns)
    return (parsed.lines.where(~F.col("measure_missing"))
            .select("cntrt_id", "run_id", *parsed.columns).distinct())


def raw_rows(parsed: ParsedDelivery) -> DataFrame:
    """The raw copy: every data line with its trimmed original header names and field values."""
    record = F.arrays_zip("names", F.slice("fields", 1, F.size("names"))).cast(
        "array<struct<col_name: string, value: string>>")
    return parsed.lines.select("cntrt_id", "run_id", "file_path", "line_no",
                               record.alias("record"))


def load_kind(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return mapped_rows(parse_kind(Landing.from_folder(spark, folder), kind, captured_twice=kind != "fact"), kind)


def load_product_files(spark: SparkSession, folder: str) -> DataFrame:
    """Staged product rows of every landed product run (measure filter, de-duplicated)."""
    return load_kind(spark, folder, "prod")


def load_market_files(spark: SparkSession, folder: str) -> DataFrame:
    """Staged market rows of every landed market run (split names merged, de-duplicated)."""
    return load_kind(spark, folder, "mkt")


def load_time_files(spark: SparkSession, folder: str) -> DataFrame:
    """Staged period rows of every landed time run (de-duplicated)."""
    return load_kind(spark, folder, "time")


def load_fact_files(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales fact rows of every landed fact run, one per data line."""
    return load_kind(spark, folder, "fact")


def load_delivery(spark: SparkSession, folder: str, kind: str = "fact",
                  cntrt_id: int | None = None, run_id: int | None = None) -> DataFrame:
    """Generic loader: mapped rows of one kind, optionally for one contract and run.

    The kind is matched case-insensitively (``PROD``, ``prod``...). Unknown kinds raise.
    """
    kind = kind.lower()
    if kind not in KIND_COLUMNS:
        raise ValueError(f"unknown file kind {kind!r}; expected one of {sorted(KIND_COLUMNS)}")
    return mapped_rows(parse_runs(Landing.from_folder(spark, folder), kind, cntrt_id, run_id), kind)


def landed_runs(landing: Landing, kind: str, cntrt_id: int | None = None,
                run_id: int | None = None) -> DataFrame:
    """The landed runs of a kind, optionally only those with this contract and run id."""
    runs = landing.effective_files().where(F.col("file_kind") == kind)
    for name, value in (("cntrt_id", cntrt_id), ("run_id", run_id)):
        runs = runs.where(F.col(name) == value) if value is not None else runs
    return runs.select("cntrt_id", "run_id").distinct()


def parse_runs(landing: Landing, kind: str, cntrt_id: int | None, run_id: int | None,
               captured_twice: bool = False) -> ParsedDelivery:
    """Parse the runs of a kind with this contract and run id, reading only their files; all runs
    when neither is given. For ``captured_twice`` see ``parse_kind``."""
    if cntrt_id is None and run_id is None:
        return parse_kind(landing, kind, captured_twice=captured_twice)
    runs = landed_runs(landing, kind, cntrt_id, run_id)
    return parse_kind(landing.of_runs(runs), kind, runs=runs, captured_twice=captured_twice)


# Reference SQL (DuckDB dialect) over the same tables, used by the tests. It states the loading
# rules directly: per data line and warehouse column, a correlated lookup of the header positions
# that feed the column.

KIND_ALIASES_SQL = """
    SELECT * FROM (VALUES ('prod', 'PROD'), ('prod', 'product'), ('prod', 'prod'),
                          ('mkt', 'MKT'), ('mkt', 'market'), ('mkt', 'mkt'),
                          ('time', 'TIME'), ('time', 'time'), ('fact', 'FACT'), ('fact', 'fact'))
           AS k(file_kind, alias)"""

SPLIT_FIELDS_SQL = """list_transform(
    regexp_extract_all({d} || {line}, '\\Q' || {d} || '\\E("(?:[^"]|"")*"?|[^' || {d} || ']*)', 1),
    lambda x: nullif(CASE WHEN starts_with(x, '"')
                     THEN replace(regexp_replace(x, '^"((?:[^"]|"")*)"?$', '\\1'), '""', '"')
                     ELSE x END, ''))"""

HEADER_NAMES_SQL = ("list_transform(" + SPLIT_FIELDS_SQL.format(d="{d}", line="{line}")
                    + ", lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g'))")

EFFECTIVE_FILES_CTES_SQL = f"""
k AS ({KIND_ALIASES_SQL}),
pat AS (SELECT cntrt_id, dmnsn_name, dlmtr_id, split_part(file_patrn, '%', 1) AS prefix
        FROM contract_file),
m AS (SELECT f.file_path, f.file_name, f.archive_name, f.size_bytes, f.landed_ts, p.cntrt_id,
             k.file_kind, p.dlmtr_id,
             regexp_extract(substr(f.file_name, length(p.prefix) + 1), '^([0-9]+)', 1) AS digits
      FROM delivery_file f JOIN pat p ON starts_with(f.file_name, p.prefix)
      JOIN k ON strpos(p.dmnsn_name, k.alias) > 0
      WHERE NOT (lower(f.file_name) LIKE '%.zip')),
pf AS (SELECT cntrt_id, file_kind, TRY_CAST(digits AS BIGINT) AS run_id, file_path,
              any_value(file_name) AS file_name, any_value(archive_name) AS archive_name,
              any_value(size_bytes) AS size_bytes, any_value(landed_ts) AS landed_ts,
              min(dlmtr_id) AS dlmtr_id
       FROM m WHERE digits <> '' GROUP BY cntrt_id, file_kind, TRY_CAST(digits AS BIGINT), file_path),
runs AS (SELECT cntrt_id, run_id, bool_or(archive_name IS NOT NULL) AS has_arc FROM pf
         WHERE run_id IS NOT NULL GROUP BY cntrt_id, run_id),
eff AS (SELECT pf.* FROM pf JOIN runs ON pf.cntrt_id = runs.cntrt_id AND pf.run_id = runs.run_id
        WHERE (pf.archive_name IS NOT NULL) = runs.has_arc)"""

EFFECTIVE_RUN_FILES_SQL = f"""
WITH {EFFECTIVE_FILES_CTES_SQL}
SELECT cntrt_id, file_kind, run_id, file_path, archive_name IS NOT NULL AS from_archive FROM eff
"""


def parsed_lines_ctes_sql(kind: str) -> str:
    """CTEs ``fi`` (selected files of the kind with header names), ``dl`` (data lines of runs
    whose files agree on their header, with fields) and ``slots`` (header position per mapped
    target, with base column and part number)."""
    split_line = SPLIT_FIELDS_SQL.format(d="fi.dlmtr_val", line="ul.line")
    names = HEADER_NAMES_SQL.format(d="f.dlmtr_val", line="h.header_line")
    return f"""
{EFFECTIVE_FILES_CTES_SQL},
files AS (SELECT e.cntrt_id, e.run_id, e.file_path, d.dlmtr_val FROM eff e
          JOIN delimiter_lkp d ON e.dlmtr_id = d.dlmtr_id WHERE e.file_kind = '{kind}'),
ul AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM delivery_line
       WHERE file_path IN (SELECT file_path FROM files)),
hdr AS (SELECT file_path, min(line_no) AS header_no, arg_min(line, line_no) AS header_line
        FROM ul GROUP BY file_path),
fi AS (SELECT f.*, h.header_no, {names} AS names FROM files f JOIN hdr h ON f.file_path = h.file_path),
bad AS (SELECT cntrt_id, run_id FROM fi GROUP BY cntrt_id, run_id HAVING count(DISTINCT names) > 1),
mp AS (SELECT DISTINCT a.cntrt_id, a.file_col_name, lower(a.db_col_name) AS target
       FROM col_assign a JOIN k ON strpos(a.dmnsn_name, k.alias) > 0 AND k.file_kind = '{kind}'
       WHERE a.db_col_name IS NOT NULL AND a.db_col_name <> ''),
slots AS (SELECT fi.file_path, mp.target,
                 CASE WHEN regexp_matches(mp.target, '^.*#[0-9]+$')
                      THEN regexp_extract(mp.target, '^(.*)#([0-9]+)$', 1) ELSE mp.target END AS base,
                 CASE WHEN regexp_matches(mp.target, '^.*#[0-9]+$')
                      THEN CAST(regexp_extract(mp.target, '^(.*)#([0-9]+)$', 2) AS INTEGER)
                      ELSE 0 END AS part,
                 min(nullif(list_position(fi.names, mp.file_col_name), 0)) AS pos
          FROM fi JOIN mp ON fi.cntrt_id = mp.cntrt_id
          GROUP BY fi.file_path, mp.target),
dl AS (SELECT fi.cntrt_id, fi.run_id, ul.file_path, ul.line_no, {split_line} AS fields
       FROM ul JOIN fi ON ul.file_path = fi.file_path
       WHERE ul.line_no <> fi.header_no AND ul.line <> ''
         AND NOT EXISTS (SELECT 1 FROM bad WHERE bad.cntrt_id = fi.cntrt_id
                                             AND bad.run_id = fi.run_id)),
meas AS (SELECT DISTINCT measr_phys_name FROM measure_lkp)"""


def _column_value_sql(column: str, fact: bool) -> str:
    part = "dl.fields[s.pos]" if fact else "coalesce(dl.fields[s.pos], '')"
    merged = f"string_agg({part}, ':' ORDER BY s.part)"
    if fact:
        merged = f"coalesce({merged}, '')"
    return f"""(SELECT CASE WHEN count(s.pos) = 0 THEN NULL
                  WHEN max(s.part) = 0 THEN min(dl.fields[s.pos])
                  ELSE {merged} END
          FROM slots s WHERE s.file_path = dl.file_path AND s.base = '{column}') AS {column}"""


MEASURE_MISSING_SQL = """EXISTS (SELECT 1 FROM slots s JOIN meas ON s.target = meas.measr_phys_name
               WHERE s.part = 0 AND s.file_path = dl.file_path AND s.pos IS NOT NULL
                 AND dl.fields[s.pos] IS NULL)"""


def _load_sql(kind: str) -> str:
    fact = kind == "fact"
    cols = ",\n       ".join(_column_value_sql(c, fact) for c in KIND_COLUMNS[kind])
    if fact:
        return f"""WITH {parsed_lines_ctes_sql(kind)}
SELECT dl.cntrt_id, dl.run_id, dl.file_path, dl.line_no,
       {cols}
FROM dl"""
    return f"""WITH {parsed_lines_ctes_sql(kind)}
SELECT DISTINCT dl.cntrt_id, dl.run_id,
       {cols}
FROM dl WHERE NOT {MEASURE_MISSING_SQL}"""


LOAD_PRODUCT_FILES_SQL = _load_sql("prod")
LOAD_MARKET_FILES_SQL = _load_sql("mkt")
LOAD_TIME_FILES_SQL = _load_sql("time")
LOAD_FACT_FILES_SQL = _load_sql("fact")


class UnknownDelimiterError(ValueError):
    """A contract file pattern names a delimiter id that the delimiter lookup lacks."""


def stage_kind(spark: SparkSession, folder: str, kind: str, stage_root: str,
               step: str = "load", cntrt_id: int | None = None,
               run_id: int | None = None) -> DataFrame:
    """Stage the landed runs of one kind under ``stage_root`` and return the rejected runs.

    With ``cntrt_id`` and ``run_id`` only that run's files are read and only its rows replaced.

    Writes ``<stage_root>/<step>_df_<kind>_extrn`` (mapped rows), ``..._extrn_raw`` (every data
    line with its trimmed original header names) and, for facts, ``..._extrn_dvm`` (a second copy
    of the mapped rows), each partitioned by blocks of runs. Runs whose files disagree on their
    header are left out and recorded in ``..._rejected`` with the reason. Rows and rejections of other
    runs stay as they are. A run whose pattern names
    an unknown delimiter cannot be parsed: the other runs are staged, then the job fails.
    """
    landing = Landing.from_folder(spark, folder)
    parsed = parse_runs(landing, kind, cntrt_id, run_id)
    runs = landed_runs(landing, kind, cntrt_id, run_id)
    base = f"{stage_root.rstrip('/')}/{step}_df_{kind}_extrn"
    # The text is parsed once; all copies are written from the result.
    parsed.lines, remove = scratch_table(parsed.lines, f"parsed-{kind}")
    copies = [("", mapped_rows(parsed, kind)), ("_raw", raw_rows(parsed))]
    for suffix, rows in copies + ([("_dvm", mapped_rows(parsed, kind))] if kind == "fact" else []):
        write_runs(rows, f"{base}{suffix}", runs=runs)
    remove()
    rejected = parsed.rejected.checkpoint(eager=True)
    write_runs(rejected, f"{base}_rejected", runs=runs)
    unknown = rejected.where(F.col("reason").startswith("unknown delimiter")).agg(F.array_join(F.array_sort(
        F.collect_set(F.concat_ws("/", "cntrt_id", "run_id"))), ", ")).first()[0]
    if unknown:
        raise UnknownDelimiterError(f"{kind} runs with an unknown delimiter id: {unknown}")
    return rejected


def stage_deliveries(spark: SparkSession, folder: str, stage_root: str | None = None) -> DataFrame:
    """Stage all landed runs of every kind under ``stage_root`` (a new scratch folder by default).

    Returns each landed run with ``staged_rows`` (mapped rows) and ``raw_rows`` (data lines) as the
    staged datasets hold them, and ``rejected``: why the run was left out, or null.
    """
    root = (stage_root or scratch_path(spark, "staged-deliveries")).rstrip("/")
    landing, parts = Landing.from_folder(spark, folder), []
    keys = ["cntrt_id", "run_id"]
    for kind in KIND_COLUMNS:
        try:
            stage_kind(spark, folder, kind, root)
        except UnknownDelimiterError:
            pass  # The other runs are staged, and the rejected ones are recorded with the reason.
        base = f"{root}/load_df_{kind}_extrn"
        found = landed_runs(landing, kind)
        for name, path in (("staged_rows", base), ("raw_rows", f"{base}_raw")):
            rows = spark.read.schema(found.schema).parquet(path).groupBy(*keys).agg(F.count("*").alias(name))
            found = found.join(rows, keys, "left")
        reasons = spark.read.schema(REJECTED_SCHEMA).parquet(f"{base}_rejected").groupBy(*keys).agg(
            F.array_join(F.array_sort(F.collect_set("reason")), "; ").alias("rejected"))
        parts.append(found.join(reasons, keys, "left").select(
            "cntrt_id", F.lit(kind).alias("file_kind"), "run_id", F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"),
            F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"), "rejected"))
    return reduce(DataFrame.unionByName, parts)


def _staged_sql(kind: str) -> str:
    return f"""SELECT r.cntrt_id, '{kind}' AS file_kind, r.run_id, coalesce(s.n, 0) AS staged_rows,
       coalesce(w.n, 0) AS raw_rows, x.rejected
FROM (WITH {EFFECTIVE_FILES_CTES_SQL} SELECT DISTINCT cntrt_id, run_id FROM eff WHERE file_kind = '{kind}') r
LEFT JOIN (SELECT cntrt_id, run_id, count(*) AS n FROM ({_load_sql(kind)}) GROUP BY ALL) s
  ON s.cntrt_id = r.cntrt_id AND s.run_id = r.run_id
LEFT JOIN (WITH {parsed_lines_ctes_sql(kind)} SELECT cntrt_id, run_id, count(*) AS n FROM dl GROUP BY ALL) w
  ON w.cntrt_id = r.cntrt_id AND w.run_id = r.run_id
LEFT JOIN (SELECT cntrt_id, run_id, string_agg(reason, '; ' ORDER BY reason) AS rejected FROM (
    WITH {parsed_lines_ctes_sql(kind)}
    SELECT cntrt_id, run_id, 'files of the run have different header lists' AS reason FROM bad
    UNION ALL
    SELECT cntrt_id, run_id, 'unknown delimiter id ' || coalesce(CAST(min(dlmtr_id) AS VARCHAR), 'NULL') FROM eff
    WHERE file_kind = '{kind}' AND NOT EXISTS (
        SELECT 1 FROM delimiter_lkp d WHERE d.dlmtr_id = eff.dlmtr_id AND d.dlmtr_val IS NOT NULL)
    GROUP BY cntrt_id, run_id) GROUP BY ALL) x
  ON x.cntrt_id = r.cntrt_id AND x.run_id = r.run_id"""


STAGE_DELIVERIES_SQL = "\nUNION ALL\n".join(_staged_sql(kind) for kind in KIND_COLUMNS)


def load_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the loader rejects, per file kind, with the reason: files of the run disagree on
    their header list, or the run's pattern names an unknown delimiter id."""
    landing = Landing.from_folder(spark, folder)
    parts = [run_checks(landing, kind)[2] for kind in KIND_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("cntrt_id", "file_kind", "run_id", "reason")
