"""Jobs over contract metadata: lookups, mappings, delimiters, security keys and readiness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.kinds import KINDS, kind_list, kinds_of, with_kind
from feedmart.operators.security import resolve_security_keys
from feedmart.sources.tables import read_table

# Mapping target that keys each kind's rows.
KIND_KEY_TARGETS = {"prod": "upc_txt", "mkt": "extrn_mkt_id", "time": "extrn_time_id",
                    "fact": "upc_txt"}
# Contract used by the parameterised lookups when none is given.
DEFAULT_CONTRACT = 1007


def contract_lookup(spark: SparkSession, folder: str, cntrt_id: int = DEFAULT_CONTRACT) -> DataFrame:
    """The contract rows of ``cntrt_id``, all columns unchanged."""
    return read_table(spark, folder, "contract").where(F.col("cntrt_id") == F.lit(cntrt_id))


def contract_mappings(spark: SparkSession, folder: str,
                      cntrt_id: int = DEFAULT_CONTRACT) -> DataFrame:
    """All column mappings of ``cntrt_id``, for every file kind, as stored (repeats kept)."""
    return read_table(spark, folder, "col_assign").where(F.col("cntrt_id") == F.lit(cntrt_id))


def file_delimiters(contract_file: DataFrame, delimiter_lkp: DataFrame) -> DataFrame:
    return contract_file.join(delimiter_lkp.select("dlmtr_id", "dlmtr_val"), "dlmtr_id").select(
        "cntrt_id", "dmnsn_name", "file_patrn", "dlmtr_id", "dlmtr_val")


def contract_file_delimiters(spark: SparkSession, folder: str, cntrt_id: int | None = None,
                             dmnsn_name: str | None = None) -> DataFrame:
    """Every contract file row with a known delimiter and its delimiter text; optionally one
    contract and exact dimension name (compared as a value, quotes included)."""
    out = file_delimiters(read_table(spark, folder, "contract_file"),
                          read_table(spark, folder, "delimiter_lkp"))
    if cntrt_id is not None:
        out = out.where(F.col("cntrt_id") == F.lit(cntrt_id))
    if dmnsn_name is not None:
        out = out.where(F.col("dmnsn_name") == F.lit(dmnsn_name))
    return out


def contract_file_pattern(spark: SparkSession, folder: str, cntrt_id: int = DEFAULT_CONTRACT,
                          dmnsn_name: str = "PROD") -> DataFrame:
    """The file patterns of a contract and exact dimension name, whatever their delimiter."""
    return read_table(spark, folder, "contract_file").where(
        (F.col("cntrt_id") == cntrt_id) & (F.col("dmnsn_name") == dmnsn_name)).select(
        "cntrt_id", "dmnsn_name", "file_patrn")


def mappings_for_kind(spark: SparkSession, folder: str, kind: str | None = None) -> DataFrame:
    """Distinct mapping pairs per contract and file kind (dimension names matched by alias)."""
    m = with_kind(read_table(spark, folder, "col_assign"), kind=kind)
    return m.select("cntrt_id", "file_kind", "file_col_name", "db_col_name").distinct()


def mapping_target_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per contract, kind and vendor column: its sorted distinct targets joined with ','."""
    m = with_kind(read_table(spark, folder, "col_assign"))
    targets = F.array_sort(F.collect_set("db_col_name"))
    return m.groupBy("cntrt_id", "file_kind", "file_col_name").agg(
        F.array_join(targets, ",").alias("targets"), F.size(targets).cast("bigint").alias("n_targets"))


def contract_security_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The security group key of every contract, falling back to the default key."""
    return resolve_security_keys(read_table(spark, folder, "contract"),
                                 read_table(spark, folder, "secure_key_lkp"))


def dimension_name_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """How each (contract, dimension name) of files and mappings resolves to file kinds."""
    files = read_table(spark, folder, "contract_file").select(
        "cntrt_id", "dmnsn_name", F.lit(True).alias("in_files"), F.lit(False).alias("in_mappings"))
    maps = read_table(spark, folder, "col_assign").select(
        "cntrt_id", "dmnsn_name", F.lit(False).alias("in_files"), F.lit(True).alias("in_mappings"))
    names = files.unionByName(maps).groupBy("cntrt_id", "dmnsn_name").agg(
        F.max("in_files").alias("in_files"), F.max("in_mappings").alias("in_mappings"))
    return names.select("cntrt_id", "dmnsn_name", kind_list(kinds_of("dmnsn_name")).alias("kinds"),
                        "in_files", "in_mappings")


def contract_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Per contract: missing file kinds, unknown delimiters, mapping count, kinds without a key
    column mapping, and whether a security key resolves."""
    contract = read_table(spark, folder, "contract")
    cfile = read_table(spark, folder, "contract_file")
    delims = read_table(spark, folder, "delimiter_lkp").select("dlmtr_id").distinct()
    cassign = read_table(spark, folder, "col_assign")

    kinds_present = with_kind(cfile).groupBy("cntrt_id").agg(
        F.collect_set("file_kind").alias("_file_kinds"))
    bad = (cfile.join(delims.withColumn("_known", F.lit(True)), "dlmtr_id", "left")
           .groupBy("cntrt_id").agg(F.max(F.col("_known").isNull()).alias("bad_delimiter")))
    n_map = cassign.groupBy("cntrt_id").agg(
        F.count_distinct(F.struct("dmnsn_name", "file_col_name", "db_col_name")).alias("n_mappings"))
    keyed = with_kind(cassign).where(
        F.lower("db_col_name") == F.element_at(F.create_map(
            *[x for k, v in KIND_KEY_TARGETS.items() for x in (F.lit(k), F.lit(v))]),
            F.col("file_kind"))).groupBy("cntrt_id").agg(F.collect_set("file_kind").alias("_keyed"))
    sec = resolve_security_keys(contract, read_table(spark, folder, "secure_key_lkp"),
                                fail_without_default=False)

    def missing(col):
        return F.array_join(F.filter(F.array(*[F.lit(k) for k in KINDS]),
                                     lambda k: ~F.array_contains(F.coalesce(col, F.array().cast("array<string>")), k)), ",")

    return (contract.select("cntrt_id")
            .join(kinds_present, "cntrt_id", "left").join(bad, "cntrt_id", "left")
            .join(n_map, "cntrt_id", "left").join(keyed, "cntrt_id", "left")
            .join(sec, "cntrt_id", "left")
            .select("cntrt_id", missing(F.col("_file_kinds")).alias("missing_kinds"),
                    F.coalesce("bad_delimiter", F.lit(False)).alias("bad_delimiter"),
                    F.coalesce("n_mappings", F.lit(0)).cast("bigint").alias("n_mappings"),
                    missing(F.col("_keyed")).alias("unkeyed_kinds"),
                    F.col("secure_group_key").isNotNull().alias("has_security_key")))


# Reference SQL (DuckDB dialect) over the same tables, used by the tests.

_KIND_ALIASES_SQL = """
    SELECT * FROM (VALUES ('prod', 'PROD'), ('prod', 'product'), ('prod', 'prod'),
                          ('mkt', 'MKT'), ('mkt', 'market'), ('mkt', 'mkt'),
                          ('time', 'TIME'), ('time', 'time'), ('fact', 'FACT'), ('fact', 'fact'))
           AS k(file_kind, alias)"""
_KIND_ORDER_SQL = """
    SELECT * FROM (VALUES ('prod', 1), ('mkt', 2), ('time', 3), ('fact', 4)) AS o(file_kind, ord)"""

CONTRACT_LOOKUP_SQL = "SELECT * FROM contract WHERE cntrt_id = 1007"

CONTRACT_MAPPINGS_SQL = "SELECT * FROM col_assign WHERE cntrt_id = 1007"

CONTRACT_FILE_DELIMITERS_SQL = """
SELECT f.cntrt_id, f.dmnsn_name, f.file_patrn, f.dlmtr_id, d.dlmtr_val
FROM contract_file f JOIN delimiter_lkp d ON f.dlmtr_id = d.dlmtr_id
"""

MAPPINGS_FOR_KIND_SQL = f"""
WITH k AS ({_KIND_ALIASES_SQL})
SELECT DISTINCT a.cntrt_id, k.file_kind, a.file_col_name, a.db_col_name
FROM col_assign a JOIN k ON strpos(a.dmnsn_name, k.alias) > 0
"""

MAPPING_TARGET_LISTS_SQL = f"""
WITH k AS ({_KIND_ALIASES_SQL}),
m AS (SELECT DISTINCT a.cntrt_id, k.file_kind, a.file_col_name, a.db_col_name
      FROM col_assign a JOIN k ON strpos(a.dmnsn_name, k.alias) > 0)
SELECT cntrt_id, file_kind, file_col_name,
       coalesce(array_to_string(list_sort(list(db_col_name) FILTER (
           WHERE db_col_name IS NOT NULL)), ','), '') AS targets,
       count(db_col_name)::BIGINT AS n_targets
FROM m GROUP BY cntrt_id, file_kind, file_col_name
"""

_SECURITY_SQL = """
own AS (SELECT secur_grp_key_id, min(secure_group_key) AS k FROM secure_key_lkp
        WHERE secur_grp_key_id IS NOT NULL GROUP BY 1),
dflt AS (SELECT min(secure_group_key) AS k FROM secure_key_lkp WHERE secur_grp_key_id IS NULL)"""

CONTRACT_SECURITY_KEYS_SQL = f"""
WITH {_SECURITY_SQL}
SELECT c.cntrt_id, coalesce(own.k, dflt.k)::BIGINT AS secure_group_key,
       CASE WHEN own.k IS NOT NULL THEN 'contract' ELSE 'default' END AS source
FROM contract c LEFT JOIN own ON c.secur_grp_key_id = own.secur_grp_key_id CROSS JOIN dflt
"""

DIMENSION_NAME_KINDS_SQL = f"""
WITH names AS (
    SELECT cntrt_id, dmnsn_name, bool_or(f) AS in_files, bool_or(m) AS in_mappings
    FROM (SELECT cntrt_id, dmnsn_name, true AS f, false AS m FROM contract_file
          UNION ALL SELECT cntrt_id, dmnsn_name, false, true FROM col_assign)
    GROUP BY 1, 2),
k AS ({_KIND_ALIASES_SQL}), o AS ({_KIND_ORDER_SQL}),
matched AS (SELECT DISTINCT n.cntrt_id, n.dmnsn_name, k.file_kind
            FROM names n JOIN k ON strpos(n.dmnsn_name, k.alias) > 0)
SELECT n.cntrt_id, n.dmnsn_name,
       coalesce((SELECT string_agg(m.file_kind, ',' ORDER BY o.ord) FROM matched m
                 JOIN o ON m.file_kind = o.file_kind
                 WHERE m.cntrt_id = n.cntrt_id AND m.dmnsn_name = n.dmnsn_name), '') AS kinds,
       n.in_files, n.in_mappings
FROM names n
"""

CONTRACT_READINESS_SQL = f"""
WITH k AS ({_KIND_ALIASES_SQL}), o AS ({_KIND_ORDER_SQL}), {_SECURITY_SQL},
fk AS (SELECT DISTINCT f.cntrt_id, k.file_kind FROM contract_file f
       JOIN k ON strpos(f.dmnsn_name, k.alias) > 0),
keyed AS (SELECT DISTINCT a.cntrt_id, k.file_kind FROM col_assign a
          JOIN k ON strpos(a.dmnsn_name, k.alias) > 0
          WHERE lower(a.db_col_name) = CASE k.file_kind WHEN 'prod' THEN 'upc_txt'
                WHEN 'fact' THEN 'upc_txt' WHEN 'mkt' THEN 'extrn_mkt_id' ELSE 'extrn_time_id' END)
SELECT c.cntrt_id,
       coalesce((SELECT string_agg(o.file_kind, ',' ORDER BY o.ord) FROM o WHERE NOT EXISTS (
           SELECT 1 FROM fk WHERE fk.cntrt_id = c.cntrt_id AND fk.file_kind = o.file_kind)), '')
           AS missing_kinds,
       coalesce((SELECT bool_or(d.dlmtr_id IS NULL) FROM contract_file f
                 LEFT JOIN delimiter_lkp d ON f.dlmtr_id = d.dlmtr_id
                 WHERE f.cntrt_id = c.cntrt_id), false) AS bad_delimiter,
       (SELECT count(*) FROM (SELECT DISTINCT dmnsn_name, file_col_name, db_col_name
                              FROM col_assign a WHERE a.cntrt_id = c.cntrt_id))::BIGINT
           AS n_mappings,
       coalesce((SELECT string_agg(o.file_kind, ',' ORDER BY o.ord) FROM o WHERE NOT EXISTS (
           SELECT 1 FROM keyed WHERE keyed.cntrt_id = c.cntrt_id
                                 AND keyed.file_kind = o.file_kind)), '') AS unkeyed_kinds,
       coalesce(own.k, dflt.k) IS NOT NULL AS has_security_key
FROM contract c LEFT JOIN own ON c.secur_grp_key_id = own.secur_grp_key_id CROSS JOIN dflt
"""
