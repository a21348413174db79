"""Map vendor file columns to warehouse columns, per file, without collecting the mapping.

A contract maps vendor header names to warehouse targets (``col_assign``). One vendor column may
feed several targets; targets ``name#1``, ``name#2``... are parts of one column ``name``. Because
every file has its own header, the mapping is resolved per file into *slots*: for each warehouse
column, the header positions that feed it. Data lines are then projected by position. Both steps
are joins and aggregates over small per-file tables; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.kinds import with_kind

# Warehouse columns that each file kind loads into.
PRODUCT_ATTRIBUTES = ["pg_brand_txt", "pg_conc_txt", "pg_grp_size_txt", "pg_mfgr_txt",
                      "pg_mega_categ_txt", "pg_sectr_txt", "pg_seg_txt", "pg_sku_base_desc_txt",
                      "pg_sku_num_txt", "pg_sub_brand_txt", "pg_sub_mfgr_txt"]
PRODUCT_COLUMNS = ["upc_txt", "pg_categ_txt", "pg_super_categ_txt", "last_sellg_txt",
                   *PRODUCT_ATTRIBUTES]
FACT_MEASURES = ["sales_val", "sales_units", "sales_vol", "promo_sales_val", "distrib_pct"]
KIND_COLUMNS: dict[str, list[str]] = {
    "prod": [*PRODUCT_COLUMNS, "avg_price"],
    "mkt": ["extrn_mkt_id", "mkt_name", "mkt_lvl_txt", "mkt_chnl_txt", "mkt_regn_txt",
            "acv_mm_val"],
    "time": ["extrn_time_id", "period_end_date", "period_type", "period_desc"],
    "fact": ["extrn_mkt_id", "upc_txt", "extrn_time_id", *FACT_MEASURES, "promo_type"],
}
SPLIT_SEPARATOR = ":"


def kind_mappings(col_assign: DataFrame, kind: str) -> DataFrame:
    """Distinct (cntrt_id, file_col_name, target) pairs of a kind, targets lower-cased, empty
    targets dropped; ``base`` and ``part`` split ``name#n`` targets (part 0 when not split)."""
    m = (with_kind(col_assign, kind=kind)
         .select("cntrt_id", "file_col_name", F.lower("db_col_name").alias("target"))
         .where(F.col("target").isNotNull() & (F.col("target") != ""))
         .distinct())
    split = F.regexp_extract("target", r"^(.*)#([0-9]+)$", 2)
    return m.select(
        "cntrt_id", "file_col_name", "target",
        F.when(split != "", F.regexp_extract("target", r"^(.*)#([0-9]+)$", 1))
         .otherwise(F.col("target")).alias("base"),
        F.when(split != "", split.try_cast("int")).otherwise(F.lit(0)).alias("part"))


def mapped_measures(mappings: DataFrame, measure_lkp: DataFrame) -> DataFrame:
    """(cntrt_id, target) of mapped targets named in the measure registry."""
    names = measure_lkp.select(F.col("measr_phys_name").alias("target")).distinct()
    return mappings.where(F.col("part") == 0).join(names, "target", "left_semi").select(
        "cntrt_id", "target").distinct()


def file_slots(files: DataFrame, mappings: DataFrame, measures: DataFrame,
               columns: list[str]) -> DataFrame:
    """Per file, the header positions feeding each warehouse column and each mapped measure.

    ``files`` has cntrt_id, file_path and ``names`` (trimmed header names). Returns file_path,
    ``slot_<column>`` (struct of ``is_split`` and the part ``positions`` in part order; NULL when no
    part is present in the header), ``measure_slots`` (header positions of the mapped measures that the
    header has) and ``measure_names`` (their targets).

    The contract's mapping is gathered into one array per contract (a tiny aggregate) and joined
    to each file; positions are then resolved with array functions on the file's row, so no
    per-target shuffle is needed.
    """
    flags = measures.select("cntrt_id", "target", F.lit(True).alias("is_measure"))
    per_target = (mappings.join(flags, ["cntrt_id", "target"], "left")
                  .groupBy("cntrt_id", "target", "base", "part").agg(
                      F.collect_set("file_col_name").alias("cols"),
                      F.max(F.coalesce("is_measure", F.lit(False))).alias("is_measure")))
    per_contract = per_target.groupBy("cntrt_id").agg(F.collect_list(F.struct(
        "base", "part", "target", "cols", "is_measure")).alias("maps"))
    names = F.col("names")

    def position(m):
        found = F.transform(m["cols"], lambda c: F.nullif(F.array_position(names, c), F.lit(0)))
        return F.array_min(found).cast("int")

    resolved = F.transform(F.coalesce(F.col("maps"), F.array()), lambda m: F.struct(
        m["base"].alias("base"), m["part"].alias("part"), m["is_measure"].alias("is_measure"),
        position(m).alias("pos"), m["target"].alias("target")))
    with_pos = files.join(per_contract, "cntrt_id", "left").select(
        "file_path", resolved.alias("_maps"))

    def slot(c: str) -> Column:
        parts = F.array_sort(F.filter("_maps", lambda x: x["base"] == F.lit(c)))
        present = F.exists(parts, lambda x: x["pos"].isNotNull())
        return F.when(present, F.struct(
            F.exists(parts, lambda x: x["part"] > 0).alias("is_split"),
            F.transform(parts, lambda x: x["pos"]).alias("positions")))

    measures = F.filter("_maps", lambda x: x["is_measure"] & (x["part"] == 0) & x["pos"].isNotNull())
    return with_pos.select("file_path", *[slot(c).alias(f"slot_{c}") for c in columns],
                           F.transform(measures, lambda x: x["pos"]).alias("measure_slots"),
                           F.transform(measures, lambda x: x["target"]).alias("measure_names"))


def slot_value(slot: Column, fields: Column, nulls_as_empty: bool, max_parts: int) -> Column:
    """Value of a warehouse column for one line: the field at the slot's position, or the slot's
    parts joined with ':' (NULL parts as empty text when ``nulls_as_empty``, else skipped).

    ``max_parts`` is the largest number of parts over all files that split the column, 0 when none does:
    the value is then a plain lookup. Joining code for every column would make the generated code of a line
    too long for the JVM to compile. Like ``measure_missing`` this has no lambda functions, so a filter on a
    loaded column stays on the side of the join that has lines.
    """
    positions = slot["positions"]
    if not max_parts:
        return F.try_element_at(fields, F.try_element_at(positions, F.lit(1)))
    values = [F.try_element_at(fields, F.try_element_at(positions, F.lit(k)))
              for k in range(1, max(1, max_parts) + 1)]
    single = values[0]
    if nulls_as_empty:
        values = [F.when(F.size(positions) >= k, F.coalesce(v, F.lit("")))
                  for k, v in enumerate(values, start=1)]
    merged = F.concat_ws(SPLIT_SEPARATOR, *values)
    return F.when(slot.isNull(), F.lit(None).cast("string")).when(~slot["is_split"], single) \
        .otherwise(merged)


def measure_missing(measure_positions: Column, fields: Column, max_measures: int) -> Column:
    """True when a mapped measure of the line is NULL (an empty or missing field).

    ``measure_positions`` holds the header positions of the file's mapped measures. One that the
    header lacks has none, so it drops no line. ``max_measures`` is the largest such count over all files.
    The test is written without lambda functions so it stays a plain predicate for the optimizer.
    """
    missing = F.lit(False)
    for k in range(1, max_measures + 1):
        has_k = F.size(measure_positions) >= k
        value = F.try_element_at(fields, F.try_element_at(measure_positions, F.lit(k)))
        missing = missing | (has_k & value.isNull())
    return F.coalesce(missing, F.lit(False))
