"""Keep the members that a dimension does not hold yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_members(df: DataFrame, dimension: DataFrame, key: str = "extrn_prod_id",
                system: str = "srce_sys_id", partition: str = "part_srce_sys_id") -> DataFrame:
    """Rows of ``df`` whose (key, system) matches no dimension row of that system's partition.

    A left anti join on the natural key and source system, against dimension rows whose partition
    column equals their source system (so the scan prunes to the system's partitions).
    """
    known = dimension.where(F.col(partition) == F.col(system)).select(key, system)
    return df.join(known, [key, system], "left_anti")
