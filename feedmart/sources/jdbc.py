"""JDBC access to the operational database that holds contract lookups.

Reads go through Spark's JDBC source. Large tables are read in parallel by giving a numeric
partition column and bounds; filters on the returned DataFrame are pushed down to the database by
Spark. Connection options (URL, user, password, driver, TLS settings) come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Connection options for Spark's JDBC source."""
    opts = {"url": url}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update(extra or {})
    return opts


def partition_options(column: str, lower: int, upper: int, num_partitions: int) -> dict[str, str]:
    """Options that split a table read into ``num_partitions`` ranges of ``column``."""
    if num_partitions < 1 or upper < lower:
        raise ValueError("need num_partitions >= 1 and upper >= lower")
    return {"partitionColumn": column, "lowerBound": str(lower), "upperBound": str(upper),
            "numPartitions": str(num_partitions)}


def read_table(spark: SparkSession, table: str, options: dict[str, str],
               partitioning: dict[str, str] | None = None) -> DataFrame:
    """Read a whole database table (optionally in parallel ranges)."""
    return (spark.read.format("jdbc").options(**options).options(**(partitioning or {}))
            .option("dbtable", table).load())


def read_query(spark: SparkSession, query: str, options: dict[str, str]) -> DataFrame:
    """Read the result of a query that the database evaluates."""
    return spark.read.format("jdbc").options(**options).option("query", query).load()


def append_rows(df: DataFrame, table: str, options: dict[str, str],
                batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append rows to a database table; ``num_partitions`` caps concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.format("jdbc").options(**options).option("dbtable", table)
     .option("batchsize", str(batch_size)).mode("append").save())
