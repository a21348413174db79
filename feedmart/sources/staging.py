"""Staged datasets and table replacement.

Staged rows are written as parquet partitioned by blocks of runs, with a dynamic partition overwrite, so
re-staging a run rewrites only its block. Parquet tables cannot be changed in place, so a changed table is
written as a new version beside the old one.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedmart.session import scratch_path

VERSION_PREFIX = "version-"


#: Run ids that share a folder of a staged dataset. A folder per run would cost more time than its rows.
RUNS_PER_BLOCK = 1_000


def _run_block(run_id):
    return F.floor(run_id / RUNS_PER_BLOCK).cast("bigint")


def write_runs(df: DataFrame, path: str, runs: DataFrame | None = None) -> None:
    """Replace the given runs (``cntrt_id``, ``run_id``) in a staged dataset; other runs stay.

    The number of files follows the rows and the blocks of RUNS_PER_BLOCK runs, in which rows lie in order of
    contract and run. ``runs`` names all runs that this write stands for: one that has no rows now, but was
    staged before, loses them. Jobs that write to the same dataset take turns, by a lock file in it.
    """
    spark, keys, root = df.sparkSession, ["cntrt_id", "run_id"], path.rstrip("/")
    remove = None
    with exclusive(spark, f"{root}/_writing", wait=3600):
        touched = []
        if _has_rows(spark, root):
            df, remove = scratch_table(df, "staged-runs")
            replaced = df.select(*keys)
            replaced = (replaced if runs is None else replaced.unionByName(runs.select(*keys))).distinct()
            blocks = [r[0] for r in replaced.select(_run_block(F.col("run_id"))).distinct().collect()]
            staged = spark.read.option("mergeSchema", "true").parquet(root)
            old = staged.where(F.col("run_block").isin(blocks) | (F.col("run_block").isNull() if None in blocks else F.lit(False)))
            touched = [r[0] for r in old.select("run_block").distinct().collect()]
            same = [old[k].eqNullSafe(replaced[k]) for k in keys]
            df = df.unionByName(old.join(replaced, same, "left_anti").drop("run_block"), allowMissingColumns=True)
        written = Observation()
        (df.withColumn("run_block", _run_block(F.col("run_id"))).hint("rebalance", "run_block")
         .sortWithinPartitions("run_block", *keys).observe(written, F.collect_set("run_block").alias("blocks"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_block").parquet(root))
        for block in set(touched) - {None} - set(written.get["blocks"]):
            df.limit(0).write.mode("overwrite").parquet(f"{root}/run_block={block}")
    if remove:
        remove()


def write_run_files(df: DataFrame, path: str, runs: DataFrame | None = None) -> None:
    """Overwrite the given runs' folders ``run_id=<run>``, each with one file (other runs stay).

    ``runs`` (``run_id``) names all runs that this write stands for: one that has no rows now, but was written
    before, is left with an empty file.
    """
    spark, written = df.sparkSession, Observation()
    (df.repartition("run_id").observe(written, F.collect_set("run_id").alias("runs"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))
    filled = set(written.get["runs"])
    if runs is None or not _has_rows(spark, path):
        return
    found = spark.read.parquet(path).select("run_id").distinct()
    for (run,) in found.join(runs.select("run_id"), "run_id", "left_semi").collect():
        if run not in filled:
            df.drop("run_id").limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/run_id={run}")


def _has_rows(spark: SparkSession, path: str) -> bool:
    fs, folder, _ = _fs(spark, path)
    return any(status.isDirectory() for status in fs.listStatus(folder))


def read_runs(spark: SparkSession, path: str, run_id: int | None = None) -> DataFrame:
    """Read a staged dataset, optionally one run (pruned to that run's block)."""
    df = spark.read.parquet(path)
    if run_id is not None:
        df = df.where((df.run_block == run_id // RUNS_PER_BLOCK) & (df.run_id == run_id))
    return df.drop("run_block")


def export_single_file(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one parquet part file (the final write runs in one task only)."""
    df.repartition(1).write.mode("overwrite").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def scratch_table(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Store ``df`` in a new folder under the shared checkpoint folder; returns the stored table and a
    function that removes it."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)

    def remove() -> None:
        fs, folder, _ = _fs(spark, path)
        fs.delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished versions of the table at ``path``, oldest first."""
    fs, folder, _ = _fs(spark, path)
    if not fs.exists(folder):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(folder))
    return sorted(name for name in names if name.startswith(VERSION_PREFIX))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``: its latest version, or the plain parquet folder before its first replacement."""
    versions = _versions(spark, path)
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}" if versions else path)


def replace_table(df: DataFrame, path: str) -> None:
    """Make ``df`` the new content of the table at ``path``, which ``read_current`` then serves.

    Rows are written once, to a folder that no reader looks at; a single rename makes it the latest
    version. A job that stops before leaves the table as it was, and ``df`` may read the table itself.
    Earlier versions stay until their owner clears them. One writer per table is assumed (the claim
    ledger orders runs); a second one at the same time fails.
    """
    spark, root = df.sparkSession, path.rstrip("/")
    versions = _versions(spark, path)
    number = int(versions[-1][len(VERSION_PREFIX):]) + 1 if versions else 1
    unfinished, final = f"{root}/_new-{uuid.uuid4().hex}", f"{root}/{VERSION_PREFIX}{number:012d}"
    df.write.parquet(unfinished)
    with exclusive(spark, f"{root}/_switch"):
        fs, new, jvm = _fs(spark, unfinished)
        if path_exists(spark, final) or not fs.rename(new, jvm.org.apache.hadoop.fs.Path(final)):
            raise LockedError(f"another job replaced {path} at the same time")


class LockedError(RuntimeError):
    """Another job holds a lock file or has just replaced the same table."""


@contextmanager
def exclusive(spark: SparkSession, lock_path: str, wait: float = 60.0) -> Iterator[None]:
    """Hold the lock file ``lock_path`` for the length of a ``with`` block.

    Creating the file fails if it exists, in one step, so two jobs never hold it at once. A second job
    waits ``wait`` seconds and then raises. A job that is killed inside leaves its file: delete it by hand
    once no job is running.
    """
    fs, path, _ = _fs(spark, lock_path)
    deadline = time.monotonic() + wait
    while not _create_new(fs, path):
        if time.monotonic() >= deadline:
            raise LockedError(f"{lock_path} is held by another job")
        time.sleep(0.1)
    try:
        yield
    finally:
        fs.delete(path, False)


def _create_new(fs, path) -> bool:
    if fs.getUri().getScheme() == "file":
        # Hadoop looks and then creates on local and mounted disks, which isn't one step.
        name = path.toUri().getPath()
        os.makedirs(os.path.dirname(name), exist_ok=True)
        try:
            os.close(os.open(name, os.O_CREAT | os.O_EXCL | os.O_WRONLY))
        except FileExistsError:
            return False
        return True
    try:
        fs.create(path, False).close()
    except Py4JJavaError as error:
        if "AlreadyExists" in str(error.java_exception):
            return False
        raise
    return True
