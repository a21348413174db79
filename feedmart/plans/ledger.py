"""Jobs over the claim ledger (``run_lock``) that orders concurrent runs.

A run queues ungranted claims on every table or folder it will write, may proceed once it heads
all of its paths, marks its claims granted, and releases them when it finishes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.changes import update_where
from feedmart.operators.ledger import live_claims, path_heads, queue_claims, release_claims, run_path_claims
from feedmart.operators.numbering import number_within_groups
from feedmart.session import ensure_checkpoint_dir
from feedmart.sources.staging import exclusive
from feedmart.sources.tables import read_table

# Paths a product load writes, claimed before it starts.
PRODUCT_LOAD_PATHS = ("mart.prod_dim", "registry.prod_key_seq")
# Defaults of the stale-claim report: the as-of time and the age after which a claim is stale.
STALE_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
STALE_AGE = dt.timedelta(days=30)


def queue_run_claims(spark: SparkSession, folder: str, run_id: int = 9_999_999,
                     paths: tuple[str, ...] = PRODUCT_LOAD_PATHS, claim_time=None) -> DataFrame:
    """The ledger plus one ungranted claim per distinct path for ``run_id`` at ``claim_time``
    (default: the job's start)."""
    ledger = read_table(spark, folder, "run_lock")
    when = claim_time if claim_time is not None else F.current_timestamp()
    return queue_claims(ledger, run_id, list(paths), when)


def claim_decisions(ledger: DataFrame) -> DataFrame:
    """Per run: distinct paths, whether it heads all of them, and the smallest other head."""
    claims = ledger.select("run_id", "lock_path").distinct()
    heads = path_heads(ledger).select("lock_path", "head_run_id")
    joined = claims.join(heads, "lock_path")
    other = F.when(F.col("head_run_id") != F.col("run_id"), F.col("head_run_id"))
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_paths"),
        (F.count(other) == 0).alias("may_proceed"),
        F.min(other).alias("blocked_by"))


def acquire_run_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Per run of the ledger: ``n_paths``, ``may_proceed`` and ``blocked_by``."""
    return claim_decisions(read_table(spark, folder, "run_lock"))


def granted_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger with every row of runs that may proceed marked granted."""
    ready = claim_decisions(ledger).where("may_proceed").select(
        "run_id", F.lit(True).alias("_ready"))
    marked = ledger.join(ready, "run_id", "left")
    return update_where(marked, F.col("_ready"), {"lock_sttus": F.lit(True)}).select(*ledger.columns)


def release_run_claims(spark: SparkSession, folder: str, run_id: int = 3000005,
                       paths: tuple[str, ...] = ("mart.prod_dim",
                                                 "mart.sales_fct/cntrt_id=1007")) -> DataFrame:
    """The ledger without ``run_id``'s claims on ``paths`` (exact text)."""
    return release_claims(read_table(spark, folder, "run_lock"), run_id, list(paths))


def claim_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's claims on paths headed by another run."""
    ledger = read_table(spark, folder, "run_lock")
    claims = run_path_claims(ledger)
    heads = path_heads(ledger)
    return (claims.join(heads, "lock_path")
            .where(F.col("head_run_id") != F.col("run_id"))
            .select("run_id", "lock_path", "head_run_id", "head_creat_date", "first_claim"))


def earliest_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Per path: the heading claim, and how many claims and runs wait on it."""
    ledger = read_table(spark, folder, "run_lock")
    counts = ledger.groupBy("lock_path").agg(F.count(F.lit(1)).alias("n_claims"),
                                             F.countDistinct("run_id").alias("n_runs"))
    return path_heads(ledger).join(counts, "lock_path").select(
        "lock_path", "head_run_id", "head_creat_date", "head_granted", "n_claims", "n_runs")


def queue_positions(ledger: DataFrame) -> DataFrame:
    """Per (path, run): first claim, 1-based position in the path's queue and queue length."""
    claims = run_path_claims(ledger).select("lock_path", "run_id", "first_claim")
    ranked = number_within_groups(
        claims, ["lock_path"], [F.col("first_claim").asc_nulls_last(), F.col("run_id").asc()])
    sizes = claims.groupBy("lock_path").agg(F.count(F.lit(1)).alias("n_waiting"))
    return ranked.join(sizes, "lock_path").select("lock_path", "run_id", "first_claim", "position",
                                                  "n_waiting")


def claim_queue_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's position in the waiting queue of each path it claims."""
    return queue_positions(read_table(spark, folder, "run_lock"))


def stale_claims(spark: SparkSession, folder: str, as_of=STALE_AS_OF,
                 age: dt.timedelta = STALE_AGE) -> DataFrame:
    """Runs whose latest claim is older than ``as_of - age`` (or that have only NULL times)."""
    ledger = read_table(spark, folder, "run_lock")
    cutoff = F.lit(as_of - age).cast("timestamp")
    per_run = ledger.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_claims"), F.countDistinct("lock_path").alias("n_paths"),
        F.min("creat_date").alias("oldest"), F.max("creat_date").alias("newest"),
        F.max(F.col("lock_sttus").cast("int")).cast("boolean").alias("any_granted"))
    return per_run.where(F.col("newest").isNull() | (F.col("newest") < cutoff))


def grant_rounds(ledger: DataFrame) -> DataFrame:
    """Round in which each run would be granted if granted runs release before the next round.

    Each path's queue is fixed, so a run is granted one round after the latest of its immediate
    predecessors (across its paths). The state is one small table (run, predecessors still
    waiting, round granted); each round joins the runs granted in the previous round to their
    successors, lowers their waiting counts and grants the runs that reach zero. The state is
    checkpointed every round, so each round is one job plus a check for newly granted runs. Runs
    left in a wait cycle keep a NULL round.
    """
    spark = ledger.sparkSession
    ensure_checkpoint_dir(spark)
    pos = queue_positions(ledger).select("lock_path", "run_id", "position")
    nxt = pos.select("lock_path", F.col("run_id").alias("next_run"),
                     (F.col("position") - 1).alias("position"))
    edges = (pos.join(nxt, ["lock_path", "position"])
             .select(F.col("run_id").alias("pred"), "next_run").distinct()
             .checkpoint(eager=True))
    runs = ledger.select("run_id").distinct()
    indeg = edges.groupBy(F.col("next_run").alias("run_id")).agg(F.count(F.lit(1)).alias("waiting"))
    state = (runs.join(indeg, "run_id", "left")
             .select("run_id", F.coalesce("waiting", F.lit(0)).alias("waiting"))
             .withColumn("grant_round", F.when(F.col("waiting") == 0, F.lit(1)).cast("int"))
             .checkpoint(eager=True))
    rnd = 1
    while True:
        granted_now = state.where(F.col("grant_round") == rnd).select(F.col("run_id").alias("pred"))
        released = (edges.join(granted_now, "pred")
                    .groupBy(F.col("next_run").alias("run_id")).agg(F.count(F.lit(1)).alias("_d")))
        left = F.col("waiting") - F.coalesce(F.col("_d"), F.lit(0))
        state = (state.join(released, "run_id", "left")
                 .select("run_id", left.alias("waiting"),
                         F.when(F.col("grant_round").isNull() & (left == 0), F.lit(rnd + 1))
                         .otherwise(F.col("grant_round")).cast("int").alias("grant_round"))
                 .checkpoint(eager=True))
        rnd += 1
        if state.where(F.col("grant_round") == rnd).isEmpty():
            break
    return state.select("run_id", "grant_round")


def claim_grant_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which queued runs would obtain their claims, round by round."""
    return grant_rounds(read_table(spark, folder, "run_lock"))


# Reference SQL (DuckDB dialect) over the same tables, used by the tests.

_HEADS_SQL = """
    SELECT lock_path, run_id AS head_run_id, creat_date AS head_creat_date,
           lock_sttus AS head_granted
    FROM (SELECT *, row_number() OVER (PARTITION BY lock_path
                  ORDER BY creat_date ASC NULLS LAST, run_id ASC, lock_sttus ASC) AS rn
          FROM run_lock)
    WHERE rn = 1"""

EARLIEST_CLAIMS_SQL = f"""
WITH heads AS ({_HEADS_SQL}),
counts AS (SELECT lock_path, count(*)::BIGINT AS n_claims, count(DISTINCT run_id)::BIGINT AS n_runs
           FROM run_lock GROUP BY lock_path)
SELECT h.lock_path, h.head_run_id, h.head_creat_date, h.head_granted, c.n_claims, c.n_runs
FROM heads h JOIN counts c ON h.lock_path = c.lock_path
"""

CLAIM_CONFLICTS_SQL = f"""
WITH heads AS ({_HEADS_SQL}),
claims AS (SELECT lock_path, run_id, min(creat_date) AS first_claim FROM run_lock GROUP BY 1, 2)
SELECT c.run_id, c.lock_path, h.head_run_id, h.head_creat_date, c.first_claim
FROM claims c JOIN heads h ON c.lock_path = h.lock_path
WHERE h.head_run_id <> c.run_id
"""

ACQUIRE_RUN_CLAIMS_SQL = f"""
WITH heads AS ({_HEADS_SQL}),
claims AS (SELECT DISTINCT run_id, lock_path FROM run_lock)
SELECT c.run_id, count(*)::BIGINT AS n_paths,
       count(*) FILTER (WHERE h.head_run_id <> c.run_id) = 0 AS may_proceed,
       min(CASE WHEN h.head_run_id <> c.run_id THEN h.head_run_id END) AS blocked_by
FROM claims c JOIN heads h ON c.lock_path = h.lock_path
GROUP BY c.run_id
"""

CLAIM_QUEUE_POSITIONS_SQL = """
WITH claims AS (SELECT lock_path, run_id, min(creat_date) AS first_claim FROM run_lock GROUP BY 1, 2)
SELECT lock_path, run_id, first_claim,
       CAST(row_number() OVER (PARTITION BY lock_path ORDER BY first_claim ASC NULLS LAST,
                               run_id ASC) AS INTEGER) AS position,
       count(*) OVER (PARTITION BY lock_path)::BIGINT AS n_waiting
FROM claims
"""

STALE_CLAIMS_SQL = """
SELECT run_id, count(*)::BIGINT AS n_claims, count(DISTINCT lock_path)::BIGINT AS n_paths,
       min(creat_date) AS oldest, max(creat_date) AS newest, bool_or(lock_sttus) AS any_granted
FROM run_lock GROUP BY run_id
HAVING max(creat_date) IS NULL
    OR max(creat_date) < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY
"""

RELEASE_RUN_CLAIMS_SQL = """
SELECT lock_path, run_id, lock_sttus, creat_date FROM run_lock
WHERE NOT (run_id = 3000005 AND lock_path IN ('mart.prod_dim', 'mart.sales_fct/cntrt_id=1007'))
"""


class ClaimBlockedError(RuntimeError):
    """Another run heads one of the paths a run claimed."""


def read_claims(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The claims that are not released in the ledger table at ``ledger_path``."""
    return live_claims(_entries(spark, ledger_path))


def _entries(spark: SparkSession, ledger_path: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").parquet(ledger_path)


def _append(rows: DataFrame, ledger_path: str) -> None:
    """Add rows to the ledger as one file in a folder of its own. Nothing is ever rewritten and no two
    writers share a folder, so runs that write at once lose no claim."""
    rows.coalesce(1).write.parquet(f"{ledger_path.rstrip('/')}/{uuid.uuid4().hex}")


def queue_claims_at(spark: SparkSession, ledger_path: str, run_id: int, paths: list[str],
                    claim_time=None) -> None:
    """Append ungranted claims of ``run_id`` on ``paths`` to the ledger table at ``ledger_path``."""
    when = claim_time if claim_time is not None else F.current_timestamp()
    if paths:
        _append(queue_claims(_entries(spark, ledger_path).limit(0), run_id, paths, when), ledger_path)


def acquire_claims_at(spark: SparkSession, ledger_path: str, run_id: int) -> None:
    """Append granted rows for the claims of ``run_id``; raise if another run heads or holds a path.

    Checking and granting happen under a lock file, so of two runs that ask at once the second one
    sees the first one's grant.
    """
    with exclusive(spark, f"{ledger_path.rstrip('/')}.lock"):
        claims = read_claims(spark, ledger_path)
        mine = claim_decisions(claims).where(F.col("run_id") == run_id).first()
        if mine is None or not mine.may_proceed:
            raise ClaimBlockedError(
                f"run {run_id} is blocked by run {mine.blocked_by if mine else 'unknown'}")
        own = claims.where(F.col("run_id") == run_id)
        held = claims.where((F.col("run_id") != run_id) & F.col("lock_sttus")).join(
            own.select("lock_path").distinct(), "lock_path", "left_semi").first()
        if held is not None:
            raise ClaimBlockedError(f"run {run_id} is blocked by run {held.run_id}")
        _append(own.withColumn("lock_sttus", F.lit(True)).distinct(), ledger_path)


@contextmanager
def claimed(spark: SparkSession, ledger_path: str, run_id: int, paths: list[str]) -> Iterator[None]:
    """Queue, acquire and in the end release the claims of ``run_id`` on ``paths``. A blocked run raises and
    keeps its place in the queue."""
    queue_claims_at(spark, ledger_path, run_id, paths)
    acquire_claims_at(spark, ledger_path, run_id)
    try:
        yield
    finally:
        release_claims_at(spark, ledger_path, run_id, paths)


def release_claims_at(spark: SparkSession, ledger_path: str, run_id: int, paths: list[str]) -> None:
    """Append rows that end the claims of ``run_id`` on ``paths``."""
    own = read_claims(spark, ledger_path).where(
        (F.col("run_id") == run_id) & F.col("lock_path").isin(list(paths)))
    _append(own.withColumns({"lock_sttus": F.lit(None).cast("boolean"), "creat_date": F.greatest(
        "creat_date", F.current_timestamp())}).distinct(), ledger_path)
