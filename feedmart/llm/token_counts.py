"""Token totals by source, language and tokenizer version, maintained from signed changes.

Totals are additive: a new document adds its tokens, a deleted one takes them away, a revised one
does both. A batch of changes is summed before it is stored and appended to the store in one write
under the batch's number. Rows of a write carry how many there are, so readers leave out a write
that broke off, and count just one write of a batch that was committed again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.tables import stored, text_blocks
from feedmart.llm.tokens import encoder

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """Tokens of whole texts under each tokenizer version (a name and its vocabulary file).

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens``; null texts have none.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block.column("text").to_pylist()
            for name, path in tokenizers.items():
                count_ids = encoder(path).count
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), block.column("source"), block.column("lang"),
                     pa.array([name] * len(texts)), pa.array([count_ids(t) if t else 0 for t in texts], pa.int64())],
                    ["doc_id", *KEYS, "tokens"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "source", "lang", "text").mapInArrow(
        count, f"doc_id {kind}, source string, lang string, tokenizer string, tokens bigint")


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """What turns the counts ``before`` into ``after``: each old row negative, each new row positive.

    Both are rows of ``count_tokens``; pass only the documents that change. Without ``before`` all
    are inserts, without ``after`` all are deletes; with both, the documents are revised.
    """
    parts = [counts.select(*KEYS, F.lit(sign).cast("bigint").alias("documents"), (sign * F.col("tokens")).alias("tokens"))
             for counts, sign in ((before, -1), (after, 1)) if counts is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def commit_batch(changes: DataFrame, store: str, batch: int) -> None:
    """Append a batch's sums to the store; committing the same batch again changes no total."""
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    # Stored first: the number of rows must hold for the very rows that are written.
    sums = stored(sums, "batch-sums")
    (sums.withColumns({"batch": F.lit(batch).cast("bigint"), "write": F.lit(uuid.uuid4().hex),
                       "write_rows": F.lit(sums.count()).cast("bigint")})
     .write.mode("append").parquet(store))


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals: ``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens``.

    Groups whose documents are all gone have no row. Null sources and languages are groups too.
    """
    rows = spark.read.parquet(store)
    whole = rows.groupBy("batch", "write").agg(
        F.count("*").alias("found"), F.max("write_rows").alias("write_rows")).where("found = write_rows")
    first = whole.groupBy("batch").agg(F.min("write").alias("write"))
    return (rows.join(first, ["batch", "write"]).groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))
