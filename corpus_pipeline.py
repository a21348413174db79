"""From raw documents to packed training sequences, stage by stage.

Every stage takes the session, the documents that the stage before kept and the folder of the other
tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.llm import decontamination, exact_dedup, near_dedup, packing, quality
from feedmart.llm.tables import documents, stored
from feedmart.llm.tokens import tokenizer_path
from feedmart.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.drop_low_grades(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, at a similarity of 0.8 or more."""
    return near_dedup.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every piece of the documents and its place in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [("quality", select_quality), ("exact-copies", drop_copies), ("near-copies", drop_near_copies),
          ("benchmark", drop_benchmark_passages), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
