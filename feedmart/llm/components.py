"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tables import stored


def _hang_from_least(edges: DataFrame, up_only: bool) -> DataFrame:
    """One star step: link each node's neighbours (a) to the least of them and the node (b).

    With ``up_only`` the neighbours above the node move, else those below it and the node itself.
    """
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(turned) if up_only else edges
    least = around.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("u"), F.least("a", "m").alias("m"))
    moved = around.join(least, around["a"] == least["u"])
    if up_only:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each linked node and the least node that it reaches: columns ``node`` and ``root``.

    ``edges`` has two columns of one orderable type, in any direction; repeated edges, loops and
    nulls are ignored. Alternating star steps need a number of rounds that grows with the
    logarithm of the longest path; a node with very many links is only ever aggregated and joined.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).where("a <> b").distinct()
    state, edges = None, stored(edges, "edges")
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == state or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = mark
        edges = stored(_hang_from_least(_hang_from_least(edges, True), False), "edges")
