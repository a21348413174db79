"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard verification.

A document is the set of its distinct runs of five words. Two permutations of a ring of 2**32
places give all signature coordinates: the first scatters the shingles, the second is applied
after a circular shift by k for coordinate k. Bands of coordinates name the candidates.

Links are then confirmed on whole shingle sets without listing the pairs of a group:

- documents with equal sets form a class, which counts once;
- a shingle that no other candidate holds can't be shared, so a class with too many of them has no
  link; of classes that differ only in such shingles, the smallest stands for those it links to,
  because whatever links to one of them also links to it;
- what is left of a group is compared in blocks of a bounded number of shingles, each block pair in
  a task of its own, and a task returns one link per document and component, not the pairs.

Sets are compared by 64-bit shingle hashes. Bands are chosen so that a pair just at the threshold
is missed with a probability under one in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.components import connected_components
from feedmart.llm.tables import documents, grouped, stored, text_blocks
from feedmart.llm.words import find_words, mix, shingle_hashes

SHINGLE_WORDS = 5
BAND_ROWS = 4
MISS_PROBABILITY = 1e-6
#: Shingles in one block of a group that is compared pair by pair.
BLOCK_SHINGLES = 1 << 18
_CHUNK = 1 << 15


def band_count(percent: int) -> int:
    """Bands needed to find a pair of just this similarity, but for MISS_PROBABILITY."""
    same_band = (percent / 100) ** BAND_ROWS
    return math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-same_band)) if same_band < 1 else 1


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and where each text's begin."""
    hashes, first = shingle_hashes(find_words(column), width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a > 1:
            hashes[a:b].sort()
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[first[:-1][first[:-1] < len(hashes)]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[first]


def circulant_minima(shingles: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Signatures of non-empty sets: for coordinate k the least place of a set's shingles after
    the first permutation, a circular shift by k and the second permutation."""
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, size), dtype=np.uint32)
    low = 0
    while low < len(first) - 1:
        high = max(low + 1, int(np.searchsorted(first, first[low] + _CHUNK, side="right")) - 1)
        ring = places[first[low]:first[high]]
        starts = first[low:high] - first[low]
        x, y = np.empty_like(ring), np.empty_like(ring)
        for k in range(size):
            np.add(ring, np.uint32(k), out=x)
            for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
                np.right_shift(x, np.uint32(shift), out=y)
                np.bitwise_xor(x, y, out=x)
                np.multiply(x, np.uint32(factor), out=x)
            np.right_shift(x, np.uint32(16), out=y)
            np.bitwise_xor(x, y, out=x)
            out[low:high, k] = np.minimum.reduceat(x, starts)
        low = high
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of BAND_ROWS coordinates; the band's number is part of it."""
    parts = signatures.astype(np.uint64).reshape(len(signatures), -1, BAND_ROWS)
    keys = np.arange(parts.shape[1], dtype=np.uint64)[None, :].repeat(len(signatures), 0)
    for j in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, j])
    return keys


def _list_array(flat: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(flat.view(np.int64)))


def _signed(percent: int, width: int):
    bands = band_count(percent)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles, first = shingle_sets(block.column("text"), width)
            sizes = np.diff(first)
            some = np.flatnonzero(sizes)
            prints = np.zeros(len(sizes), dtype=np.uint64)
            keys = np.zeros((0, bands), dtype=np.uint64)
            if len(some):
                tight = np.append(first[some], first[-1])
                prints[some] = np.bitwise_xor.reduceat(shingles, first[some])
                keys = band_keys(circulant_minima(shingles, tight, bands * BAND_ROWS))
            held = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes.astype(np.int64)),
                 pa.array(prints.view(np.int64)), _list_array(keys.reshape(-1), held)],
                ["doc_id", "n_shingles", "print", "bands"])
    return sign


def _with_sets(width: int):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles, first = shingle_sets(block.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), _list_array(shingles, first)], ["node", "shingles"])
    return sets


def linked_sets(owners: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Components of sets with a Jaccard similarity of ``percent`` or more: (owner, least owner).

    Every set is compared, through the lists of holders of its shingles, with the sets that no
    component has reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    holder = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    by_code = np.argsort(code, kind="stable")
    holders = holder[by_code]
    begin = np.concatenate([[0], np.cumsum(np.bincount(code))])
    first = np.concatenate([[0], np.cumsum(sizes)])
    fresh = np.ones(len(sets), dtype=bool)
    out = []
    for i in range(len(sets)):
        if not fresh[i]:
            continue
        fresh[i] = False
        reached, queue = [i], [i]
        while queue:
            j = queue.pop()
            codes = code[first[j]:first[j + 1]]
            lengths = begin[codes + 1] - begin[codes]
            ends = np.cumsum(lengths)
            at = np.repeat(begin[codes] - (ends - lengths), lengths) + np.arange(ends[-1])
            shared = np.bincount(holders[at], minlength=len(sets))
            near = np.flatnonzero(fresh & (shared > 0) & (
                100 * shared >= percent * (sizes + sizes[j] - shared)))
            fresh[near] = False
            reached += near.tolist()
            queue += near.tolist()
        if len(reached) > 1:
            root = min(owners[j] for j in reached)
            out += [(owners[j], root) for j in reached]
    return out


def _compare(percent: int, schema: pa.Schema):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["family", "block_a", "block_b"]):
            lists = group.column("shingles").combine_chunks()
            flat = lists.flatten().to_numpy()
            cuts = np.cumsum(lists.value_lengths().to_numpy())[:-1]
            links = linked_sets(group.column("node").to_pylist(), np.split(flat, cuts), percent)
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, schema.field(i).type) for i, x in enumerate(zip(*links))],
                    schema=schema)
    return compare


def _links(docs: DataFrame, classes: DataFrame, percent: int, width: int) -> DataFrame:
    """Links that connect the classes (by their least doc_id) whose sets are similar."""
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType
    # Classes that share a band with another one, and their whole shingle sets.
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("tail"))
    meet = banded.join(shared.where("head < tail").select("band"), "band").select("node").distinct()
    texts = docs.select("doc_id", "text").join(meet, docs["doc_id"] == meet["node"], "left_semi")
    sets = stored(
        texts.mapInArrow(_with_sets(width), f"node {id_type.simpleString()}, shingles array<bigint>")
        .where(F.size("shingles") > 0), "shingle-sets")
    print_ = F.aggregate("shingles", F.lit(0).cast("bigint"), lambda a, x: a.bitwiseXOR(x))
    sized = sets.select("node", F.size("shingles").cast("bigint").alias("n"), print_.alias("print"))
    # Shingles that only one set holds, counted and folded by set.
    own = (sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
           .groupBy("s").agg(F.count("*").alias("held"), F.min("node").alias("node"))
           .where("held = 1").groupBy("node").agg(F.count("*").alias("own"), F.bit_xor("s").alias("fold")))
    cores = sized.join(own, "node", "left").select(
        "node", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("k"),
        F.col("print").bitwiseXOR(F.coalesce("fold", F.lit(0).cast("bigint"))).alias("core"))
    alive = stored(cores.where(F.col("k") * 100 >= F.col("n") * percent), "cores")
    least = alive.groupBy("core", "k").agg(F.min(F.struct("n", "node")).alias("least"))
    judged = alive.join(least, ["core", "k"]).select(
        "node", F.col("least.node").alias("stand_in"),
        ((F.col("node") != F.col("least.node")) & (
            F.col("k") * 100 >= (F.col("n") + F.col("least.n") - F.col("k")) * percent)).alias("covered"))
    judged = stored(judged, "judged")
    direct = judged.where("covered").select(F.col("node").alias("a"), F.col("stand_in").alias("b"))
    left = judged.where("not covered").select("node").distinct()
    # Groups of what is left: everything that bands connect.
    banded = stored(banded.join(left, "node", "left_semi"), "bands-left")
    heads = banded.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("members"))
    near = banded.join(heads.where("members > 1"), "band").select("node", "head")
    families = connected_components(near)
    families = families.select("node", F.col("root").alias("family")).unionByName(
        families.select(F.col("root").alias("node"), F.col("root").alias("family")).distinct())
    members = stored(sets.join(families, "node"), "families")
    weight = members.groupBy("family").agg(
        F.ceil(F.sum(F.size("shingles")) / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    spread = (members.join(weight, "family").withColumn("block", block)
              .withColumn("other", F.explode(pairs))
              .select("family", F.least("block", "other").alias("block_a"),
                      F.greatest("block", "other").alias("block_b"), "node", "shingles"))
    keys = ["family", "block_a", "block_b"]
    edge = docs.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).schema
    arrow = pa.schema([(c, pa.string() if id_type.simpleString() == "string" else pa.int64())
                       for c in ("a", "b")])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared = (spread.repartition(parts, *keys).sortWithinPartitions(*keys)
                .mapInArrow(_compare(percent, arrow), edge))
    return direct.unionByName(compared)


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (bigint or string) and ``text``; other columns are ignored. Returns a row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the least doc_id that links reach, itself
    included) and ``kept`` (true for that document).

    Texts that are null or without words have an empty set and no links. A text of fewer words
    than ``width`` is one shingle. Rows that share a doc_id count as one document. A row without
    doc_id takes the component of a document with an equal set, if any, and is always kept.
    """
    docs = docs.select("doc_id", "text")
    if docs.schema["doc_id"].dataType.simpleString() not in ("bigint", "string"):
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.mapInArrow(
        _signed(percent, width),
        f"doc_id {id_type}, n_shingles bigint, print bigint, bands array<bigint>"), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("n_shingles", "print").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.min("bands").alias("bands"))
        .where("node is not null"), "classes")
    roots = connected_components(_links(docs, classes, percent, width))
    linked = stored(classes.join(roots, "node", "left").where("copies > 1 or root is not null").select(
        "n_shingles", "print", F.coalesce("root", "node").alias("component")), "components")
    return signed.join(linked, ["n_shingles", "print"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without those that link to one with a lower doc_id; all columns stay."""
    dropped = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicates(documents(spark, folder), percent=85)
