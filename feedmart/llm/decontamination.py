"""Benchmark passages in training documents, found through a positional inverted index.

Training texts are indexed in shards of a few megabytes: for every term, the ascending list of its
word positions. A shard holds whole documents, so a term as common as "the" is spread over all
shards and a search never leaves one. A phrase is found by taking the list of its rarest term in
the shard, shifting it by the term's offset in the phrase, and keeping the starts at which the
next rarer terms' shifted lists agree. Phrases reach the shards in blocks of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.tables import documents, stored, text_blocks
from feedmart.llm.words import NOT_ALPHANUMERIC, find_words
from feedmart.sources.tables import read_table

WINDOW_WORDS = 13
SHARD_BYTES = 4 << 20
#: Words of benchmark items that are sent to the shards at a time.
PHRASE_BLOCK_WORDS = 1 << 20

INDEX_SCHEMA = ("shard bigint, doc_ids array<{id}>, first binary, terms binary, "
                "begins binary, positions binary")


def _bytes(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([a.tobytes()], pa.binary()) for a in arrays]


def _index(id_type: pa.DataType):
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for block in text_blocks(batches, limit=SHARD_BYTES):
            words = find_words(block.column("text"), NOT_ALPHANUMERIC)
            order = np.argsort(words.hashes, kind="stable")
            ranked = words.hashes[order]
            begins = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) \
                else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int64()), pa.array([block.column("doc_id").to_pylist()], pa.list_(id_type)),
                 *_bytes(words.first.astype(np.int32), ranked[begins], begins.astype(np.int32),
                         order.astype(np.int32))],
                ["shard", "doc_ids", "first", "terms", "begins", "positions"])
            shard += 1
    return index


def positional_index(docs: DataFrame) -> DataFrame:
    """The postings of all words of ``docs`` (``doc_id``, ``text``), one row per shard, stored.

    Words are runs of digits, letters a-z and characters beyond ASCII, after lower-casing A-Z.
    """
    docs = _plain_ids(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.mapInArrow(_index(pa.string() if kind == "string" else pa.int64()),
                                  INDEX_SCHEMA.format(id=kind)), "postings")


def _plain_ids(docs: DataFrame) -> DataFrame:
    docs = docs.select("doc_id", "text")
    if docs.schema["doc_id"].dataType.simpleString() in ("bigint", "string"):
        return docs
    return docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))


class Shard:
    """One row of the index, with the shifted-list intersection of a phrase search."""

    def __init__(self, row: dict):
        self.first = np.frombuffer(row["first"], np.int32)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.positions = np.frombuffer(row["positions"], np.int32)
        begins = np.frombuffer(row["begins"], np.int32)
        self.begins = np.append(begins, len(self.positions)).astype(np.int64)
        self.counts = np.diff(self.begins)
        #: The term that stands at each position: whether a list holds a position is one look here.
        self.at = np.empty(len(self.positions), np.int32)
        self.at[self.positions] = np.repeat(np.arange(len(self.terms), dtype=np.int32), self.counts)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's term number, or -1."""
        if not len(self.terms):
            return np.full(hashes.shape, -1)
        near = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[near] == hashes, near, -1)

    def lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The joined posting lists of several terms, and which term each position came from."""
        sizes = self.counts[terms]
        which = np.repeat(np.arange(len(terms)), sizes)
        ends = np.cumsum(sizes)
        return self.positions[np.repeat(self.begins[terms] - (ends - sizes), sizes)
                              + np.arange(sizes.sum())].astype(np.int64), which

    def documents_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, side="right") - 1

    def phrases(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of exact matches of equally long phrases, and the phrase of each."""
        terms = self.find(windows)
        whole = np.flatnonzero((terms >= 0).all(axis=1))
        terms = terms[whole]
        if not len(terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        rare_first = np.argsort(self.counts[terms], axis=1, kind="stable")
        positions, which = self.lists(terms[np.arange(len(terms)), rare_first[:, 0]])
        starts = positions - rare_first[which, 0]
        fits = (starts >= 0) & (starts + terms.shape[1] <= len(self.at))
        starts, which = starts[fits], which[fits]
        for k in range(1, terms.shape[1]):
            offset = rare_first[which, k]
            agrees = self.at[starts + offset] == terms[which, offset]
            starts, which = starts[agrees], which[agrees]
        inside = self.documents_of(starts) == self.documents_of(starts + terms.shape[1] - 1)
        return starts[inside], whole[which[inside]]

    def near(self, phrase: np.ndarray, distance: int) -> np.ndarray:
        """Positions of the phrase's rarest term with all its other terms within ``distance`` words."""
        terms = np.unique(self.find(phrase))
        if not len(terms) or terms[0] < 0:
            return np.zeros(0, np.int64)
        terms = terms[np.argsort(self.counts[terms], kind="stable")]
        kept, _ = self.lists(terms[:1])
        for term in terms[1:]:
            own = self.positions[self.begins[term]:self.begins[term + 1]].astype(np.int64)
            document = self.documents_of(kept)
            low = np.maximum(kept - distance, self.first[document])
            high = np.minimum(kept + distance, self.first[document + 1] - 1)
            kept = kept[np.searchsorted(own, low) < np.searchsorted(own, high, side="right")]
        return kept


def _phrase_blocks(items: DataFrame, width: int) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """Items as (item_id, window term hashes), in blocks of PHRASE_BLOCK_WORDS words."""
    block, held = [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        hashes = find_words(pa.array([text], pa.string()), NOT_ALPHANUMERIC).hashes
        if not len(hashes):
            continue
        size = min(width, len(hashes))
        block.append((item_id, np.lib.stride_tricks.sliding_window_view(hashes, size).copy()))
        held += len(hashes)
        if held >= PHRASE_BLOCK_WORDS:
            yield block
            block, held = [], 0
    if block:
        yield block


def _search(phrases, distance: int | None):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, lengths = phrases.value
        for batch in batches:
            for row in batch.to_pylist():
                shard, found = Shard(row), []
                for size, (windows, owner) in lengths.items():
                    if distance is None:
                        starts, which = shard.phrases(windows)
                        found.append((starts, starts + size, owner[which]))
                    else:
                        for i, window in enumerate(windows):
                            at = shard.near(window, distance)
                            found.append((at, at + 1, np.full(len(at), owner[i])))
                start, end, item = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((start, item))
                start, end, item = start[order], end[order], item[order]
                document = shard.documents_of(start)
                # Overlapping matches of an item make one span.
                new = np.ones(len(start), bool)
                new[1:] = (item[1:] != item[:-1]) | (document[1:] != document[:-1]) | (start[1:] > end[:-1])
                heads = np.flatnonzero(new)
                if len(heads):
                    base = shard.first[document[heads]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(heads), row["shard"])), pa.array(document[heads].astype(np.int32)),
                         pa.array([items[i] for i in item[heads]], pa.string()),
                         pa.array(start[heads] - base), pa.array(np.maximum.reduceat(end, heads) - base)],
                        ["shard", "place", "item_id", "start", "end"])
    return search


def find_passages(index: DataFrame, items: DataFrame, width: int = WINDOW_WORDS,
                  distance: int | None = None) -> DataFrame:
    """Where windows of ``width`` consecutive item words occur in the indexed documents.

    ``items`` has ``item_id`` and ``text``; an item of fewer words is one window. Returns spans of
    words: ``shard`` and ``place`` (the document), ``item_id``, ``start`` and ``end`` (exclusive).
    With ``distance``, a window matches in any order: a span is then the place of its rarest term,
    with every other term of the window at most that many words away in the same document.
    """
    spark = index.sparkSession
    schema = "shard bigint, place int, item_id string, start bigint, end bigint"
    found = []
    for block in _phrase_blocks(items, width):
        lengths = {}
        for size in {windows.shape[1] for _, windows in block}:
            own = [(i, w) for i, (_, w) in enumerate(block) if w.shape[1] == size]
            lengths[size] = (np.concatenate([w for _, w in own]),
                             np.concatenate([np.full(len(w), i) for i, w in own]))
        phrases = spark.sparkContext.broadcast(([item_id for item_id, _ in block], lengths))
        found.append(index.mapInArrow(_search(phrases, distance), schema))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document occurs in benchmark items.

    A document word is hit when it lies inside an occurrence of ``width`` consecutive item words.
    Returns a row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of
    the matching item ids, sorted as strings and joined by commas) and ``contaminated`` (at least one
    word in twenty is hit). Documents and items that are null or have no words match nothing.
    """
    index = positional_index(docs)
    spans = stored(find_passages(index, items, width), "spans")
    before = Window.partitionBy("shard", "place").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    names = F.sort_array(F.collect_set("item_id"))
    hits = spans.withColumn("fresh", fresh).groupBy("shard", "place").agg(
        F.sum("fresh").alias("n_hit"), F.size(names).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"))
    sizes = index.select("shard", "doc_ids", "first").mapInArrow(
        _document_sizes, f"shard bigint, place int, doc_id {index.schema['doc_ids'].dataType.elementType.simpleString()}, n_words bigint")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return sizes.join(hits, ["shard", "place"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def _document_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_ids")
        for i, first in enumerate(batch.column("first").to_pylist()):
            sizes = np.diff(np.frombuffer(first, np.int32)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sizes), batch.column("shard")[i].as_py())),
                 pa.array(np.arange(len(sizes), dtype=np.int32)), ids[i].values, pa.array(sizes)],
                ["shard", "place", "doc_id", "n_words"])


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns.

    Documents are found again by doc_id; rows that share one go only if all of them are contaminated,
    and rows without one stay.
    """
    bad = contamination(docs, items).groupBy("doc_id").agg(
        F.bool_and("contaminated").alias("_bad")).where("_bad")
    return docs.join(bad.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))
