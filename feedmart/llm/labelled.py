"""What the classifiers share: labelled samples, hashed text features and their selection.

A classifier is fitted on a sample of labelled documents whose size is bounded (SAMPLE_ROWS), so
its features and rows fit one process. Scoring then runs over all texts inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tables import stored, text_blocks
from feedmart.llm.words import WHITE_SPACE, Words, find_words

#: Labelled documents that a classifier is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Text features that a classifier weighs, at most.
FEATURES = 8_192
#: A feature must occur in so many documents of the sample.
LEAST_DOCUMENTS = 4
#: Standard errors by which the mean label of a feature's documents must differ from the others'.
LEAST_Z = 4.0

#: From the words of a block to several arrays with one feature hash per word (0: none).
Featurizer = Callable[[Words], list[np.ndarray]]


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold: the checksum of its doc_id as text, modulo the folds."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    checksum = F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))
    return checksum % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, where: Column | None = None,
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most about ``rows`` documents with their label as ``y``, chosen by a hash of doc_id."""
    marked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    marked = marked.where(where) if where is not None else marked
    share = min(1.0, rows / max(1, marked.count()))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 50)) < int(share * (1 << 50))
    picked = marked.where(picked).groupBy("doc_id").agg(F.max(label).cast("double").alias("y"))
    return stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "labelled")


@dataclass
class FeatureTable:
    """Selected feature hashes in ascending order, with a quick first test for most misses."""

    keys: np.ndarray

    def __post_init__(self):
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that are in the table, and their feature numbers."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        if not len(at):
            return at, at
        near = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        hit = self.keys[near] == hashes[at]
        return at[hit], near[hit]

    def occurrences(self, words: Words, featurize: Featurizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, feature number and count, for the features that each document of a block has."""
        document = words.documents()
        pairs = []
        for hashes in featurize(words):
            at, feature = self.matches(hashes)
            pairs.append(document[at] * len(self.keys) + feature)
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        return pairs // max(1, len(self.keys)), pairs % max(1, len(self.keys)), counts


def _tally(featurize: Featurizer, separators: np.ndarray):
    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = find_words(block.column("text"), separators)
            grade = block.column("y").to_numpy()
            hashes = np.concatenate(featurize(words))
            document = np.tile(words.documents(), len(hashes) // max(1, len(words.hashes)))
            order = np.lexsort((document, hashes))
            hashes, document = hashes[order], document[order]
            fresh = np.ones(len(hashes), bool)
            fresh[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
            hashes, document = hashes[fresh & (hashes != 0)], document[fresh & (hashes != 0)]
            begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else []
            if len(begins):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[begins].view(np.int64)),
                     pa.array(np.diff(np.append(begins, len(hashes)))),
                     pa.array(np.add.reduceat(grade[document], begins))], ["feature", "n", "total"])
    return tally


def select_features(sample: DataFrame, featurize: Featurizer, separators: np.ndarray = WHITE_SPACE,
                    limit: int = FEATURES) -> FeatureTable:
    """The features whose documents' mean label differs most from the others', by its z-score.

    ``separators`` must split words as scoring does.
    """
    whole = sample.agg(F.avg("y"), F.stddev_pop("y")).first()
    mean, spread = whole[0] or 0.0, whole[1] or 1.0
    tallied = (sample.mapInArrow(_tally(featurize, separators), "feature bigint, n bigint, total double")
               .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
               .where(F.col("n") >= LEAST_DOCUMENTS))
    z = F.abs(F.col("total") - F.col("n") * mean) / (F.sqrt("n") * spread)
    best = tallied.where(z >= LEAST_Z).orderBy(z.desc(), "feature").limit(limit).select("feature").toPandas()["feature"]
    return FeatureTable(np.sort(best.to_numpy(np.int64).view(np.uint64)))


@dataclass
class Rows:
    """A sparse matrix of labelled documents: entries sorted by document, and labels."""

    document: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    y: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.document, weights=self.value * weights[self.feature], minlength=len(self.y))

    def back(self, errors: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.feature, weights=self.value * errors[self.document], minlength=size)


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 300,
             rate: float = 0.1) -> np.ndarray:
    """Adam with a falling step on a deterministic gradient."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        m = 0.9 * m + 0.1 * g
        v = 0.99 * v + 0.01 * g * g
        x -= rate * (1 - t / (steps + 1)) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
