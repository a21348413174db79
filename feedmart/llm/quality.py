"""Quality grades by ordinal cumulative-link regression on hashed text.

The log-odds that a document's grade lies above a threshold are its text score minus that
threshold. All grades share the text weights; only the ordered thresholds differ. The score sums
the weights of hashed features times the share of words that have them: the word itself, its last
two and three bytes, and being a repeat of the word before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.labelled import (FeatureTable, Rows, labelled_sample, minimise, select_features,
                                   sigmoid)
from feedmart.llm.tables import documents, text_blocks
from feedmart.llm.words import Words, find_words, hash_ranges, mix
from feedmart.sources.tables import read_table

PENALTY = 1e-4
#: A document is selected when the probability of a grade above the lowest reaches this.
LEAST_TAIL = 0.5
_REPEAT = mix(np.array([0xA11CE], dtype=np.uint64))[0]


def word_features(words: Words) -> list[np.ndarray]:
    """Hashes of each word, of its last bytes, and a mark where it repeats the word before."""
    repeat = np.zeros(len(words.hashes), dtype=np.uint64)
    same = words.hashes[1:] == words.hashes[:-1]
    repeat[1:][same] = _REPEAT
    ends = [mix(hash_ranges(words.data, np.maximum(words.starts, words.ends - n), words.ends) + np.uint64(n))
            for n in (2, 3)]
    return [words.hashes, *ends, repeat]


@dataclass
class GradeModel:
    """Feature weights and the ordered thresholds between consecutive grades."""

    features: FeatureTable
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """Per document, the probability of each grade but the lowest, or a higher one."""
        return sigmoid(score[:, None] - self.thresholds[None, :])

    def expected(self, tails: np.ndarray) -> np.ndarray:
        return self.grades[0] + tails @ np.diff(self.grades)


def _rows(sample: DataFrame, features: FeatureTable) -> Rows:
    """The sample as a sparse matrix of feature shares."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = find_words(block.column("text"))
            document, feature, value = shares(words, features)
            cuts = np.searchsorted(document, np.arange(block.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("y"), pa.ListArray.from_arrays(cuts, pa.array(feature.astype(np.int32))),
                 pa.ListArray.from_arrays(cuts, pa.array(value.astype(np.float32)))], ["y", "feature", "value"])
    held = sample.mapInArrow(encode, "y double, feature array<int>, value array<float>").toArrow()
    lists = held.column("feature").combine_chunks()
    return Rows(np.repeat(np.arange(held.num_rows), lists.value_lengths().to_numpy()), lists.flatten().to_numpy(),
                held.column("value").combine_chunks().flatten().to_numpy().astype(np.float64),
                held.column("y").to_numpy())


def shares(words: Words, features: FeatureTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, feature number and the root of the share of words with the feature."""
    document, feature, counts = features.occurrences(words, word_features)
    return document, feature, np.sqrt(counts / words.counts[document])


def fit_grades(docs: DataFrame, labels: DataFrame, grade: str = "quality",
               where: Column | None = None) -> GradeModel:
    """Fit the model on a bounded sample of documents whose ``grade`` is known.

    Grades are numbers of any number of levels. Without any labelled document, all get grade 0.
    """
    sample = labelled_sample(docs, labels, grade, where)
    features = select_features(sample, word_features)
    rows = _rows(sample, features)
    grades, level = np.unique(rows.y, return_inverse=True)
    if len(grades) < 2:
        only = grades[0] if len(grades) else 0.0
        return GradeModel(features, np.zeros(len(features.keys)), np.array([-40.0]), np.array([only - 1, only]))
    size, n = len(features.keys), len(rows.y)
    tails = 1 - np.cumsum(np.bincount(level))[:-1] / n
    start = np.log((1 - tails) / tails)

    def gradient(x: np.ndarray) -> np.ndarray:
        by_score, by_threshold = likelihood_slopes(rows.dot(x[:size]), thresholds(x[size:]), level)
        above = np.cumsum(by_threshold[::-1])[::-1]  # Moving a threshold moves those above it too.
        above[1:] *= np.exp(x[size + 1:])
        return np.concatenate([PENALTY * x[:size] - rows.back(by_score, size) / n, -above / n])

    x = minimise(gradient, np.concatenate([np.zeros(size), start[:1], np.log(np.diff(start))]))
    return GradeModel(features, x[:size], thresholds(x[size:]), grades)


def thresholds(x: np.ndarray) -> np.ndarray:
    """Ordered thresholds from the first one and the logarithms of the steps between them."""
    return np.cumsum(np.append(x[:1], np.exp(x[1:])))


def likelihood_slopes(score: np.ndarray, cuts: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the log-likelihood of the levels: by each document's score and by each threshold.

    The probability of a level is that of lying above the threshold below it, less that of lying
    above its own.
    """
    floor, roof = np.append(-np.inf, cuts)[level], np.append(cuts, np.inf)[level]
    over_floor, over_roof = sigmoid(score - floor), sigmoid(score - roof)
    between = -np.expm1(floor - roof)
    by_floor = -(1 - over_floor) / ((1 - over_roof) * between)
    by_roof = over_roof / (over_floor * between)
    out = np.zeros(len(cuts) + 2)
    out[:-1] += np.bincount(level, by_floor, len(cuts) + 1)
    out[1:] += np.bincount(level, by_roof, len(cuts) + 1)
    return 1 - over_floor - over_roof, out[1:-1]


def grade_texts(docs: DataFrame, model: GradeModel, least_tail: float = LEAST_TAIL) -> DataFrame:
    """Grade all texts: ``doc_id``, ``expected_grade``, ``tail`` and ``selected``.

    ``tail`` is the probability of a grade above the lowest; ``selected`` says whether it reaches
    ``least_tail``. A text that is null or has no words is scored by the thresholds alone.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = held.value
        for block in text_blocks(batches):
            document, feature, value = shares(find_words(block.column("text")), own.features)
            score = np.bincount(document, weights=value * own.weights[feature], minlength=block.num_rows) \
                if len(document) else np.zeros(block.num_rows)
            tails = own.tails(score)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(own.expected(tails)), pa.array(tails[:, 0]),
                 pa.array(tails[:, 0] >= least_tail)], ["doc_id", "expected_grade", "tail", "selected"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        grade, f"doc_id {kind}, expected_grade double, tail double, selected boolean")


def drop_low_grades(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier selects, with all their columns.

    Rows that share a doc_id go only if all of them are rejected; rows without one stay.
    """
    graded = grade_texts(docs, fit_grades(docs, labels))
    bad = graded.groupBy("doc_id").agg(F.max("selected").alias("_good")).where("not _good").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grades of all documents."""
    docs = documents(spark, folder)
    return grade_texts(docs, fit_grades(docs, read_table(spark, folder, "labels")))
