"""Toxicity scores by a counterfactually regularised classifier.

A logistic model weighs which hashed words and word beginnings a text holds. Beside the labelled
texts it sees them again with their identity terms swapped for others, and every change of the
score between the two is penalised. So a neutral mention of a group can't raise the score by the
company the term keeps in the labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.labelled import (FeatureTable, Rows, in_fold, labelled_sample, minimise, select_features,
                                   sigmoid)
from feedmart.llm.tables import documents, text_blocks
from feedmart.llm.words import NOT_ALPHANUMERIC, Words, find_words, hash_ranges, mix
from feedmart.sources.tables import read_table

PENALTY = 2e-4
SWAP_PENALTY = 1.0
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3
#: Groups of identity terms; a term is swapped for the next of its group.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "lesbian", "straight", "transgender"),
    ("muslims", "christians", "jews", "hindus", "atheists"), ("muslim", "christian", "jewish", "hindu"),
    ("black", "white", "asian", "latino"), ("africans", "europeans", "asians", "americans"),
    ("immigrants", "refugees", "natives"), ("disabled", "blind", "deaf"), ("frauen", "männer"),
    ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)


def swap_terms(text: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """The text with every identity term replaced by the next one of its group."""
    following = {a: b for group in groups for a, b in zip(group, group[1:] + group[:1])}
    pattern = r"\b(?:" + "|".join(map(re.escape, sorted(following, key=len, reverse=True))) + r")\b"
    return re.sub(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)


def word_features(words: Words) -> list[np.ndarray]:
    """Hashes of each word and of its first four, five and six bytes."""
    return [words.hashes] + [
        mix(hash_ranges(words.data, words.starts, np.minimum(words.ends, words.starts + n)) + np.uint64(n))
        for n in (4, 5, 6)]


def _score(column: pa.Array, features: FeatureTable, weights: np.ndarray, bias: float) -> np.ndarray:
    document, feature, _ = _present(column, features)
    return sigmoid(bias + np.bincount(document, weights=weights[feature], minlength=len(column))) \
        if len(document) else np.full(len(column), sigmoid(np.array(bias)))


def _present(column: pa.Array, features: FeatureTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return features.occurrences(find_words(column, NOT_ALPHANUMERIC), word_features)


@dataclass
class ToxicityModel:
    features: FeatureTable
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability of a toxic label for each text."""
        return _score(column, self.features, self.weights, self.bias)


def _rows(sample: DataFrame, features: FeatureTable, groups) -> tuple[Rows, Rows]:
    """The sample's features, and those of the same texts with swapped identity terms."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block.column("text")
            swapped = pa.array([None if t is None else swap_terms(t, groups) for t in texts.to_pylist()], pa.string())
            out = [block.column("y")]
            for column in (texts, swapped):
                document, feature, _ = _present(column, features)
                cuts = np.searchsorted(document, np.arange(block.num_rows + 1)).astype(np.int32)
                out.append(pa.ListArray.from_arrays(cuts, pa.array(feature.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(out, ["y", "own", "swapped"])
    held = sample.mapInArrow(encode, "y double, own array<int>, swapped array<int>").toArrow()
    out = []
    for name in ("own", "swapped"):
        lists = held.column(name).combine_chunks()
        feature = lists.flatten().to_numpy()
        out.append(Rows(np.repeat(np.arange(held.num_rows), lists.value_lengths().to_numpy()), feature,
                        np.ones(len(feature)), held.column("y").to_numpy()))
    return out[0], out[1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", where=None,
                 groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents; without any, every text scores one half."""
    sample = labelled_sample(docs, labels, label, where)
    features = select_features(sample, word_features, NOT_ALPHANUMERIC)
    own, swapped = _rows(sample, features, groups)
    size, n = len(features.keys), len(own.y)
    if not n:
        return ToxicityModel(features, np.zeros(size), 0.0)

    def gradient(x: np.ndarray) -> np.ndarray:
        score = own.dot(x[:size])
        errors = sigmoid(score + x[size]) - own.y
        moved = SWAP_PENALTY * (score - swapped.dot(x[:size]))
        weights = own.back(errors + moved, size) - swapped.back(moved, size)
        return np.append(weights / n + PENALTY * np.sign(x[:size]), errors.mean())

    prior = np.clip(own.y.mean(), 1e-3, 1 - 1e-3)
    x = minimise(gradient, np.append(np.zeros(size), np.log(prior / (1 - prior))))
    return ToxicityModel(features, x[:size], float(x[size]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score whole texts: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    A text that is null or has no known feature gets the score of the model's bias.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = held.value.score(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones outside the held-out fold."""
    docs = documents(spark, folder)
    model = fit_toxicity(docs, read_table(spark, folder, "labels"), where=~in_fold("doc_id", FOLDS, HELD_OUT))
    return score_toxicity(docs, model).select(
        "doc_id", in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"), "score", "predicted")
