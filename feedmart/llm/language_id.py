"""Language identification by compression.

Each language has a zstandard dictionary of raw text. A document is encoded with every dictionary
in short chunks, so that the dictionary and not the document's own repeats decides, and the
language with the smallest total wins. Where the runner-up is nearly as small, the choice is
marked as not confident.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.labelled import in_fold
from feedmart.llm.tables import documents, text_blocks

UNDETERMINED = "und"
DICTIONARY_BYTES = 128 << 10
#: A dictionary is made of passages of this many characters from different documents.
PASSAGE = 400
CHUNK = 1024
#: The runner-up must be larger by this share for a confident choice.
LEAST_MARGIN = 0.02
FOLDS, HELD_OUT = 5, 0

_OTHER = re.compile(r"[\W\d_]+")
_REPEATED = re.compile(r"\b(\w+)(?: \1\b)+")


def plain_words(text: str | None) -> str:
    """Lower-cased words of letters with single spaces; a word repeated in a row counts once."""
    words = _REPEATED.sub(r"\1", _OTHER.sub(" ", (text or "").lower())).strip()
    return words if any(map(str.isalpha, words)) else ""


def language_samples(docs: DataFrame, where: Column | None = None) -> dict[str, bytes]:
    """A dictionary's text for each value of ``lang``, from a bounded sample of documents.

    About DICTIONARY_BYTES / PASSAGE documents of each language give one passage each. Documents,
    and the places of their passages, are chosen by a hash of their text.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    known = known.where(where) if where is not None else known
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    wanted = 2 * DICTIONARY_BYTES // PASSAGE
    every = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, max(1, n // wanted))])
    code = F.xxhash64("text")
    start = F.pmod(F.shiftright(code, 20), F.greatest(F.length("text") - PASSAGE, F.lit(1))) + 1
    picked = known.where(F.pmod(code, every[F.col("lang")]) == 0).select(
        "lang", code.alias("code"), F.substr("text", start.cast("int"), F.lit(PASSAGE)).alias("text")).distinct()
    out: dict[str, bytes] = {}
    for row in sorted(map(tuple, picked.collect())):
        held = out.get(row[0], b"")
        if len(held) < DICTIONARY_BYTES:
            out[row[0]] = held + plain_words(row[2]).encode() + b" "
    return {lang: text[:DICTIONARY_BYTES] for lang, text in out.items() if text.strip()}


@lru_cache(maxsize=4)
def compressors(samples: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    """One compressor for each language's text, set up once in each Python process."""
    out = []
    for _, text in samples:
        how = zstandard.ZstdCompressionParameters.from_level(
            3, min_match=3, window_log=18, write_content_size=0, write_checksum=0, write_dict_id=0)
        held = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=how)
        out.append(zstandard.ZstdCompressor(dict_data=held, compression_params=how))
    return out


def encoded_sizes(words: str, samples: tuple[tuple[str, bytes], ...]) -> np.ndarray:
    """The bytes that the text takes with each language's dictionary."""
    data = words.encode()
    chunks = [data[i:i + CHUNK] for i in range(0, len(data), CHUNK)]
    return np.array([sum(len(c.compress(x)) for x in chunks) for c in compressors(samples)])


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Predict the language of whole texts.

    Returns ``doc_id``, ``lang_pred`` (a key of ``samples``; ``und`` for a text that is null or has no
    letter, or without samples; of equally small encodings, that of the first name wins), ``score``
    (0 to 1, from how much smaller the best encoding is) and ``confident`` (false where the margin is
    narrow).
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(sorted(samples.items())))

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = held.value
        for block in text_blocks(batches):
            found, scores, confident = [], [], []
            for text in block.column("text").to_pylist():
                words = plain_words(text)
                if not words or not own:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    confident.append(False)
                    continue
                sizes = encoded_sizes(words, own)
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                found.append(own[best][0])
                scores.append(float(1 / np.exp(np.clip((sizes[best] - sizes) / 4, -700, 0)).sum()))
                confident.append(not len(others) or bool(others.min() >= (1 + LEAST_MARGIN) * sizes[best]))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(confident, pa.bool_())], ["doc_id", "lang_pred", "score", "confident"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {kind}, lang_pred string, score double, confident boolean")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned outside the held-out fold."""
    docs = documents(spark, folder)
    samples = language_samples(docs, where=~in_fold("doc_id", FOLDS, HELD_OUT))
    return identify_languages(docs, samples).select(
        "doc_id", in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"), "lang_pred", "score", "confident")
