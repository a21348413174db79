"""Spelling variants of words, found by blocked Gram matrices of letter counts.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Their
letter counts then differ by a squared distance of two at most, and a product of count matrices
gives all distances of a block at once. Pairs within that distance are checked letter by letter.

A block never holds a whole length of words. One edit leaves all but one segment of a word alone, so
a word joins one block for each of its segments, named by the rest of the word. Words of the next
length join too, as if one letter were inserted there. In short words a segment has at most
SEGMENT_LETTERS letters, which bounds the words of a block by the alphabet, however many words
there are. Blocks return counts and best forms for each word, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.tables import documents, stored

#: A word is a longest run of these letters.
LETTERS = "[A-Za-zÀ-ÿ]"
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: Of all pairs of a document and a word, one in so many loses a letter.
DROPPED = 97
#: A word's form must be so many times as frequent.
FORM_RATIO = 2
SEGMENT_LETTERS, MOST_SEGMENTS = 3, 8
#: Words on each side of one matrix product.
TILE = 256
#: Words up to this length are compared in one array.
_SHORT = 32


def lower_ascii(word: Column) -> Column:
    """The word with A-Z in lower case; most words have no capital and skip the slow way."""
    return F.when(F.lower(word) == word, word).otherwise(
        F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of all whole texts with their number of occurrences: ``word`` and ``n``.

    A document-and-word pair whose checksum DROPPED divides loses the letter that the checksum picks, in
    all places. Null texts have no words, and a null doc_id counts as empty text.
    """
    own = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    # Runs that are too short can't become words, so the pattern passes over them.
    pattern = F.lit(f"{LETTERS}{{{least_letters},}}")
    runs = docs.select(own.alias("id"), F.explode(F.regexp_extract_all("text", pattern, F.lit(0))).alias("run"))
    runs = runs.select("id", lower_ascii(F.col("run")).alias("run"))
    code = F.crc32(F.concat("id", F.lit(":"), "run").cast("binary"))
    place = (code % F.length("run")).cast("int")
    less = F.concat(F.substring("run", F.lit(1), place), F.substring("run", place + 2, F.length("run")))
    words = runs.where((F.length("run") > least_letters) | (code % DROPPED != 0)).select(
        F.when(code % DROPPED == 0, less).otherwise(F.col("run")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _segments(size: Column) -> Column:
    return F.least(F.ceil(size / SEGMENT_LETTERS).cast("int"), F.lit(MOST_SEGMENTS))


def block_rows(words: DataFrame) -> DataFrame:
    """Each word once for every block that it belongs to.

    Adds ``size`` (letters of the block's shorter words), ``segment`` and ``block``, a hash of the rest.
    """
    size, word = F.col("size"), F.col("word")
    sized = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")).where("size > 0")
    cut = sized.select("word", "n", "size", F.explode(F.sequence(F.lit(0), _segments(size) - 1)).alias("segment"))
    start, end = (F.floor(size * k / _segments(size)).cast("int") for k in (F.col("segment"), F.col("segment") + 1))
    rest = F.xxhash64(F.substring(word, F.lit(1), start), F.substring(word, end + 1 + F.length("word") - size, F.length("word")))
    return cut.select("word", "n", "size", "segment", rest.alias("block"))


def one_edit(a: str, b: str) -> int | None:
    """Where a letter of ``a`` is replaced, or one is inserted into it, to give ``b``; else None.

    ``b`` is as long as ``a`` or one letter longer. Of several places the last one counts.
    """
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if a == b or a[at + (len(a) == len(b)):] != b[at + 1:]:
        return None
    return at


class _Block:
    """Words of one or several blocks: letters, letter counts, and the blocks that they belong to."""

    def __init__(self, table: pa.Table):
        self.words = table.column("word").combine_chunks()
        self.n = table.column("n").to_numpy()
        self.size, self.segment = (table.column(c).to_numpy() for c in ("size", "segment"))
        self.block = table.column("block").to_numpy()
        self.text = self.words.to_pylist()
        self.length = np.array([len(w) for w in self.text])
        letters = np.frombuffer("".join(self.text).encode("utf-32-le"), "<u4")
        owner = np.repeat(np.arange(len(self.text)), self.length)
        known, column = np.unique(letters, return_inverse=True)
        self.counts = np.bincount(owner * len(known) + column, minlength=len(self.text) * len(known)) \
            .reshape(-1, len(known)).astype(np.float32)
        self.squares = (self.counts ** 2).sum(axis=1)
        short = np.minimum(self.length, _SHORT)
        self.codes = np.zeros((len(self.text), _SHORT + 1), dtype=np.uint32)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(self.length) - self.length, self.length)
        inside = place < np.repeat(short, self.length)
        self.codes[owner[inside], place[inside]] = letters[inside]

    def near(self, rows: slice, others: slice) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of near words of a block, each in one of its blocks only: the shorter and the other."""
        distance = self.squares[rows, None] + self.squares[None, others] - 2 * self.counts[rows] @ self.counts[others].T
        close = (distance <= 2) & (self.block[rows, None] == self.block[None, others])
        a, b = np.nonzero(close)
        a, b = a + rows.start, b + others.start
        # A pair is taken from its shorter word's side, and once if both are of equal length.
        right = (self.length[a] == self.size[a]) & ((self.length[b] > self.length[a]) | (a < b)) \
            & (self.size[a] == self.size[b]) & (self.segment[a] == self.segment[b])
        a, b = a[right], b[right]
        at = self._edits(a, b)
        pieces = np.minimum(-(-self.size[a] // SEGMENT_LETTERS), MOST_SEGMENTS)
        low, high = (self.size[a] * (self.segment[a] + k) // pieces for k in (0, 1))
        own = (at >= low) & ((at < high) | ((at == high) & (high == self.size[a])))
        return a[own], b[own]

    def _edits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The place of the one edit of each pair, or -1."""
        x, y = self.codes[a], self.codes[b]
        longer = (self.length[b] > self.length[a])[:, None]
        differ = x != y
        at = np.where(differ.any(axis=1), differ.argmax(axis=1), self.length[a])
        moved = np.where(longer[:, :1], x[:, :-1] != y[:, 1:], differ[:, 1:])
        after = np.arange(moved.shape[1])[None, :] + (~longer) >= at[:, None] + (~longer)
        out = np.where((moved & after).any(axis=1) | (~longer[:, 0] & ~differ.any(axis=1)), -1, at)
        for i in np.flatnonzero(self.length[b] > _SHORT):
            found = one_edit(self.text[a[i]], self.text[b[i]])
            out[i] = -1 if found is None else found
        return out


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by block: each word's near words by number, and the most frequent one."""
    for table in _whole_blocks(batches):
        held = _Block(table)
        starts = np.flatnonzero(np.append(True, np.diff(held.block) != 0))
        ends = np.append(starts[1:], len(held.block))
        pairs = []
        low = 0
        while low < len(starts):
            # As many blocks as fit one tile go together; a larger block takes several tiles.
            high = max(low + 1, int(np.searchsorted(ends, starts[low] + TILE, side="right")))
            begin, end = int(starts[low]), int(ends[high - 1])
            for i in range(begin, end, TILE):
                for j in range(begin, end, TILE):
                    pairs.append(held.near(slice(i, min(i + TILE, end)), slice(j, min(j + TILE, end))))
            low = high
        a, b = (np.concatenate(x) for x in zip(*pairs))
        if not len(a):
            continue
        word, other = np.concatenate([a, b]), np.concatenate([b, a])
        # Code points order words as their UTF-8 bytes do.
        rank = np.empty(len(held.text), np.int64)
        rank[np.array(sorted(range(len(held.text)), key=held.text.__getitem__))] = np.arange(len(held.text))
        order = np.lexsort((rank[other], -held.n[other], word))
        word, other = word[order], other[order]
        first = np.flatnonzero(np.append(True, np.diff(word) != 0))
        yield pa.RecordBatch.from_arrays(
            [held.words.take(pa.array(word[first])), pa.array(np.diff(np.append(first, len(word)))),
             held.words.take(pa.array(other[first])), pa.array(held.n[other[first]])], ["word", "n_near", "best", "best_n"])


def _whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in tables that never cut a block, without blocks of one word."""
    held: pa.Table | None = None
    for batch in batches:
        held = pa.concat_tables([*([held] if held is not None else []), pa.Table.from_batches([batch])])
        block = held.column("block").to_numpy()
        change = np.flatnonzero(np.diff(block) != 0)
        if not len(change):
            continue
        cut = int(change[-1]) + 1
        yield from _shared(held.slice(0, cut))
        held = held.slice(cut)
    if held is not None:
        yield from _shared(held)


def _shared(table: pa.Table) -> Iterator[pa.Table]:
    block = table.column("block").to_numpy()
    same = block[1:] == block[:-1]
    kept = np.append(same, False) | np.append(False, same)
    if kept.any():
        yield table.filter(pa.array(kept))


def near_words(words: DataFrame) -> DataFrame:
    """For words that have near ones among ``word``: ``n_near``, and ``best``, the near word of largest ``n``.

    ``words`` has each ``word`` once. Of equally frequent near words the first in code-point order is best.
    """
    dealt = block_rows(words).repartition("block").sortWithinPartitions("block")
    found = dealt.mapInArrow(_neighbours, "word string, n_near bigint, best string, best_n bigint")
    top = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), top.alias("top")).select(
        "word", "n_near", "top.best", (-F.col("top.less")).alias("best_n"))


def word_forms(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """The usual spelling of each word of ``words`` (``word`` and ``n``).

    Adds ``form`` (the best near word if it is ``ratio`` times as frequent, else null), ``root`` (the last of the
    forms that follow from the word), ``n_near`` and ``form_n``. Forms grow in frequency, so no
    chain returns to a word, and its length grows with the logarithm of the counts only.
    """
    words = stored(words, "words")
    near = words.join(near_words(words), "word", "left")
    usual = F.col("best_n") >= ratio * F.col("n")
    forms = stored(near.select("word", F.when(usual, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(usual, F.col("best_n")).alias("form_n")), "word-forms")
    # Every step doubles how far a link reaches, until all links end at a word without a form.
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(links.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with their usual spellings."""
    return word_forms(word_counts(documents(spark, folder)))
