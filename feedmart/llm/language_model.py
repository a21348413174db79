"""A language model of whole texts by logistic context mixing.

A text is its sequence of lower-cased words and an end. Every word is spelled as a row of bits, and a
text's probability is the product of its bits' probabilities:

- a frequent word has a code of its own, shorter the more frequent it is; any other word is an escape
  code followed by its bytes, which have such codes too;
- predictors look up a bit's context, hashed, in tables of how often a 0 and a 1 followed it in the
  training texts. For codes the contexts are the words before (none, the last, the last two), for bytes
  those before in the word;
- the predictors' log-odds are added with weights from a set that the bit's place chooses. The weights are learned online: each piece of text is predicted from the
  ones before it and then added to the tables;
- the mixed probability is refined by how often bits came true at that level with as many known
  contexts.

Within a text the model adapts: the words so far are mixed into its predictions by their number.

Tables of a fixed size can't tell the long contexts of a large corpus apart. So a text is also cut into
passages of some words, and the probability of each from its words is mixed with how often the same
passage stands in the training texts. A training text doesn't count its own passages, which it would
otherwise always find.

Counts of words and passages grow with the corpus and stay in Spark. Tasks receive the tables and the
codes of the most frequent words, both of a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.labelled import in_fold, sigmoid
from feedmart.llm.tables import documents, stored, text_blocks
from feedmart.llm.words import Words, find_words, hash_ranges, mix

FOLDS, HELD_OUT = 7, 2
#: The end of a text in place of a word's hash.
END = np.uint64(1)
#: Words before that each predictor of a code looks at, and bytes before for those of a byte.
WORD_CONTEXTS = ((), (1,), (1, 2))
BYTE_CONTEXTS = (1, 2, 4)
PREDICTORS = len(WORD_CONTEXTS)
TABLE_BITS = 21
#: Tables are summed in pieces of so many slots.
PIECE = 1 << 17
LEVELS = 24
#: Log-odds are kept as whole multiples of this, from -127 to 127.
ODDS_STEP = np.float32(1 / 12)
LEARNING_RATE = 0.3
#: Words that are mixed at a time, and text after which a task's predictions follow its tables.
STEP_WORDS, REFRESH_WORDS = 1 << 14, 1 << 19
#: Words that have codes, at most.
FREQUENT_WORDS = 1 << 19
#: Words of the model that weigh as much as one word of the text so far.
MEMORY = 2_000
#: Words of a passage, on average; a power of 2.
PASSAGE_WORDS = 32
#: A passage that makes up more than this share of all is common, and its rows are dealt over so many keys.
COMMON_SHARE, COMMON_KEYS = 1 / 4096, 64
#: What is counted in the training texts.
WORD, PASSAGE, BYTE = range(3)
#: Places of a bit in a code with weights of their own.
PLACES = 32
#: Text that is prepared for mixing at a time.
BLOCK_BYTES = 2 << 20


def bit_codes(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and their sizes: about -log2(p) bits for what makes up a share p of all."""
    exact = np.log2(n.sum() / n)
    # Rounding up always leaves room for all codes, and often for some that are rounded down.
    for less in np.arange(15, -1, -1) / 16:
        sizes = np.ceil(exact - less).astype(np.int8)  # small numbers sort fast
        if (0.5 ** sizes).sum() <= 1:
            break
    by_size = np.argsort(sizes, kind="stable")
    room = 0.5 ** sizes[by_size]
    codes = np.empty(len(n), np.int64)
    codes[by_size] = (np.cumsum(room) - room) * 2.0 ** sizes[by_size]
    return codes, sizes


@dataclass
class Codes:
    """Training counts and bit codes of the frequent words, by hash; the escape code comes last.

    ``letters`` are the codes and sizes of the 256 bytes.
    """

    keys: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    letters: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, others: int, letters: np.ndarray) -> "Codes":
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        # Bytes that training lacks get codes of moderate size.
        return cls(keys, counts, *bit_codes(np.append(counts, others + 1)), bit_codes(letters + letters.sum() / 4096 + 1))

    def find(self, text: "Text") -> np.ndarray:
        """The place of each word, that of the escape code for words without one."""
        found = np.full(len(text.hashes), len(self.keys))
        if len(self.keys):
            hashes = text.hashes[text.order]  # in order, which makes the search fast
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            found[text.order] = np.where(self.keys[at] == hashes, at, len(self.keys))
        return found


def _slots(predictor: int, hashes: np.ndarray) -> np.ndarray:
    """The slots of hashed contexts in a predictor's part of the tables."""
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64) + (predictor << TABLE_BITS)


@dataclass
class Symbols:
    """Bit codes with their hashed contexts, longest first, and the word that each belongs to."""

    codes: np.ndarray
    sizes: np.ndarray
    contexts: np.ndarray  # predictors x symbols: the context's first slot in the tables, laid end to end
    word: np.ndarray
    kind: int

    def bits(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each place in the codes: its number, the bits there, and their table slots by predictor."""
        longest = int(self.sizes[0]) if len(self.sizes) else 0
        codes, reach = self.codes << (longest - self.sizes), np.cumsum(np.bincount(self.sizes)[::-1])[::-1]
        for j in range(longest):
            n = int(reach[j + 1])
            prefix = codes[:n] >> (longest - 1 - j)
            node = (((prefix >> 1) + (1 << j)) * 0x9E3779B1 >> 11) & ((1 << TABLE_BITS) - 1)
            yield self.kind * PLACES + min(j, PLACES - 1), prefix & 1, self.contexts[:, :n] ^ node


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words with an end after each text, and the places of the ends."""
    last = np.cumsum(words.counts + 1) - 1
    hashes = np.full(len(words.hashes) + len(last), END)
    inner = np.ones(len(hashes), bool)
    inner[last] = False
    hashes[inner] = words.hashes
    return hashes, last


def passages(hashes: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each passage begins, and its hash, from what ``with_ends`` returns.

    Two words in a row decide whether a passage closes after them, so equal runs of words in different
    places have the same passages but for the first.
    """
    before = np.concatenate([[END], hashes[:-1]])
    closes = (hashes ^ (before >> np.uint64(7))) & np.uint64(PASSAGE_WORDS - 1) == 0
    closes[last] = True
    ends = np.flatnonzero(closes) + 1
    first = np.concatenate([[0], ends[:-1]])
    place = (np.arange(len(hashes)) - np.repeat(first, ends - first)).astype(np.uint64)
    return first, mix(np.add.reduceat(mix(hashes + place * np.uint64(0x9E3779B97F4A7C15)), first))


@dataclass
class Text:
    """The words and ends of a block of texts in order."""

    words: Words
    document: np.ndarray
    place: np.ndarray  # from 0 in each text
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    last: np.ndarray  # where each text ends
    order: np.ndarray  # by hash, equal words as they stand

    @classmethod
    def of(cls, column: pa.Array) -> "Text":
        words = find_words(column)
        sizes = words.counts + 1
        hashes, last = with_ends(words)
        document = np.repeat(np.arange(len(sizes)), sizes)
        inner = np.ones(len(document), bool)
        inner[last] = False
        starts, ends = np.zeros(len(document), np.int64), np.zeros(len(document), np.int64)
        starts[inner], ends[inner] = words.starts, words.ends
        order = np.argsort(hashes)
        runs = np.cumsum(np.diff(hashes[order], prepend=hashes[order[:1]]) != 0)
        order = np.sort((runs << 32) + order) & 0xFFFFFFFF  # faster than a stable sort of the hashes
        return cls(words, document, np.arange(len(document)) - (last - sizes + 1)[document], hashes, starts, ends,
                   last, order)

    def earlier(self) -> np.ndarray:
        """How often each word stood before in its text."""
        hashes, document = self.hashes[self.order], self.document[self.order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
        first = np.flatnonzero(new)
        out = np.empty(len(hashes), np.int64)
        out[self.order] = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
        return out

    def symbols(self, codes: Codes, found: np.ndarray, low: int, high: int) -> Iterator[Symbols]:
        """The codes of the words ``low`` to ``high``, then the bytes of those that have none."""
        place, before = self.place[low:high], {}
        for k in (1, 2):
            at = np.arange(low, high) - k
            before[k] = np.where(place >= k, self.hashes[np.maximum(at, 0)], END)
        order = np.argsort(-codes.sizes[found[low:high]], kind="stable")
        contexts = np.empty((PREDICTORS, high - low), np.int64)
        for i, looks in enumerate(WORD_CONTEXTS):
            seed = np.full(high - low, i + 1, np.uint64)
            for k in looks:
                seed = mix(seed * np.uint64(0x9E3779B97F4A7C15) + before[k])
            contexts[i] = _slots(i, seed)[order]
        mine = found[low:high][order]
        yield Symbols(codes.codes[mine], codes.sizes[mine], contexts, order, 0)

        spelled = np.flatnonzero(found[low:high] == len(codes.keys))
        starts, sizes = self.starts[low:high][spelled], (self.ends - self.starts)[low:high][spelled] + 1
        last = np.cumsum(sizes)
        word = np.repeat(np.arange(len(spelled)), sizes)
        at, begin = np.arange(len(word)), (last - sizes)[word]
        data = np.full(len(word), 0x20, np.uint8)  # a space closes each word
        inner = np.ones(len(word), bool)
        inner[last - 1] = False
        data[inner] = self.words.data[(starts[word] + at - begin)[inner]]
        letters, bits = codes.letters
        order = np.argsort(-bits[data], kind="stable")
        contexts = np.stack([
            _slots(i, mix(hash_ranges(data, np.maximum(begin, at - k), at) + np.uint64(k)))[order]
            for i, k in enumerate(BYTE_CONTEXTS)])
        yield Symbols(letters[data[order]], bits[data[order]], contexts, spelled[word][order], 1)


class Mixer:
    """The log-odds of a 1 after each context, the mixing weights and the refinement."""

    def __init__(self, counts: np.ndarray):
        middle = (np.arange(LEVELS) - (LEVELS - 1) / 2) / 2
        self.weights = np.full((2 * PLACES, PREDICTORS), 1.5 / PREDICTORS, np.float32)
        self.refined = np.tile(sigmoid(middle).astype(np.float32), (2 * PLACES, PREDICTORS + 1, 1))
        self.follow(counts)

    def follow(self, counts: np.ndarray) -> None:
        """Take the log-odds from how often a 0 and a 1 followed (predictors x slots x 2)."""
        self.odds = np.concatenate([
            np.rint(np.clip(np.log((ones + 0.3) / (zeros + 0.3)) / ODDS_STEP, -127, 127)).astype(np.int8)
            for zeros, ones in (table.T for table in counts)])

    def mixed(self, gate: int, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each predictor's log-odds in steps, their weighted sum, and its cell in the refinement."""
        steps = self.odds.take(slots, mode="clip")
        odds = steps.astype(np.float32)
        total = sum(w * o for w, o in zip(self.weights[gate] * ODDS_STEP, odds))
        known = sum((steps != 0).view(np.int8))
        cells = np.clip(total * 2 + np.float32(LEVELS / 2), 0, LEVELS - 1).astype(np.int8) + known * np.int8(LEVELS)
        return odds, total, cells.astype(np.int64)

    def learn(self, symbols: Symbols, counts: np.ndarray, seen: np.ndarray) -> None:
        """Predict the symbols, adjust the weights, and add what came true to ``counts`` and ``seen``."""
        flat = counts.reshape(-1)
        for gate, bit, slots in symbols.bits():
            odds, mixed, cells = self.mixed(gate, slots)
            error = bit.astype(np.float32) - sigmoid(mixed)
            # Sums in this thread: a matrix product would start others for arrays of this length.
            self.weights[gate] += LEARNING_RATE / max(len(bit), 1) * ODDS_STEP * np.einsum("pn,n->p", odds, error)
            slots *= 2
            slots += bit
            np.add.at(flat, slots.reshape(-1), np.int32(1))
            seen[gate] += np.bincount(2 * cells + bit, minlength=seen[gate].size).reshape(seen[gate].shape)

    def log10(self, symbols: Symbols, n_words: int) -> np.ndarray:
        """The base-10 logarithm of the probability that the symbols add to each word."""
        total = np.zeros(len(symbols.word), np.float32)
        for gate, bit, slots in symbols.bits():
            _, mixed, cells = self.mixed(gate, slots)
            one = (sigmoid(mixed) + self.refined[gate].reshape(-1).take(cells, mode="clip")) / 2
            # The probability of the bit that came: that of a 1, or what it leaves.
            total[:len(bit)] += np.log10(np.abs((1 - bit).astype(np.float32) - np.clip(one, 1e-6, 1 - 1e-6)))
        return np.bincount(symbols.word, total, n_words)


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the pieces of equal place, from batches sorted by place."""
    def row(place: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                          ["place", "counts"])
    last, total = None, None
    for batch in batches:
        for place, piece in zip(batch.column("place").to_pylist(), batch.column("counts")):
            piece = np.frombuffer(piece.as_buffer(), "<f4")
            if place != last and last is not None:
                yield row(last, total)
            total = total + piece if place == last else piece
            last = place
    if last is not None:
        yield row(last, total)


def fit_mixing(texts: DataFrame, codes) -> Mixer:
    """Learn tables and weights from the whole texts in column ``text``, with broadcast ``codes``.

    As many tasks as the cluster has cores learn side by side. Their counts are added up and their
    weights averaged by the number of words that each has read.
    """
    spark = texts.sparkSession

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((PREDICTORS, 1 << TABLE_BITS, 2), np.int32)
        seen = np.zeros((2 * PLACES, PREDICTORS + 1, LEVELS, 2))
        model, n, followed = Mixer(counts), 0, 0
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            text = Text.of(block.column("text"))
            found, low = codes.value.find(text), 0
            while low < len(found):
                if n - followed >= min(followed, REFRESH_WORDS) and n:
                    model.follow(counts)
                    followed = n
                high = min(len(found), low + min(STEP_WORDS, n + 256))
                for symbols in text.symbols(codes.value, found, low, high):
                    model.learn(symbols, counts, seen)
                n, low = n + high - low, high
        if n:
            pieces = counts.reshape(-1, 2 * PIECE)
            for place, piece in enumerate(pieces):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place], pa.int32()), pa.array([piece.astype("<f4").tobytes()], pa.binary())], ["place", "counts"])
            learned = np.concatenate([[n], n * model.weights.ravel(), seen.ravel()]).astype("<f4")
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(pieces)], pa.int32()), pa.array([learned.tobytes()], pa.binary())], ["place", "counts"])

    schema = "place int, counts binary"
    parts = (texts.select("text").coalesce(spark.sparkContext.defaultParallelism).mapInArrow(learn, schema)
             .repartition("place").sortWithinPartitions("place").mapInArrow(_summed, schema).collect())
    counts = np.zeros((PREDICTORS, 1 << TABLE_BITS, 2), np.float32)
    pieces, learned = counts.reshape(-1, 2 * PIECE), None
    for place, values in parts:
        values = np.frombuffer(values, "<f4")
        if place < len(pieces):
            pieces[place] = values
        else:
            learned = values
    model = Mixer(counts)
    if learned is not None:
        cut = 1 + model.weights.size
        model.weights = (learned[1:cut] / learned[0]).reshape(model.weights.shape)
        seen = learned[cut:].reshape(*model.refined.shape, 2)
        model.refined = (seen[..., 1] + 4 * model.refined) / (seen.sum(axis=-1) + 4)
    return model


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word of a block, ends included, each passage and each byte stands there."""
    for block in text_blocks(batches):
        words = find_words(block.column("text"))
        tokens, last = with_ends(words)
        for kind, (hashes, counts) in (
                (WORD, np.unique(tokens, return_counts=True)),
                (PASSAGE, np.unique(passages(tokens, last)[1], return_counts=True)),
                (BYTE, (np.arange(256, dtype=np.uint64), np.bincount(words.data, minlength=256)))):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(hashes), kind, np.int8)), pa.array(hashes.view(np.int64)),
                 pa.array(counts.astype(np.int64))], ["kind", "hash", "n"])


def frequent_words(counts: DataFrame, tokens: int, letters: np.ndarray) -> Codes:
    """Codes for the most frequent words of ``counts`` (``hash``, ``n``), as many as fit.

    Words that occur once have none: they show how likely a new word is and how it is spelled.
    """
    counts = counts.where("n > 1")
    level = F.floor(16 * F.log2("n"))
    room, least = FREQUENT_WORDS, math.inf
    for found in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= found["count"]
        if room < 0:
            break
        least = found["level"]
    table = counts.where(level >= F.lit(float(least))).select("hash", "n").toArrow()
    n = table.column("n").to_numpy()
    return Codes.of(table.column("hash").to_numpy().view(np.uint64), n, tokens - int(n.sum()), letters)


def log_rising(x: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The base-10 logarithm of x (x + 1) ... (x + n - 1) for positive x."""
    def gamma(y: np.ndarray) -> np.ndarray:
        # Stirling's series, moved up where it is exact enough.
        low = np.log(np.prod(y[None, :] + np.arange(6)[:, None], axis=0))
        y = y + 6
        return (y - 0.5) * np.log(y) - y + 0.918938533204673 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - low
    out = np.log10(x) * (n > 0)
    more = n > 1
    out[more] += (gamma(x[more] + n[more]) - gamma(x[more] + 1)) / math.log(10)
    return out


@dataclass
class PassageCounts:
    """How often passages stand in the training texts: ``hash`` and ``n``, common ones under several keys.

    The chance that a passage is new is estimated by the share of those that occur once.
    """

    counts: DataFrame
    common: np.ndarray
    new: float
    total: int

    @classmethod
    def of(cls, counts: DataFrame) -> "PassageCounts":
        total, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1)).first()
        common = F.col("n") > total * COMMON_SHARE
        hashes = counts.where(common).select("hash").toArrow().column("hash").to_numpy().view(np.uint64)
        keys = F.when(common, F.transform(F.sequence(F.lit(0), F.lit(COMMON_KEYS - 1)), F.col("hash").bitwiseXOR))
        return cls(counts.select(F.explode(F.coalesce(keys, F.array("hash"))).alias("hash"), "n"),
                   np.sort(hashes), (once + 1) / (total + 2), total)

    def gains(self, found: DataFrame) -> DataFrame:
        """By ``row``, what the counts add to the score of its ``passages``."""
        known = found.select("row", F.inline("passages")).join(self.counts, "hash").where("n > own")
        # log10(new * p + (1 - new) * n / total) without log10(new * p), which the score holds.
        more = F.log10((F.col("n") - F.col("own")) * F.lit((1 - self.new) / max(self.total, 1))) - F.col("log")
        return known.groupBy("row").agg(
            F.sum(F.greatest(more, F.lit(0.0)) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(more)))).alias("gain"))


def _score(model, codes, tokens: int, kinds: int, common: np.ndarray, new: float):
    """Per text, the model's score, the add-one estimate of its frequent words, its other words and its passages.

    A passage has its key in the counts, how many of those are of the text itself, and its score as a new one.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        table = codes.value
        base = np.log10((np.append(table.counts, 0) + 1) / (tokens + kinds + 1))
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            text, size = Text.of(block.column("text")), block.num_rows
            found = table.find(text)
            log = np.zeros(len(found))
            for low in range(0, len(found), STEP_WORDS):
                high = min(len(found), low + STEP_WORDS)
                for symbols in text.symbols(table, found, low, high):
                    log[low:high] += model.value.log10(symbols, high - low)
            # Words of the text so far predict its next ones, each as one of MEMORY words of the model would.
            earlier = text.earlier()
            own = np.where(earlier > 0, np.log10(MEMORY * 10 ** np.maximum(log, -300) + np.maximum(earlier, 1)),
                           log + math.log10(MEMORY))
            n_words = text.words.counts + 1
            first, keys = passages(text.hashes, text.last)
            document = text.document[first]
            _, same, times = np.unique(mix(keys + document.astype(np.uint64)), return_inverse=True, return_counts=True)
            trained = block.column("trained").to_numpy(zero_copy_only=False)
            score = (np.add.reduceat(own, first) + math.log10(new)
                     - log_rising(float(MEMORY) + text.place[first], np.diff(np.append(first, len(own)))))
            keys ^= np.where(np.isin(keys, common), document % COMMON_KEYS, 0).astype(np.uint64)
            parts = pa.StructArray.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array((times[same] * trained[document]).astype(np.int32)),
                 pa.array(score.astype(np.float32))], ["hash", "own", "log"])
            ends = np.concatenate([[0], np.cumsum(np.bincount(document, minlength=size))]).astype(np.int32)
            rare = found == len(table.keys)
            cuts = np.concatenate([[0], np.cumsum(np.bincount(text.document[rare], minlength=size))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(size)), block.column("doc_id"), pa.array(n_words),
                 pa.array(np.bincount(text.document, text.ends - text.starts + 1, size).astype(np.int64)),
                 pa.array(np.bincount(text.document[~rare], minlength=size)),
                 pa.array(np.bincount(text.document[~rare], base[found[~rare]], size)),
                 pa.array(np.bincount(document, score, size)),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(text.hashes[rare].view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(ends), parts)],
                ["row", "doc_id", "n_tokens", "n_bytes", "known", "base", "score", "rare", "passages"])
            row += size
    return score


def score_texts(docs: DataFrame, trained: Column) -> DataFrame:
    """Learn from the documents where ``trained`` holds and score the whole texts of all.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those that occur in training),
    ``train_tokens``, ``base_score`` (add-one estimate), ``score`` (the model) and ``bits_per_byte`` of
    the words, each with one separator. Scores are base-10 logarithms. Null texts count as empty, and score just their end.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    trained = F.coalesce(trained, F.lit(False))
    training = docs.where(trained).select("text")
    found = stored(training.mapInArrow(_counts, "kind tinyint, hash bigint, n bigint")
                   .groupBy("kind", "hash").agg(F.sum("n").alias("n")), "counts")
    counts = found.where(F.col("kind") == WORD).select("hash", "n")
    repeated = PassageCounts.of(found.where(F.col("kind") == PASSAGE))
    letters = np.zeros(256)
    for row in found.where(F.col("kind") == BYTE).collect():
        letters[row["hash"]] = row["n"]
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    codes = spark.sparkContext.broadcast(frequent_words(counts, tokens, letters))
    model = spark.sparkContext.broadcast(fit_mixing(training, codes))
    sums = stored(docs.select("doc_id", "text", trained.alias("trained")).mapInArrow(
        _score(model, codes, tokens, kinds, repeated.common, repeated.new),
        f"row bigint, doc_id {kind}, n_tokens bigint, n_bytes bigint, known bigint, base double, score double, "
        "rare array<bigint>, passages array<struct<hash: bigint, own: int, log: float>>"), "text-sums")
    n = F.coalesce("n", F.lit(0))
    more = (sums.select("row", F.explode("rare").alias("hash")).join(counts, "hash", "left").groupBy("row").agg(
        F.count_if(n > 0).alias("more_known"), F.sum(F.log10((n + 1) / F.lit(tokens + kinds + 1))).alias("more_base")))
    sums = sums.join(more, "row", "left").join(repeated.gains(sums), "row", "left").withColumn(
        "score", F.col("score") + F.coalesce("gain", F.lit(0.0)))
    return sums.select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0))).alias("base_score"), "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents, learned outside the held-out fold."""
    held_out = in_fold("doc_id", FOLDS, HELD_OUT)
    scored = score_texts(documents(spark, folder), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")
