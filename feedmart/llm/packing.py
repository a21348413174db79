"""Best-fit packing of tokenised documents into training sequences.

A document's tokens and an end token are cut into pieces of at most one sequence; only the first
piece can be shorter. Each task packs the pieces of its own documents, as many at a time as
BUFFER_TOKENS allows, by decreasing length: a segment tree over the remaining capacities finds the
fullest open sequence that still has room in logarithmic time. Every such group of thousands of
sequences leaves about one unfilled. Token ids are made where they are packed and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.tables import documents, text_blocks
from feedmart.llm.tokens import encoder, tokenizer_path

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
#: Tokens that a task packs together, which bounds its memory; every piece counts for PIECE_TOKENS more.
BUFFER_TOKENS = 1 << 24
PIECE_TOKENS = 64
#: Text that a task reads at least, where there is as much; each task leaves a sequence unfilled.
PARTITION_BYTES = 16 << 20
#: Pieces in one batch of results.
BATCH_PIECES = 1024


def _cut(path: str, limit: int, end_token: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(path).ids
        for block in text_blocks(batches):
            rows, numbers, starts, lengths, ids = [], [], [], [], []
            for i, text in enumerate(block.column("text").to_pylist()):
                tokens = np.append(ids_of(text or ""), np.uint32(end_token)).astype("<u4")
                size = (len(tokens) - 1) % limit + 1
                bounds = [0, *range(size, len(tokens) + 1, limit)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(i)
                    numbers.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])
    return cut


def _piece_schema(docs: DataFrame) -> str:
    kind = docs.schema["doc_id"].dataType.simpleString()
    return f"doc_id {kind}, piece int, start bigint, length bigint, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS,
                 end_token: int = END_TOKEN) -> DataFrame:
    """Cut each document's tokens into pieces of at most ``limit``.

    ``docs`` needs ``doc_id`` and ``text`` (null counts as empty, which leaves the end token alone);
    ``tokenizer`` is the path of a vocabulary file that all executors can read. Returns ``doc_id``,
    ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit token ids). Rows that share a doc_id are cut separately.
    """
    return docs.select("doc_id", "text").mapInArrow(_cut(tokenizer, limit, end_token), _piece_schema(docs))


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree of how many there are of each."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, remaining: int, sequence: int) -> None:
        self.open[remaining].append(sequence)
        at = self.size + remaining
        while at:
            self.tree[at] += 1
            at >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the sequence with the least remaining capacity of ``length`` or more."""
        tree, at = self.tree, self.size + length
        if not tree[at]:
            while at & 1 or not tree[at + 1]:  # climb until a right neighbour holds one
                at >>= 1
                if at <= 1:
                    return None
            at += 1
            while at < self.size:
                at = 2 * at if tree[2 * at] else 2 * at + 1
        remaining = at - self.size
        while at:
            tree[at] -= 1
            at >>= 1
        return remaining, self.open[remaining].pop()


def _place(lengths: list[int], capacity: int, sequence: int) -> tuple[list[int], list[int], int]:
    """The sequence and offset of pieces sorted by falling length, and the next free sequence number."""
    bins, places, offsets = OpenSequences(capacity), [], []
    for length in lengths:
        found = bins.take_tightest(length) if length < capacity else None
        if found is None:
            found = capacity, sequence
            sequence += 1
        remaining, place = found
        places.append(place)
        offsets.append(capacity - remaining)
        if remaining > length:
            bins.add(remaining - length, place)
    return places, offsets, sequence


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches of pieces put together up to the size that is packed at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += pc.sum(batch.column("length")).as_py() + PIECE_TOKENS * batch.num_rows
        if size >= BUFFER_TOKENS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _pack(capacity: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for group in _groups(batch for batch in batches if batch.num_rows):
            order = np.argsort(-group.column("length").to_numpy(), kind="stable")
            lengths = group.column("length").to_numpy()[order].tolist()
            places, offsets, sequence = _place(lengths, capacity, sequence)
            for start in range(0, len(order), BATCH_PIECES):
                part = slice(start, start + BATCH_PIECES)
                rows = group.take(pa.array(order[part])).combine_chunks().to_batches()[0]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(places[part], pa.int64()), pa.array(offsets[part], pa.int64())],
                    [*rows.schema.names, "sequence_id", "offset"])
    return pack


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                   end_token: int = END_TOKEN) -> DataFrame:
    """Tokenise documents and give every piece, with its token ids, a sequence and an offset.

    Returns the columns of ``token_pieces``, ``sequence_id`` and ``offset`` (tokens before the piece in
    its sequence; sequences have no gaps). The ids of a sequence's pieces, joined by offset, are the
    sequence. Columns of ``docs`` other than ``doc_id`` and ``text`` are left out. ``docs`` is read twice,
    first for the size of its texts; small partitions are then read together.
    """
    cut, pack = _cut(tokenizer, capacity, end_token), _pack(capacity)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.select("doc_id", "text").coalesce(size // PARTITION_BYTES + 1).mapInArrow(
        lambda batches: pack(cut(batches)), f"{_piece_schema(docs)}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The places of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
