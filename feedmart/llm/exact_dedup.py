"""Exact duplicates by Patricia tries that own their texts.

Texts are equal when their bytes are, after lower-casing A-Z. Every block of a scan first folds its
own copies, so a text that fills a third of the corpus reaches the shuffle once per block. What is
left is dealt out by length and content hash; each partition inserts whole byte strings into a
compressed radix trie, whose terminal nodes hold the owner: the identifier to keep and the number
of rows. A trie that outgrows its memory bound spills its heaviest subtree to a file and finishes
it afterwards.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.tables import documents, stored, text_blocks
from feedmart.llm.words import column_bytes

TRIE_BYTES = 96 << 20


def common_length(a: bytes, b: bytes) -> int:
    """The length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class _Node:
    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes, owner: list | None = None):
        self.label, self.owner, self.children = label, owner, {}


class RadixTrie:
    """Owners of byte strings. An owner is ``[doc_id, key, rows, keys]``; equal strings merge theirs.

    ``limit`` bounds the bytes of labels held at a time. All strings share their first ``skip``
    bytes, which the trie leaves out.
    """

    def __init__(self, largest: bool = True, limit: int = TRIE_BYTES, skip: int = 0):
        self.largest, self.limit, self.skip = largest, limit, skip
        self.root, self.held = _Node(b""), 0
        self.weights: dict[bytes, int] = {}
        self.spilled: dict[bytes, list] = {}

    def insert(self, text: bytes, owner: list) -> None:
        branch = text[self.skip:self.skip + 1]
        if branch in self.spilled:
            self._write(branch, text, owner)
            return
        grown = self._place(text, owner)
        self.held += grown
        self.weights[branch] = self.weights.get(branch, 0) + grown
        if self.held > self.limit and len(text) > self.skip:
            self._spill(max(self.weights, key=self.weights.get))

    def _place(self, text: bytes, owner: list) -> int:
        node, at = self.root, self.skip
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = _Node(text[at:], owner)
                return len(text) - at
            if not text.startswith(child.label, at):
                shared = common_length(child.label, text[at:at + len(child.label)])
                upper = _Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
            at += len(child.label)
            node = child
        node.owner = owner if node.owner is None else self._merged(node.owner, owner)
        return 0

    def _merged(self, a: list, b: list) -> list:
        """The better identifier (none is worst; the least key among equals) and all rows."""
        rank = [(x[0] is not None, x[0]) for x in (a, b)]
        if rank[0] == rank[1]:
            best = a if a[1] <= b[1] else b
        elif rank[0][0] != rank[1][0]:
            best = a if rank[0][0] else b
        else:
            best = a if (a[0] > b[0]) == self.largest else b
        return [best[0], best[1], a[2] + b[2], a[3] + b[3]]

    def _spill(self, branch: bytes) -> None:
        """Move a subtree of the root to a file; later strings of the branch follow it."""
        self.spilled[branch] = [tempfile.TemporaryFile(), None, 0]
        if branch:
            top = self.root.children.pop(branch[0])
            for tail, owner in _terminals(top):
                self._write(branch, b"\0" * self.skip + tail, owner)
        self.held -= self.weights.pop(branch)

    def _write(self, branch: bytes, text: bytes, owner: list) -> None:
        entry = self.spilled[branch]
        tail = text[self.skip:]
        entry[1], entry[2] = (tail, len(tail)) if entry[1] is None else (
            entry[1], min(entry[2], common_length(entry[1], tail)))
        pickle.dump((tail, owner), entry[0])

    def owners(self) -> Iterator[list]:
        """Every string's owner; the tries of spilled subtrees are built one after the other."""
        for _, owner in _terminals(self.root):
            yield owner
        self.root = _Node(b"")
        for file, _, shared in self.spilled.values():
            below = RadixTrie(self.largest, self.limit, shared)
            file.seek(0)
            while True:
                try:
                    below.insert(*pickle.load(file))
                except EOFError:
                    break
            file.close()
            yield from below.owners()


def _terminals(top: _Node) -> Iterator[tuple[bytes, list]]:
    stack = [(top, top.label)]
    while stack:
        node, text = stack.pop()
        if node.owner is not None:
            yield text, node.owner
        stack += [(child, text + child.label) for child in node.children.values()]


def _fold_blocks(largest: bool, schema: pa.Schema):
    """Per block: each row's text key, and each distinct text once with its best identifier."""
    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 36
        for block in text_blocks(batches):
            data, offsets = column_bytes(block.column("text"))
            data = data.tobytes().translate(lower)
            ids = block.column("doc_id").to_pylist()
            trie = RadixTrie(largest, limit=1 << 62)
            cuts = offsets.tolist()
            texts = [data[a:b] for a, b in zip(cuts, cuts[1:])]
            for i, text in enumerate(texts):
                trie.insert(text, [ids[i], i, 1, [i]])
            n = len(ids)
            keys, best = np.zeros(n, np.int64), np.zeros(n, bool)
            whole, rows, digests = [None] * n, [None] * n, [None] * n
            for _, winner, count, members in trie.owners():
                keys[members] = key + winner
                best[winner], whole[winner], rows[winner] = True, texts[winner], count
                digest = hashlib.sha256(texts[winner]).hexdigest()
                for i in members:
                    digests[i] = digest
            key += n
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(schema.field("doc_id").type), pa.array(keys), pa.array(best),
                 pa.array(digests, pa.string()), pa.array(whole, pa.binary()), pa.array(rows, pa.int64())],
                schema=schema)
    return fold


def _own(largest: bool, limit: int, schema: pa.Schema):
    """Per partition: the owner of every text, by the keys under which blocks delivered it."""
    def own(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = RadixTrie(largest, limit)
        for batch in batches:
            for text, doc_id, key, rows in zip(*(batch.column(c).to_pylist() for c in (
                    "whole", "doc_id", "text_key", "rows"))):
                trie.insert(text, [doc_id, key, rows, [key]])
        out: list[tuple] = []
        for doc_id, winner, rows, keys in trie.owners():
            out += [(key, doc_id, winner, rows) for key in keys]
            if len(out) >= 50_000:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in out], schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in out], schema)
    return own


def exact_duplicates(docs: DataFrame, keep: str = "largest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Group equal texts and choose the row that stays.

    ``docs`` needs ``doc_id`` (bigint or string) and ``text``; null counts as the empty text.
    ``keep`` says which doc_id stays: ``largest`` or ``smallest``. Returns a row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text).
    Just one row of each group is kept, also when an identifier repeats; a row without doc_id stays
    only where no equal text has one.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be largest or smallest, not {keep}")
    docs = docs.select("doc_id", "text")
    if docs.schema["doc_id"].dataType.simpleString() not in ("bigint", "string"):
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = pa.string() if kind == "string" else pa.int64()
    folded = pa.schema([("doc_id", id_type), ("text_key", pa.int64()), ("best", pa.bool_()),
                        ("text_sha256", pa.string()), ("whole", pa.binary()), ("rows", pa.int64())])
    owned = pa.schema([("key", pa.int64()), ("keep_id", id_type), ("keep_key", pa.int64()),
                       ("group_size", pa.int64())])
    rows = stored(docs.mapInArrow(
        _fold_blocks(keep == "largest", folded),
        f"doc_id {kind}, text_key bigint, best boolean, text_sha256 string, whole binary, rows bigint"),
        "folded-texts")
    owners = (rows.where("whole is not null")
              .select("doc_id", "text_key", "rows", "whole", F.length("whole").alias("length"),
                      F.substring("text_sha256", 1, 16).alias("content"))
              .repartition("length", "content")
              .mapInArrow(_own(keep == "largest", trie_bytes, owned),
                          f"key bigint, keep_id {kind}, keep_key bigint, group_size bigint"))
    return rows.join(owners, rows["text_key"] == owners["key"]).select(
        "doc_id", "keep_id", "group_size",
        (F.col("best") & (F.col("text_key") == F.col("keep_key"))).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    Rows are found again by doc_id and text, so rows that repeat both leave one.
    """
    low, high = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    stays = exact_duplicates(docs, keep).where("kept")
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), low, high), 256)
    doc_id = F.col("doc_id").cast(stays.schema["doc_id"].dataType).cast("string")
    # A null doc_id adds nothing to the key. Repeats share the join's key, so texts are shuffled once.
    rows = docs.select(F.struct("*").alias("row"), F.concat_ws("/", digest, doc_id).alias("key"))
    stays = stays.select(F.concat_ws("/", "text_sha256", doc_id).alias("key"))
    return rows.join(stays, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents; the largest doc_id stays."""
    return exact_duplicates(documents(spark, folder))
