"""Exact duplicates of whole texts, found by compressed radix tries.

Texts are dealt to owners by length and content hash. An owner inserts the full
byte strings into a Patricia trie, so equality is decided on bytes, never on the
hash alone; each terminal node holds the group's size and the identifier that
stays. The dealing task already merges its own copies in a trie of the same kind,
so a text with very many copies reaches its owner as a few partial groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.corpus import read_corpus, text_rows
from fareline.session import job

BLANKS = b" \t\n\x0b\x0c\r"

# Bytes of text an owner keeps in its trie before finished subtrees leave it.
TRIE_BYTES = 24 << 20

_GROUPS = pa.schema([("length", pa.int64()), ("digest", pa.int64()), ("body", pa.binary()),
                     ("n_chars", pa.int64()), ("keep_id", pa.int64()), ("copies", pa.int64())])


class _Node:
    __slots__ = ("label", "children", "group")

    def __init__(self, label: bytes, children: dict, group: tuple | None):
        self.label, self.children, self.group = label, children, group


def _better(a: tuple, b: tuple) -> tuple:
    """The group that keeps the longer original, then the smaller identifier (null last)."""
    def rank(g):
        return (-g[0], g[1] is None, g[1] or 0)
    best = min(a, b, key=rank)
    return best[0], best[1], a[2] + b[2]


class RadixTrie:
    """A compressed trie of byte strings; terminals hold ``(n_chars, keep_id, copies)``."""

    def __init__(self):
        self.root = _Node(b"", {}, None)
        self.bytes = 0

    def insert(self, key: bytes, group: tuple) -> None:
        node, at = self.root, 0
        while True:
            if at == len(key):
                node.group = group if node.group is None else _better(node.group, group)
                return
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = _Node(key[at:], {}, group)
                self.bytes += len(key) - at
                return
            label = child.label
            if key.startswith(label, at):
                node, at = child, at + len(label)
                continue
            shared = _common_prefix(label, key, at)
            upper = _Node(label[:shared], {label[shared]: child}, None)
            child.label = label[shared:]
            node.children[key[at]] = upper
            node, at = upper, at + shared

    def spill(self) -> Iterator[tuple[bytes, tuple]]:
        """Hand out every string, one subtree at a time, and forget it."""
        if self.root.group is not None:
            yield b"", self.root.group
            self.root.group = None
        while self.root.children:
            _, top = self.root.children.popitem()
            stack = [(b"", top)]
            while stack:
                before, node = stack.pop()
                text = before + node.label
                if node.group is not None:
                    yield text, node.group
                stack.extend((text, child) for child in node.children.values())
        self.bytes = 0


def _common_prefix(label: bytes, key: bytes, at: int) -> int:
    """How many leading bytes ``label`` shares with ``key`` from ``at``, by bisection."""
    low, high = 0, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == key[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _digest(body: bytes) -> bytes:
    return hashlib.sha256(body).digest()


def _merge_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strip blanks and merge the copies a task reads itself into partial groups."""
    trie = RadixTrie()
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py()
            trie.insert(text.encode("utf-8").translate(None, BLANKS), (len(text), doc_id, 1))
            if trie.bytes >= TRIE_BYTES:
                yield from _partial_groups(trie)
    yield from _partial_groups(trie)


def _partial_groups(trie: RadixTrie, rows_per_batch: int = 2000) -> Iterator[pa.RecordBatch]:
    rows = []
    for body, (n_chars, keep_id, copies) in trie.spill():
        rows.append((len(body), int.from_bytes(_digest(body)[:8], "big", signed=True), body,
                     n_chars, keep_id, copies))
        if len(rows) == rows_per_batch:
            yield _batch(rows, _GROUPS)
            rows = []
    if rows:
        yield _batch(rows, _GROUPS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)


_OWNED = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()),
                    ("group_size", pa.int64())])


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert an owner's strings, which arrive ordered by length and hash.

    All copies of a text are neighbours, so once the trie is full and a new
    length-and-hash class begins, every subtree is final and can leave.
    """
    trie, current = RadixTrie(), None
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in _GROUPS.names]
        for length, digest, body, n_chars, keep_id, copies in zip(*columns):
            if trie.bytes >= TRIE_BYTES and (length, digest) != current:
                yield from _final_groups(trie)
            current = length, digest
            trie.insert(body, (n_chars, keep_id, copies))
    yield from _final_groups(trie)


def _final_groups(trie: RadixTrie) -> Iterator[pa.RecordBatch]:
    rows = [(_digest(body).hex(), keep_id, copies) for body, (_, keep_id, copies) in trie.spill()]
    if rows:
        yield _batch(rows, _OWNED)


def _text_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [_digest(t.as_py().encode("utf-8").translate(None, BLANKS)).hex()
                   for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.string())],
                                         names=["doc_id", "text_sha256"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after deleting blanks (space, tab to carriage return).

    Of each group the row with the longest original text stays, then the one with
    the smallest ``doc_id``. Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the text without blanks. Null and
    empty texts are equal to each other; a repeated row counts as a further copy, and
    all rows carrying the identifier that stays are marked ``kept``. A null
    ``doc_id`` stays only if its group has no other of that length.
    """
    rows = text_rows(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    partial = rows.mapInArrow(_merge_local, "length long, digest long, body binary, "
                                            "n_chars long, keep_id long, copies long")
    groups = (partial.repartition("length", "digest").sortWithinPartitions("length", "digest")
              .mapInArrow(_own, "text_sha256 string, keep_id long, group_size long"))
    digests = rows.mapInArrow(_text_digests, "doc_id long, text_sha256 string")
    return (digests.join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


@job
def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_duplicates(read_corpus(spark, root, "documents", "doc_id", "text"))
