"""Near-duplicate documents by SimHash, searched in a hierarchical index in Gray order.

A text becomes a fingerprint of 64 bits. In Gray order neighbours differ in few bits, so a
run of neighbours shares most of them. The index puts such runs under one node that holds
the shared bits, nodes under upper nodes alike, and each node keeps only bits that its
parent does not hold. A search adds up differing bits on its way down and leaves a whole
node once there are too many; at a leaf the sum is the exact distance.

Two fingerprints with few differing bits agree in most of their blocks. Every fingerprint
is therefore sent to one index per choice of agreeing blocks, and each link is found in at
least one. An index holds only fingerprints that differ in two blocks, ``2 ** 22`` at most,
however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.corpus import join_counted, map_batches, read_corpus, text_rows
from fareline.llm.textbytes import TextBlock, lower_ascii, text_blocks, word_spans
from fareline.session import job
from fareline.sinks.tables import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DIFFERENCE = 2
# First bit of each block, and the end.
BLOCKS = (0, 11, 22, 33, 44, 54, 64)
# Children of a node, and search steps that a task holds at once.
FANOUT, STEPS = 8, 1 << 20
# Fingerprints from which a task builds its indexes together.
INDEX_ROWS = 1 << 17

_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False


def _shingle_hashes(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each run of words, joined by single blanks, and the text it lies in."""
    block = lower_ascii(block)
    starts, ends, owner = word_spans(block, _WORD_BYTES)
    inside = _WORD_BYTES[block.data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]  # one blank after each word
    body = np.where(inside, block.data, np.uint8(0x20))[kept].tobytes()
    starts_in_body = np.concatenate([[0], np.cumsum(kept)])[starts]
    ends_in_body = starts_in_body + ends - starts
    first = np.searchsorted(owner, np.arange(len(block) + 1))
    runs = np.maximum(np.diff(first) - words + 1, np.minimum(np.diff(first), 1))
    text = np.repeat(np.arange(len(block)), runs)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + first[text]
    end = np.minimum(begin + words, first[text + 1]) - 1
    spans = zip(starts_in_body[begin].tolist(), ends_in_body[end].tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(body[a:b], HASH_SEED) for a, b in spans), np.uint64, len(text)), text


def fingerprints(block: TextBlock, words: int = SHINGLE_WORDS) -> np.ndarray:
    """One fingerprint per text: the bits set in over half of its shingle hashes."""
    hashes, text = _shingle_hashes(block, words)
    votes = np.zeros((len(block), 64), np.int64)
    for first in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[first:first + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        own = text[first:first + (1 << 16)]
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        votes[own[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    won = 2 * votes > np.bincount(text, minlength=len(block))[:, None]
    return np.packbits(won, axis=1).view(">u8").ravel().astype(np.uint64)


class GrayIndex:
    """Trees over groups of fingerprints, each group sorted in Gray order and next to the others."""

    def __init__(self, prints: np.ndarray, groups: np.ndarray):
        self.prints = prints
        # Per level, from the leaves up: bits set in all and in any fingerprint below, first child.
        every, some, group = prints, prints, groups
        levels = [(every, some, np.arange(len(prints) + 1))]
        while len(group) and np.any(group[1:] == group[:-1]):
            starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            place = np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group))))
            heads = np.flatnonzero(place % FANOUT == 0)
            every, some = np.bitwise_and.reduceat(every, heads), np.bitwise_or.reduceat(some, heads)
            group = group[heads]
            levels.append((every, some, np.append(heads, len(place))))
        self.children = [first for _, _, first in levels]
        self.patterns = [every for every, _, _ in levels]
        shared = [~(every ^ some) for every, some, _ in levels]
        self.masks = []
        for level, own in enumerate(shared):
            if level + 1 < len(levels):
                first = self.children[level + 1]
                own = own & ~np.repeat(shared[level + 1], np.diff(first))
            self.masks.append(own)
        # Where the leaves below each node end.
        self.last = [np.arange(1, len(prints) + 1)]
        for first in self.children[1:]:
            self.last.append(self.last[-1][first[1:] - 1])
        self.roots = np.searchsorted(groups[np.searchsorted(groups, group)], groups) if len(group) else groups

    def links(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of fingerprints of one group with at most ``most`` differing bits, each pair once."""
        top = len(self.patterns) - 1
        every = np.arange(len(self.prints))
        waiting = [(top, every, self.roots, np.zeros(len(every), np.int64))] if top else []
        while waiting:
            level, query, node, apart = waiting.pop()
            if len(query) > STEPS // FANOUT:
                half = len(query) // 2
                waiting += [(level, query[s], node[s], apart[s]) for s in (slice(half), slice(half, None))]
                continue
            first, level = self.children[level], level - 1
            count = first[node + 1] - first[node]
            child = np.repeat(first[node] - np.cumsum(count) + count, count) + np.arange(count.sum())
            query, apart = np.repeat(query, count), np.repeat(apart, count)
            later = self.last[level][child] > query + 1
            query, apart, child = query[later], apart[later], child[later]
            apart = apart + np.bitwise_count((self.prints[query] ^ self.patterns[level][child]) & self.masks[level][child])
            near = apart <= most
            query, apart, child = query[near], apart[near], child[near]
            if level == 0:
                yield query, child
            elif len(query):
                waiting.append((level, query, child, apart))


def _union(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of each pair; ``root`` leads every place to the smallest of its tree."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up


def _search(most: int):
    """Link fingerprints of equal ``part`` and ``shared`` bits, reading rows ordered by them and Gray rank."""
    def forest(rows: pa.Table) -> pa.RecordBatch:
        part, shared = rows["part"].to_numpy(), rows["shared"].to_numpy()
        new = np.concatenate([[True], (part[1:] != part[:-1]) | (shared[1:] != shared[:-1])])
        group = np.cumsum(new)
        # A fingerprint alone in its group has no link.
        company = np.bincount(group)[group] > 1
        prints, group = rows["fingerprint"].to_numpy()[company].view(np.uint64), group[company]
        root = np.arange(len(prints))
        for a, b in GrayIndex(prints, group).links(most):
            root = _union(root, a, b)
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(prints[tied].view(np.int64)), pa.array(prints[root[tied]].view(np.int64))],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= INDEX_ROWS:
                rows = pa.Table.from_batches(held).combine_chunks()
                part, shared = rows["part"].to_numpy(), rows["shared"].to_numpy()
                # The last group may go on in the next batch.
                last = int(np.flatnonzero((part != part[-1]) | (shared != shared[-1]))[-1:].sum() + 1)
                if part[0] != part[-1] or shared[0] != shared[-1]:
                    yield forest(rows.slice(0, last))
                    rows = rows.slice(last)
                held, size = rows.to_batches(), 0
        if held:
            yield forest(pa.Table.from_batches(held).combine_chunks())
    return run


def _gray_rank(print_: Column) -> Column:
    """Place of a fingerprint in the Gray sequence: each bit is the parity of itself and all higher ones."""
    return reduce(lambda rank, shift: rank.bitwiseXOR(F.shiftrightunsigned(rank, shift)), (1, 2, 4, 8, 16, 32), print_)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(prints: DataFrame, most: int = MAX_DIFFERENCE) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct ``fingerprint`` values with at most ``most`` differing bits.

    They form spanning forests, so fingerprints that all resemble each other give few links.
    """
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(BLOCKS, BLOCKS[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, len(blocks) - most)]
    shared = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))) for mask in masks])
    keyed = prints.select("fingerprint", _gray_rank(F.col("fingerprint")).alias("rank"),
                          F.posexplode(shared).alias("part", "shared"))
    return (keyed.repartition("part", "shared").sortWithinPartitions("part", "shared", "rank")
            .select("part", "shared", "fingerprint").mapInArrow(_search(most), "a long, b long").distinct())


def simhash_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MAX_DIFFERENCE) -> DataFrame:
    """Components of documents whose fingerprints differ in at most ``most`` bits.

    Words lie between blanks, with A-Z in lower case. Shingles are runs of ``words`` words, repeats
    included; a text with fewer words is one shingle. Returns per row ``doc_id``, ``fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest ``doc_id`` reachable over links.

    Null, empty and blank texts have the fingerprint zero and are linked like any other. A row
    without ``doc_id`` links others but names no component, so its own is null if no other
    identifier is reachable.
    """
    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprints(block, words) for block in text_blocks(batch.column("text"))]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(prints).view(np.int64))],
                                          names=["doc_id", "fingerprint"])

    rows = text_rows(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    sketches = materialize(map_batches(rows, sketch, "doc_id long, fingerprint long"), "simhash-prints")
    prints = materialize(sketches.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"),
                                                             F.count(F.lit(1)).alias("copies")), "simhash-distinct")
    joined = connected_components(fingerprint_links(prints.select("fingerprint"), most))
    groups = materialize(prints.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                         .withColumn("component", F.coalesce("component", "fingerprint")), "simhash-groups")
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("members"))
    named = join_counted(groups.select("fingerprint", "copies", "component"), names, "component", "members")
    return (join_counted(sketches, named.select("fingerprint", "copies", "component_id"), "fingerprint", "copies")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


@job
def simhash_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all ``documents`` by their fingerprints."""
    return simhash_duplicates(read_corpus(spark, root, "documents", "doc_id", "text"))
