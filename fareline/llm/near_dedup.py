"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of hash groups are computed per text. Every pair of a group from
the first and one from the second is a table key, so ten and ten groups serve a hundred
tables while only twenty groups are hashed. Texts that share a key are candidates. They
are gathered into clusters, and within a cluster every link is decided on the full sets of
shingles, so a shared key alone never joins two texts.

No step emits the pairs of a group: texts of one key form a star, and a cluster is compared
block by block, each block handing on a spanning forest of its links. Sets that are connected
within their blocks are not compared again across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.corpus import map_batches, read_corpus, text_rows
from fareline.llm.textbytes import TextBlock, lower_ascii, mix, text_blocks, word_spans
from fareline.session import job
from fareline.sinks.tables import materialize

# Hash groups per collection and minimum hashes per group. At a likeness of 0.85 a pair
# shares no key with a probability below 0.0002, at 0.8 below 0.002.
GROUPS, ROWS = 10, 3
# Shingles of a cluster that are compared in one task; larger clusters are cut into blocks.
BLOCK_SHINGLES = 1_000_000
# Texts in clusters up to this number are announced to every task instead of shuffling all texts.
BROADCAST_ROWS = 500_000

_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False
_FACTORS = np.random.default_rng(85).integers(1, 1 << 63, (2, GROUPS * ROWS), dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _shingles(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes ordered by text, and where each text's begin (one more than texts)."""
    block = lower_ascii(block)
    starts, ends, owner = word_spans(block, _WORD_BYTES)
    words = block.hashes(starts, ends)
    first = np.searchsorted(owner, np.arange(len(block) + 1))
    counts = np.diff(first)
    joined = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        joined = joined * _STEP + words[k:k + len(joined)]
    inside = owner[:len(joined)] == owner[size - 1:]
    hashes, texts = mix(joined[inside]), owner[:len(joined)][inside]
    # A text with fewer words is one shingle of all of them.
    few = np.flatnonzero((counts > 0) & (counts < size))
    single = np.zeros(len(few), np.uint64)
    for i, text in enumerate(few):
        for word in words[first[text]:first[text + 1]]:
            single[i:i + 1] = single[i:i + 1] * _STEP + word
    hashes = np.concatenate([hashes, mix(single + counts[few].astype(np.uint64))])
    texts = np.concatenate([texts, few])
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    hashes, texts = hashes[new], texts[new]
    return hashes, np.searchsorted(texts, np.arange(len(block) + 1))


def _set_names(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name of each text's set; equal sets have equal names."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ _STEP), dtype=np.uint64)])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _keys(hashes: np.ndarray, bounds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One key per text and hash group; rows of texts without shingles are meaningless."""
    out = np.zeros((len(bounds) - 1, GROUPS), np.uint64)
    full = np.flatnonzero(np.diff(bounds) > 0)
    if len(full):
        for i, factor in enumerate(factors):
            least = np.minimum.reduceat(hashes * factor, bounds[full])
            out[full, i // ROWS] = out[full, i // ROWS] * _STEP + mix(least)
    return mix(out).view(np.int64)


def _sketches(rows: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``node`` (name of the set), ``n_shingles`` and the keys ``left`` and ``right``."""
    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for block in text_blocks(batch.column("text"), 1 << 18):
            hashes, bounds = _shingles(block, size)
            parts.append((_set_names(hashes, bounds), np.diff(bounds).astype(np.int64),
                          *(_keys(hashes, bounds, f) for f in _FACTORS)))
        node, sizes, *sides = (np.concatenate(p) for p in zip(*parts))
        offsets = np.arange(len(node) + 1, dtype=np.int32) * GROUPS
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), pa.array(node), pa.array(sizes),
             *(pa.ListArray.from_arrays(pa.array(offsets), pa.array(s.ravel())) for s in sides)],
            names=["doc_id", "row", "node", "n_shingles", "left", "right"])
    return map_batches(rows, sketch, "doc_id long, row long, node long, n_shingles long, left array<long>, right array<long>")


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the texts of each key to its first one, reading rows ordered by key.

    Range partitions may cut a key in two, so the first and last key of a task are also
    reported with their hubs.
    """
    key = hub = None
    for batch in batches:
        keys, nodes = (batch.column(i).to_numpy() for i in (0, 1))
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        hubs = nodes[starts]
        opening = key is None
        if keys[0] == key:
            hubs[0] = hub
        hubs_of_rows = np.repeat(hubs, np.diff(np.append(starts, len(keys))))
        key, hub = keys[-1], hubs[-1]
        linked = nodes != hubs_of_rows
        edges = np.unique(np.stack([nodes[linked], hubs_of_rows[linked]], 1), axis=0)
        ends = [(keys[0], hubs[0])] * opening + [(key, hub)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(edges[:, 0], [h for _, h in ends])), pa.array(np.append(edges[:, 1], [h for _, h in ends])),
             pa.array([None] * len(edges) + [int(k) for k, _ in ends], pa.int64())], names=["a", "b", "cut_key"])


def _candidate_edges(sets: DataFrame) -> DataFrame:
    keys = (sets.select("node", "right", F.posexplode("left").alias("i", "x"))
            .select("node", "i", "x", F.posexplode("right").alias("j", "y"))
            .select(F.xxhash64("i", "x", "j", "y").alias("key"), "node"))
    stars = materialize(keys.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
                        .mapInArrow(_stars, "a long, b long, cut_key long"), "near-stars")
    cut = stars.where("cut_key IS NOT NULL").select("cut_key", "b").distinct()
    hubs = cut.groupBy("cut_key").agg(F.min("b").alias("a"))
    return stars.where("cut_key IS NULL").select("a", "b").union(cut.join(hubs, "cut_key").select("a", "b"))


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A root per set such that sets share a root if links connect them (links: enough overlap)."""
    sizes = np.array([len(s) for s in sets])
    root = np.arange(len(sets))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(codes, kind="stable")
    members, first = owner[order], np.searchsorted(codes[order], np.arange(codes.max() + 2))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(1, len(sets)):
        own = codes[bounds[i]:bounds[i + 1]]
        begin, count = first[own], first[own + 1] - first[own]
        places = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(members[places], minlength=len(sets))[:i]
        near = np.flatnonzero(100 * shared >= percent * (sizes[:i] + sizes[i] - shared))
        if len(near):
            joined = np.append(root[near], root[i])
            root[np.isin(root, joined)] = joined.min()
    return root


def _compare(percent: int):
    """Compare the sets of each block, reading rows ordered by block."""
    def forest(nodes: list[int], sets: list[bytes]) -> pa.RecordBatch | None:
        names = np.array(nodes, np.int64)
        names, at = np.unique(names, return_index=True)
        root = _linked([np.frombuffer(sets[i], np.uint64) for i in at], percent)
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(names[tied]), pa.array(names[root[tied]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, sets = None, [], []
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("cluster", "i", "j")))
            for key, node, hashes in zip(keys, batch.column("node").to_pylist(), batch.column("hashes").to_pylist()):
                if key != block and nodes:
                    yield forest(nodes, sets)
                    nodes, sets = [], []
                block = key
                nodes.append(node)
                sets.append(hashes)
        if nodes:
            yield forest(nodes, sets)
    return run


def _compared(docs: DataFrame, dealt: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between sets that share a block of ``cluster``, ``i`` and ``j``, reduced to a spanning forest per block.

    ``dealt`` has a row per set and block: ``node``, ``row`` (a document with that set) and the block.
    """
    chosen = dealt.select("row").distinct()
    chosen = F.broadcast(chosen) if chosen.count() <= BROADCAST_ROWS else chosen

    def hashes(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes, bodies = [], []
        for block in text_blocks(batch.column("text"), 1 << 18):
            found, bounds = _shingles(block, size)
            nodes.append(_set_names(found, bounds))
            bodies += [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(bodies, pa.binary())],
                                          names=["node", "hashes"])

    full = map_batches(docs.join(chosen, "row", "left_semi"), hashes, "node long, hashes binary")
    return (full.join(dealt.drop("row"), "node").repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j")
            .mapInArrow(_compare(percent), "a long, b long"))


def _blocks(total: Column) -> Column:
    return F.ceil(total / BLOCK_SHINGLES).cast("int")


def _across_blocks(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Deal the sets of large clusters so that all sets meet that are not yet known to be connected.

    The largest connected part of a cluster needs no comparison with itself: each of its sets
    meets only the others, which are few where a cluster holds copies of one text.
    """
    parts = connected_components(linked.join(members.select(F.col("node").alias("a")), "a", "left_semi"))
    members = (members.join(parts.withColumnRenamed("component", "part"), "node", "left")
               .withColumn("part", F.coalesce("part", "node")))
    sizes = (members.groupBy("cluster", "part").agg(F.sum("n_shingles").alias("total")).groupBy("cluster")
             .agg(F.max_by("part", F.struct("total", "part")).alias("main"), F.max("total").alias("most"),
                  F.sum("total").alias("all")).where("most < all")
             .select("cluster", "main", _blocks(F.col("most")).alias("inner"),
                     _blocks(F.col("all") - F.col("most")).alias("outer")))
    # Blocks of the main part come first, then those of all other sets.
    main, name = F.col("part") == F.col("main"), F.xxhash64("node")
    own = F.when(main, F.pmod(name, "inner")).otherwise(F.col("inner") + F.pmod(name, "outer")).cast("int")
    others = F.sequence(F.when(main, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    return (members.join(sizes, "cluster").withColumn("own", own)
            .withColumn("other", F.explode(F.array_remove(others, F.col("own"))))
            .select("node", "row", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def _links(docs: DataFrame, sets: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect the sets of each cluster: first within blocks, then across those of large clusters."""
    members = materialize(clusters.withColumnRenamed("component", "cluster")
                          .join(sets.select("node", "row", "n_shingles"), "node"), "near-members")
    blocks = members.groupBy("cluster").agg(_blocks(F.sum("n_shingles")).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = members.join(blocks, "cluster").select("node", "row", "cluster", own.alias("i"), own.alias("j"))
    inside = materialize(_compared(docs, dealt, size, percent), "near-links")
    large = materialize(members.join(blocks.where("blocks > 1"), "cluster", "left_semi"), "near-large")
    if large.isEmpty():
        return inside
    across = materialize(_across_blocks(large, inside), "near-blocks")
    return inside.union(_compared(docs, across, size, percent))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets overlap by at least ``percent`` of their union.

    Words are separated by blanks, with A-Z in lower case; a set holds the distinct runs of
    ``words`` words, or all words as one run if there are fewer. Returns one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept``. Null, empty and blank texts have no set and no links. A null ``doc_id``
    is reported with its component, and null if that has no other. Rows with equal sets are
    linked, repeated rows included.
    """
    # Rows without an identifier are found again by their text.
    rows = (text_rows(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
            .withColumn("row", F.coalesce("doc_id", F.xxhash64("text"))))
    sketches = materialize(_sketches(rows, words), "near-sketches")
    sets = materialize(sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"),
        F.first("left").alias("left"), F.first("right").alias("right")), "near-sets")
    clusters = connected_components(_candidate_edges(sets))
    joined = connected_components(_links(rows, sets, clusters, words, percent))
    groups = materialize(sets.select("node", "first_id").join(joined, "node", "left")
                         .withColumn("component", F.coalesce("component", "node")), "near-groups")
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "component").select("node", "component_id")
    filled = sketches.where("n_shingles > 0").join(named, "node").select("doc_id", "n_shingles", "component_id")
    empty = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.union(empty).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


@job
def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all ``documents``: runs of three words, 85 of 100 shared."""
    return near_duplicates(read_corpus(spark, root, "documents", "doc_id", "text"), words=3, percent=85)
