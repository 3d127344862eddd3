"""Removal of long byte strings that occur more than once in a corpus.

The index is a family of suffix arrays of growing size. A new batch of texts gets an array
of its own, which is merged in one scan against each existing array to find suffixes that
begin alike; two arrays of equal size then become one of double size. So a corpus of
``n`` batches is held in about ``log n`` arrays, and each suffix is rewritten as often.

An array holds a sample of the suffixes. In every string of ``LENGTH`` bytes the smallest of
its ``HEAD``-byte hashes chooses the place, so equal strings choose the same place, and two
of them always meet in the arrays. Suffixes are ordered by the hash of their head. Starts of
strings that choose the same suffix form a run; a run whose bytes all occur elsewhere is
settled by its hash, and only at the ends of a shared passage are single strings compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.corpus import FREQUENT_SHARE, Scratch, map_batches, read_corpus, text_rows
from fareline.llm.textbytes import TextBlock, text_blocks
from fareline.session import job
from fareline.sinks.tables import materialize

LENGTH = 400  # bytes of a string that counts as repeated
HEAD = 200    # bytes by which suffixes are ordered
BATCHES = 4   # parts in which a whole table enters the index

CELLS = 16    # a string's length is so many times the number of neighbours ruled out together

# Lists of names and of runs (56 bytes each) up to these lengths are sent to every task; beyond them both sides are shuffled.
BROADCAST_NAMES = 2_000_000
BROADCAST_RUNS = 2_000_000
_PLACE_BITS = np.uint64(31)
_BLOCK = 1 << 17


def _runs(block: TextBlock, length: int, head: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one chosen suffix: text, first start, size, chosen place, head hash and run hash."""
    n = len(block.data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    heads = block.window_hashes(head)
    # The leftmost smallest hash wins: the place fills the low bits.
    best = (heads >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(heads), dtype=np.uint64)
    width, wanted = 1, length - head + 1
    while width < wanted:
        step = min(width, wanted - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    chosen = (best & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))[:n]
    inside = np.arange(n) + length <= block.offsets[1:][text]
    starts = np.flatnonzero(np.diff(np.where(inside, chosen, -1), prepend=-2))
    ends = np.append(starts[1:], n)
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    return (text[starts], starts, ends - starts, chosen[starts], heads[chosen[starts]],
            block.hashes(starts, ends - 1 + length))


def suffix_runs(texts: DataFrame, length: int, head: int) -> DataFrame:
    """Sampled suffixes of ``text_key`` and ``text`` rows: ``start``, ``size``, ``place``, ``head`` and ``run``."""
    def sample(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = batch.column("text_key").to_numpy()
        parts = []
        for block in text_blocks(batch.column("text"), _BLOCK):
            text, starts, sizes, chosen, heads, runs = _runs(block, length, head)
            begin = block.offsets[text]
            parts.append((keys[block.first + text], starts - begin, sizes, chosen - begin,
                          heads.view(np.int64), runs.view(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(p)) for p in zip(*parts)],
                                          names=["text_key", "start", "size", "place", "head", "run"])
    return map_batches(texts, sample, "text_key long, start long, size long, place long, head long, run long")


class SuffixIndex:
    """Sorted arrays of sampled suffixes, each about twice as large as the next."""

    def __init__(self, scratch: Scratch):
        self.scratch = scratch
        self.levels: list[tuple[int, str, DataFrame]] = []  # size in batches, label, array
        self.batches = 0

    def insert(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch and return the heads that it repeats, from itself or from earlier batches.

        One pass reads the batch and all arrays together: it finds the repeats and writes the
        array that replaces the batch and the arrays it merges with.
        """
        size, kept = 1, list(self.levels)
        while kept and kept[-1][0] == size:
            kept.pop()
            size *= 2
        none = F.lit(0).cast("long")
        rows = suffixes.select("head", F.lit(1).cast("long").alias("new"), none.alias("merged"), none.alias("other"))
        for i, (_, _, level) in enumerate(self.levels):
            places = [F.col("places"), none] if i >= len(kept) else [none, F.col("places")]
            rows = rows.union(level.select("head", none, *places))
        self.batches += 1
        label = f"suffix-array-{self.batches}"
        array = self.scratch.write(rows.groupBy("head").agg(*[F.sum(c).alias(c) for c in ("new", "merged", "other")])
                                   .where("new + merged > 0").sortWithinPartitions("head"), label)
        repeats = materialize(array.where("new > 0 AND new + merged + other > 1").select("head"), "suffix-repeats")
        for _, merged, _ in self.levels[len(kept):]:
            self.scratch.remove(merged)
        self.levels = [*kept, (size, label, array.select("head", (F.col("new") + F.col("merged")).alias("places")))]
        return repeats


def _sized(rows: DataFrame, most: int) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= most else rows


def _string_hashes(texts: DataFrame, length: int) -> DataFrame:
    """Strings of the listed runs in cells: ``head``, ``run``, ``core``, ``first`` and ``strings``.

    A cell holds strings whose distance to the chosen suffix falls in the same step.
    All of them contain its core, so if no other run has that core, none is repeated.
    """
    width = max(length // CELLS, 1)

    def hashes(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = batch.column("runs").to_pylist()
        rows, cores, strings = [], [], []
        for block in text_blocks(batch.column("text"), _BLOCK):
            names = block.window_hashes(length).view(np.int64)
            begins, ends = [], []
            for i in range(len(block)):
                offset = int(block.offsets[i])
                for run in runs[block.first + i]:
                    first, place = run["start"], run["place"]
                    stop = first + run["size"]
                    while first < stop:
                        cell = (place - first) // width
                        after = min(place - cell * width + 1, stop)
                        rows.append((run["head"], run["run"], first - run["start"]))
                        strings.append(names[offset + first:offset + after])
                        begins.append(offset + place - cell * width)
                        ends.append(offset + place - cell * width - width + 1 + length)
                        first = after
            cores.append(block.hashes(np.array(begins, np.int64), np.array(ends, np.int64)).view(np.int64))
        head, run, first = zip(*rows)
        offsets = np.cumsum([0] + [len(part) for part in strings]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(head, pa.int64()), pa.array(run, pa.int64()), pa.array(np.concatenate(cores)),
             pa.array(first, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(strings)))],
            names=["head", "run", "core", "first", "strings"])
    return map_batches(texts, hashes, "head long, run long, core long, first long, strings array<long>")


def _open_ends(texts: DataFrame, runs: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Repeated strings inside runs that occur once: ``head``, ``run`` and ``at`` (place in the run)."""
    mixed = runs.groupBy("head").agg(F.min("run").alias("a"), F.max("run").alias("b")).where("a != b").select("head")
    listed = materialize(runs.join(mixed, "head").groupBy("text_key").agg(
        F.collect_list(F.struct("start", "size", "place", "head", "run")).alias("runs"))
                         # Of equal texts one is enough.
                         .join(texts.groupBy("text_key").agg(F.min("row").alias("row")), "text_key"), "suffix-open")
    name = ["text_key", "row"]
    if (listed.agg(F.sum(F.size("runs"))).first()[0] or 0) <= BROADCAST_RUNS:
        opened = texts.join(F.broadcast(listed), name)
    else:  # only texts with such runs move
        opened = texts.join(_sized(listed.select(*name), BROADCAST_NAMES), name, "left_semi").join(listed, name)
    cells = scratch.write(_string_hashes(opened.select("text", "runs"), length), "suffix-strings")
    # Equal strings have equal heads, so two hashes decide.
    cores = materialize(cells.groupBy("head", "core").agg(F.min("run").alias("a"), F.max("run").alias("b"))
                        .where("a != b").select("head", "core"), "suffix-cores")
    likely = materialize(cells.join(_sized(cores, BROADCAST_NAMES), ["head", "core"], "left_semi")
                         .select("head", "run", F.posexplode("strings").alias("at", "string"), "first")
                         .select("head", "run", (F.col("at") + F.col("first")).alias("at"), "string"), "suffix-likely")
    scratch.remove("suffix-strings")
    twice = (likely.groupBy("head", "string").agg(F.min("run").alias("a"), F.max("run").alias("b"))
             .where("a != b").select("head", "string"))
    alone = runs.where("places = 1").select("head", "run")
    return (likely.join(twice, ["head", "string"], "left_semi").join(alone, ["head", "run"], "left_semi")
            .select("head", "run", "at").distinct())


def _cut(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    removed, spans, digests, sizes = [], [], [], []
    for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
        body = text.as_py().encode("utf-8")
        kept, done, gone, runs = hashlib.sha256(), 0, 0, 0
        begin = end = -1
        for first, last in [*sorted((r["first"], r["last"] + length) for r in ranges or ()), (len(body) + 1, 0)]:
            if first <= end:
                end = max(end, last)
                continue
            if end >= 0:
                kept.update(body[done:begin])
                gone, runs, done = gone + end - begin, runs + 1, end
            begin, end = first, last
        kept.update(body[done:])
        sizes.append(len(body))
        removed.append(gone)
        spans.append(runs)
        digests.append(kept.hexdigest())
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)),
         pa.array(digests, pa.string())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_ranges(texts: DataFrame, length: int = LENGTH, head: int = HEAD, batches: int = BATCHES) -> DataFrame:
    """Where repeated strings start: ``text_key`` and ``ranges`` of ``first`` to ``last`` start.

    ``texts`` has ``text_key``, a name of the text, ``row``, a number that tells most rows of
    equal texts apart, and ``text``. Texts without a repeated string have no row.
    """
    scratch = Scratch(texts.sparkSession)
    suffixes = scratch.write(suffix_runs(texts, length, head), "suffixes")
    index = SuffixIndex(scratch)
    part = F.pmod(F.xxhash64("text_key"), F.lit(batches))
    repeats = [index.insert(suffixes.where(part == i).select("head")) for i in range(batches)]
    heads = repeats[0]
    for more in repeats[1:]:
        heads = heads.union(more)
    heads = materialize(heads.distinct(), "suffix-repeats")
    shared = materialize(suffixes.join(_sized(heads, BROADCAST_NAMES), "head", "left_semi"), "suffixes-shared")
    for label in ("suffixes", *(label for _, label, _ in index.levels)):
        scratch.remove(label)
    runs = materialize(shared.groupBy("head", "run").agg(
        F.count(F.lit(1)).alias("places"),
        *[F.first(c).alias(c) for c in ("text_key", "start", "size", "place")]), "suffix-runs")
    # Runs that hold a noticeable share of all places are few; every task gets them, so their places need not meet.
    many = F.col("places") > F.lit(FREQUENT_SHARE * (runs.agg(F.sum("places")).first()[0] or 0))
    settled = runs.where("places > 1").select("head", "run", F.lit(None).cast("long").alias("at"), many.alias("many"))
    frequent = settled.where("many").drop("many")
    others = settled.where("NOT many").drop("many").union(_open_ends(texts, runs, length, scratch))
    rows, name = shared.select("head", "run", "text_key", "start", "size"), ["head", "run"]
    found = (rows.join(F.broadcast(frequent), name)
             .unionByName(rows.join(F.broadcast(frequent.select(*name)), name, "left_anti").join(others, name)))
    first = F.col("start") + F.coalesce("at", F.lit(0))
    last = F.when(F.col("at").isNull(), F.col("start") + F.col("size") - 1).otherwise(first)
    return (found.groupBy("text_key")
            .agg(F.collect_set(F.struct(first.alias("first"), last.alias("last"))).alias("ranges")))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte that lies in a ``length``-byte string which also starts anywhere else.

    Strings are judged on the input texts in UTF-8, may overlap and never cross documents.
    Returns per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and
    ``kept_sha256`` of the remaining bytes. Null counts as empty; shorter texts stay whole;
    repeated rows are repeats of each other, so both lose all such strings.
    """
    texts = text_rows(docs).withColumn("text_key", F.xxhash64("text"))
    row = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    ranges = materialize(repeated_ranges(texts.select("text_key", row.alias("row"), "text"), length, HEAD * length // LENGTH), "repeated-ranges")
    # Texts without such strings need not move to meet their ranges.
    names = _sized(ranges.select("text_key"), BROADCAST_NAMES)
    kinds = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    parts = (texts.join(names, "text_key", "left_semi").join(ranges, "text_key").select("doc_id", "text", "ranges"),
             texts.join(names, "text_key", "left_anti").select("doc_id", "text", F.lit(None).cast(
                 ranges.schema["ranges"].dataType).alias("ranges")))
    cut = [map_batches(part, lambda batch: _cut(batch, length), kinds) for part in parts]
    return cut[0].union(cut[1])


@job
def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Strings of 400 bytes that repeat in ``documents``, removed from all of them."""
    return remove_repeated_passages(read_corpus(spark, root, "documents", "doc_id", "text"))
