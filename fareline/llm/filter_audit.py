"""What each quality filter removes, alone and after the others, in every order.

The counts that the filters judge come from one pass of a finite-state transducer over
the UTF-8 bytes of a text. Its two states say whether the last byte belongs to a word, and
its table says for each state and kind of byte what happens: a word opens or closes, a
character goes on, a capital or a symbol is met. The next state follows from the kind of
byte alone, so a whole block of texts is looked up in the table at once. Word spans go into
a hash table that compares their bytes, which gives the number of distinct words.

The audit then counts documents per combination of failed filters. All orders are derived
from these few counts, so each text is read once, however many orders there are.
"""

from __future__ import annotations

import hashlib
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.corpus import map_batches, read_corpus
from fareline.llm.textbytes import TextBlock, mix, text_blocks
from fareline.session import job
from fareline.sinks.tables import materialize

# A document fails a filter if the condition holds; one letter names each filter.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
    "E": "repeated",
}
SYMBOLS = b"#$%&*|"

# Kinds of bytes.
_BLANK, _PLAIN, _CAPITAL, _SYMBOL, _GOES_ON = range(5)
_KIND = np.full(256, _PLAIN, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _BLANK
_KIND[ord("A"):ord("Z") + 1] = _CAPITAL
_KIND[list(SYMBOLS)] = _SYMBOL
_KIND[0x80:0xC0] = _GOES_ON

# Events of a byte.
_OPENS, _CLOSES, _IS_CAPITAL, _IS_SYMBOL, _IS_REST = 1, 2, 4, 8, 16
# The state after a byte: 0 between words, 1 in a word.
_NEXT = np.array([0, 1, 1, 1, 1], np.uint8)
_EVENTS = np.array([
    [0, _OPENS, _OPENS | _IS_CAPITAL, _OPENS | _IS_SYMBOL, _OPENS | _IS_REST],
    [_CLOSES, 0, _IS_CAPITAL, _IS_SYMBOL, _IS_REST],
], np.uint8).ravel()

_STEP = np.uint64(0x9E3779B97F4A7C15)
# Pieces of eight bytes in which words are compared; what follows them is looked up as a whole.
_PIECES = 16
# Masks that keep the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class _Words:
    """Word spans of a block, read eight bytes at a time."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray):
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])
        self.starts, self.sizes, self.owner = starts, ends - starts, owner
        long, tails = np.flatnonzero(self.sizes > 8 * _PIECES), {}
        self.tails = np.zeros(len(starts) if len(long) else 0, np.uint64)
        for word in long:
            tail = self.data[starts[word] + 8 * _PIECES:ends[word]].tobytes()
            self.tails[word] = tails.setdefault(tail, len(tails))

    def piece(self, words: np.ndarray, k: int) -> np.ndarray:
        """Bytes ``8 k`` to ``8 k + 7`` of each word as a number, zero beyond its end.

        The last piece is a number for all bytes that follow.
        """
        if k == _PIECES:
            return self.tails[words]
        places = np.minimum(self.starts[words] + 8 * k, len(self.data) - 8)
        raw = self.data[places[:, None] + np.arange(8)].view("<u8").ravel()
        return raw & _FIRST_BYTES[np.clip(self.sizes[words] - 8 * k, 0, 8)]

    def _pieces(self, words: np.ndarray):
        """Piece numbers with the places in ``words`` that reach so far."""
        k, left = 0, np.arange(len(words))
        while len(left) and k <= _PIECES:
            yield k, left
            k += 1
            left = left[self.sizes[words[left]] > 8 * k]

    def hashes(self) -> np.ndarray:
        words = np.arange(len(self.starts))
        out = mix(self.owner.astype(np.uint64) * _STEP + self.sizes.astype(np.uint64))
        for k, left in self._pieces(words):
            out[left] = mix(out[left] * _STEP + self.piece(left, k))
        return out

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b`` are of one text and the same byte by byte."""
        same = (self.owner[a] == self.owner[b]) & (self.sizes[a] == self.sizes[b])
        checked = np.flatnonzero(same)
        for k, left in self._pieces(a[checked]):
            left = checked[left]
            left = left[same[left]]
            same[left] = self.piece(a[left], k) == self.piece(b[left], k)
        return same

    def distinct(self, texts: int) -> np.ndarray:
        """Number of distinct words of each text, by inserting all into one hash table.

        All words step at once: a word takes a free slot, is dropped if the slot holds an
        equal word, and else moves on to the next slot.
        """
        slots = 1 << (2 * len(self.starts) + 1).bit_length()
        table = np.full(slots, -1)
        hashes = self.hashes()
        waiting, slot = np.arange(len(hashes)), (hashes & np.uint64(slots - 1)).astype(np.int64)
        while len(waiting):
            free = table[slot] < 0
            table[slot[free]] = waiting[free]
            holder = table[slot]
            moves = (hashes[holder] != hashes[waiting]) | ~self.equal(holder, waiting)
            waiting, slot = waiting[moves], (slot[moves] + 1) & (slots - 1)
        return np.bincount(self.owner[table[table >= 0]], minlength=texts)


def _measure(block: TextBlock) -> tuple[np.ndarray, ...]:
    """Words, distinct words, code points, capitals and symbols of each text."""
    kinds = _KIND[block.data]
    states = np.zeros(len(kinds) + 1, np.uint8)
    states[1:] = _NEXT[kinds]
    filled = block.offsets[:-1] < block.offsets[1:]
    states[block.offsets[:-1][filled]] = 0
    events = _EVENTS[states[:-1] * np.uint8(5) + kinds]

    def places(event: int) -> np.ndarray:
        return np.flatnonzero(events & event)

    def count(found: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(found, block.offsets))

    starts = places(_OPENS)
    text_ends = block.offsets[1:][filled]
    ends = np.sort(np.concatenate([places(_CLOSES), text_ends[_NEXT[kinds[text_ends - 1]] == 1]]))
    n_words = count(starts)
    owner = np.repeat(np.arange(len(block)), n_words)
    distinct = _Words(block.data, starts, ends, owner).distinct(len(block))
    return (n_words, distinct, np.diff(block.offsets) - count(places(_IS_REST)),
            count(places(_IS_CAPITAL)), count(places(_IS_SYMBOL)))


def text_measures(docs: DataFrame, *columns: str) -> DataFrame:
    """Counts over each whole ``text``, beside the given ``columns``.

    Adds ``n_words``, ``n_distinct`` (case-sensitive words between blanks), ``n_chars`` (code
    points), ``n_capitals`` (A-Z), ``n_symbols`` and ``text_sha256`` (binary). Null counts as empty.
    """
    names = ["n_words", "n_distinct", "n_chars", "n_capitals", "n_symbols"]

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts, digests = [], []
        for block in text_blocks(batch.column("text")):
            parts.append(_measure(block))
            body = memoryview(np.ascontiguousarray(block.data))
            digests += [hashlib.sha256(body[a:b]).digest() for a, b in zip(block.offsets, block.offsets[1:])]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in columns), *(pa.array(np.concatenate(p), pa.int64()) for p in zip(*parts)),
             pa.array(digests, pa.binary())], names=[*columns, *names, "text_sha256"])

    rows = docs.select(*columns, "text")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    return map_batches(rows, measure, ", ".join([*kept, *(f"{n} long" for n in names), "text_sha256 binary"]))


def _failures(docs: DataFrame, labels: DataFrame, filters: dict[str, str]) -> DataFrame:
    """Documents per ``part``, letters of the ``failed`` filters, and labels ``good`` and ``toxic``."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce("lang", F.lit("")).alias("part"))
    measures = materialize(text_measures(rows, "doc_id", "part"), "text-measures")
    # Joined on the identifier too, so the many copies of one text do not meet in one task.
    first = (measures.groupBy("text_sha256").agg(F.min("doc_id").alias("doc_id"))
             .select("doc_id", "text_sha256", F.lit(True).alias("first")))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    judged = (measures.join(first, ["doc_id", "text_sha256"], "left").join(marks, "doc_id", "left")
              .withColumn("repeated", F.col("doc_id").isNotNull() & F.col("first").isNull()))
    letters = [F.when(F.expr(condition), F.lit(letter)).otherwise("") for letter, condition in filters.items()]
    return judged.groupBy("part", F.concat(*letters).alias("failed"), F.coalesce("good", F.lit(False)).alias("good"),
                          F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(F.count(F.lit(1)).alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS) -> DataFrame:
    """Effect of each filter at each place of each order, per language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. ``filters`` maps one letter to a SQL condition over the columns of
    ``text_measures`` and ``repeated``: the text equals that of a document with a smaller
    ``doc_id``, whether that one was removed or not.

    Returns one row per ``part`` (``lang``), ``filter_order`` and ``step``, zeros included:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (it fails the filter, but an
    earlier one removed it), ``unique_fails`` (it fails this filter only), ``good_lost`` and
    ``toxic_lost`` (removed here, labelled good or toxic) and ``shapley``, the documents its
    filter removes summed over all orders.

    A null text is empty and a null ``lang`` is the part ''. A row without ``doc_id`` repeats
    no other and has no label. Repeated rows count each; those of the smallest identifier
    repeat nobody. A document with several labels is good or toxic if one of them says so. An
    empty table gives no rows.
    """
    cells = materialize(_failures(docs, labels, filters), "filter-failures")
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = (cells.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
             .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("gone", F.expr("translate(failed, substring(filter_order, 1, step - 1), '') != failed"))
             .withColumn("fails", F.expr("contains(failed, letter)")))
    removed = F.col("fails") & ~F.col("gone")

    def count(condition, n=F.col("n")):
        return F.sum(F.when(condition, n).otherwise(F.lit(0))).cast("long")

    # A document is removed by each filter it fails in an equal share of all orders.
    share = F.expr(f"n * {factorial(len(filters))} div greatest(length(failed), 1)")
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~F.col("gone") & ~F.col("fails")).alias("kept"), count(removed).alias("removed"),
        count(F.col("fails") & F.col("gone")).alias("redundant"),
        count(F.col("failed") == F.col("letter")).alias("unique_fails"),
        count(removed & F.col("good")).alias("good_lost"), count(removed & F.col("toxic")).alias("toxic_lost"),
        count(F.col("fails"), share).alias("shapley"))


@job
def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the five quality filters over all ``documents`` and their ``labels``."""
    return audit_filters(read_corpus(spark, root, "documents", "doc_id", "text", "lang"),
                         read_corpus(spark, root, "labels", "doc_id", "quality", "toxic"))
