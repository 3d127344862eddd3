"""Documents rearranged so that a model learns to fill in a missing middle part.

A text is cut at two places between units, which are runs of letters or single other
characters. Both places come from hashes of the document's identifier, so a rerun on any
cluster gives the same output. The classes of a block's characters are held in a wavelet
matrix, about three bits a character. The units that begin before a place are the sum of
three rank queries, and bisection on that sum finds the place where a given unit ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.corpus import read_corpus, text_rows
from fareline.llm.textbytes import TextBlock, text_blocks
from fareline.session import job

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
# Shares in hundredths: documents left as they are, and suffix-first order among the others.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

# Classes of characters: a unit begins at every character but a letter after a letter.
_LETTER_ON, _LETTER_FIRST, _BLANK, _OTHER = range(4)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = _BLANK
_CLASS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _LETTER_ON


class BitRanks:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of small numbers that answers how often one occurs before a place.

    Level by level, from the highest bit, the numbers with a zero bit move to the front.
    """

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((BitRanks(ones), len(values) - int(np.count_nonzero(ones))))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """Occurrences of ``value`` before each place."""
        ends = np.append(places, 0)  # the last entry follows the start of the sequence
        for depth, (ranks, zeros) in enumerate(self.levels):
            ones = ranks.ones(ends)
            ends = zeros + ones if value >> (len(self.levels) - 1 - depth) & 1 else ends - ones
        return ends[:-1] - ends[-1]


class Units:
    """Units of the texts of a block, counted and found by character."""

    def __init__(self, block: TextBlock):
        begins = (block.data & 0xC0) != 0x80
        self.bounds = block.offsets - np.searchsorted(np.flatnonzero(~begins), block.offsets)
        classes = _CLASS[block.data[begins]]
        opens = classes == _LETTER_ON
        opens[1:] &= classes[:-1] != _LETTER_ON
        firsts = self.bounds[:-1][self.bounds[:-1] < self.bounds[1:]]
        opens[firsts] = classes[firsts] == _LETTER_ON
        classes[opens] = _LETTER_FIRST
        self.matrix = WaveletMatrix(classes, 2)
        self.begun = self._begun(self.bounds)
        self.counts = np.diff(self.begun)

    def _begun(self, places: np.ndarray) -> np.ndarray:
        """Units of the whole block that begin before each place."""
        return sum(self.matrix.rank(kind, places) for kind in (_LETTER_FIRST, _BLANK, _OTHER))

    def ends(self, texts: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Where in its text (in characters) the given number of units ends."""
        wanted = self.begun[:-1][texts] + units
        low, high = self.bounds[:-1][texts], self.bounds[1:][texts]
        while np.any(low < high):
            middle = (low + high + 1) // 2
            fits = self._begun(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low - self.bounds[:-1][texts]


def _draws(doc_ids: list[int | None], seed: int) -> np.ndarray:
    """Four unsigned 32-bit numbers per document."""
    digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids]
    return np.frombuffer(b"".join(digests), ">u4").astype(np.int64).reshape(-1, 4)


def _arrange(text: str, form: str, first: int, second: int) -> str:
    if form == "plain":
        return text
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == "psm":
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Rearrange documents for training on missing middles.

    Returns per row ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``:
    about a tenth of the documents, empty ones and those that hold a mark themselves stay as
    they are, with null counts. A null text is empty. Repeated rows give equal outputs, and rows
    without ``doc_id`` share one draw.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                part = batch.slice(block.first, len(block))
                doc_ids, texts = part.column("doc_id").to_pylist(), part.column("text").to_pylist()
                units, draws = Units(block), _draws(doc_ids, seed)
                cuts = np.sort(draws[:, :2] % (units.counts[:, None] + 1), axis=1)
                every = np.arange(len(block))
                first, second = units.ends(every, cuts[:, 0]), units.ends(every, cuts[:, 1])
                forms = ["plain" if not text or plain or any(mark in text for mark in MARKS) else "spm" if turned else "psm"
                         for text, plain, turned in zip(texts, draws[:, 2] % 100 >= 100 - PLAIN_PERCENT,
                                                        draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT)]
                whole = np.array([form == "plain" for form in forms])
                outputs = [_arrange(*row) for row in zip(texts, forms, first.tolist(), second.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(units.counts), pa.array(forms, pa.string()),
                     pa.array(first, mask=whole), pa.array(second - first, mask=whole), pa.array(outputs, pa.string())],
                    schema=schema)

    rows = text_rows(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text, rebuilt from an output and its form."""
    def after(mark: str) -> Column:
        return F.split_part(output, F.lit(mark), F.lit(2))

    def before(text: Column, mark: str) -> Column:
        return F.split_part(text, F.lit(mark), F.lit(1))

    psm = F.concat(before(after(PREFIX), SUFFIX), after(MIDDLE), before(after(SUFFIX), MIDDLE))
    spm = F.concat(before(after(PREFIX), MIDDLE), after(MIDDLE), before(after(SUFFIX), PREFIX))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))


@job
def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` rearranged, with digests of the outputs and of the texts rebuilt from them."""
    filled = fill_in_middle(read_corpus(spark, root, "documents", "doc_id", "text"))
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                         F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(restored_text(), 256).alias("restored_sha256"))
