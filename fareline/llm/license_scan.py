"""Licence notices in texts: exact phrases and short notices with a few typing errors.

A notice with at most ``k`` errors that is cut into ``k + 1`` pieces holds one piece
unchanged. The pieces are therefore searched exactly, and only around their places
does bounded-error matching decide how many edits the notice really needs.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from fareline.llm.corpus import map_batches, read_corpus, text_rows
from fareline.llm.textbytes import TextBlock, lower_ascii, text_blocks, word_spans
from fareline.session import job

# Word characters are digits, letters and everything outside ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[0x30:0x3A] = WORD_BYTES[0x61:0x7B] = WORD_BYTES[0x80:] = True

# Phrases whose words must stand consecutively, and the label each one gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Short notices that are also found with errors, and the label each one gives.
NOTICES = {
    "this work is licensed under the gnu general public license": "gpl-notice",
    "this program is free software you can redistribute it and or modify it": "gpl-notice",
    "licensed under the apache license version 2 0": "apache-notice",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-notice",
    "redistribution and use in source and binary forms with or without modification": "bsd-notice",
    "this work is licensed under a creative commons attribution": "cc-notice",
    "subject to the terms of the mozilla public license": "mpl-notice",
}

# One error is allowed for every so many characters of a notice.
CHARS_PER_ERROR = 10


@dataclass
class Notice:
    text: bytes
    label: str
    errors: int
    pieces: list[tuple[int, bytes]]
    pattern: regex.Pattern


def compile_notices(notices: dict[str, str], chars_per_error: int = CHARS_PER_ERROR) -> list[Notice]:
    """Cut each notice into one piece more than its allowed errors and build its pattern."""
    out = []
    for text, label in notices.items():
        body = text.encode("utf-8")
        errors = len(body) // chars_per_error
        cuts = [len(body) * i // (errors + 1) for i in range(errors + 2)]
        pieces = [(a, body[a:b]) for a, b in zip(cuts, cuts[1:])]
        pattern = regex.compile(b"(?b)(?:" + regex.escape(body) + b"){e<=%d}" % errors)
        out.append(Notice(body, label, errors, pieces, pattern))
    return out


def find_notices(text: bytes, notices: list[Notice]) -> list[tuple[int, int, str, float]]:
    """Start, end, label and likeness (1 less the share of edited characters) of each notice.

    ``text`` holds words with single spaces between them. Places of one notice never overlap.
    """
    found = []
    for notice in notices:
        windows = set()
        for offset, piece in notice.pieces:
            at = text.find(piece)
            while at >= 0:
                begin = at - offset - notice.errors
                windows.add((max(begin, 0), begin + len(notice.text) + 2 * notice.errors))
                at = text.find(piece, at + 1)
        done = 0
        for begin, end in sorted(windows):
            match = notice.pattern.search(text, max(begin, done), max(end, done))
            if match and match.end() > match.start():
                edits = sum(match.fuzzy_counts)
                found.append((match.start(), match.end(), notice.label, 1 - edits / len(notice.text)))
                done = match.end()
    return sorted(found)


def _phrase_patterns(phrases: dict[str, str]) -> list[tuple[bytes, re.Pattern, str]]:
    gap = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    word = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
    out = []
    for phrase, label in phrases.items():
        words = phrase.encode("utf-8").split()
        longest = max(words, key=len)
        out.append((longest, re.compile(gap.join(map(re.escape, words)) + rb"(?!" + word + rb")"), label))
    return out


def _joined_words(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The block's words, each followed by one space, and where each begins in them."""
    sizes = ends - starts + 1
    places = np.concatenate([[0], np.cumsum(sizes)])
    keep = np.arange(places[-1]) + np.repeat(starts - places[:-1], sizes)
    padded = np.append(block.data, np.uint8(32))
    joined = padded[keep]
    joined[places[1:] - 1] = 32
    return joined.tobytes(), places


def _scan(block: TextBlock, phrases, notices: list[Notice]) -> list[tuple]:
    block = lower_ascii(block)
    starts, ends, owner = word_spans(block, WORD_BYTES)
    first_word = np.searchsorted(owner, np.arange(len(block) + 1))
    body = block.data.tobytes()
    joined, places = _joined_words(block, starts, ends)
    rows = []
    for i in range(len(block)):
        low, high = int(first_word[i]), int(first_word[i + 1])
        begin, end = int(block.offsets[i]), int(block.offsets[i + 1])
        text = body[begin:end]
        hits, labels = [], set()
        for rare, pattern, label in phrases:
            if rare not in text:
                continue
            for match in pattern.finditer(text):
                at = match.start()
                if at == 0 or not WORD_BYTES[text[at - 1]]:
                    hits.append(int(np.searchsorted(starts, begin + at)) - low)
                    labels.add(label)
        words = joined[places[low]:places[high]]
        notes = []
        inner = places[low:high] - places[low]
        for a, b, label, likeness in find_notices(words, notices):
            notes.append((bisect_right(inner, a) - 1, bisect_right(inner, b - 1) - 1, label, likeness))
        score = max([1.0] * bool(hits) + [n[3] for n in notes], default=0.0)
        rows.append((high - low, len(hits), min(hits, default=None), max(hits, default=None),
                     ",".join(sorted(labels)), ",".join(sorted(labels | {n[2] for n in notes})), score,
                     [{"first_word": a, "last_word": b, "label": c, "likeness": s} for a, b, c, s in notes]))
    return rows


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
    ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
    ("labels", pa.string()), ("score", pa.float64()),
    ("notices", pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()),
                                    ("label", pa.string()), ("likeness", pa.float64())])))])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Per row: ``n_words``, ``n_base`` (places of exact phrases), ``first_word`` and
    ``last_word`` (smallest and largest place, counted in words; null without any),
    ``base_labels``, ``labels`` (with the notices' own), ``score`` (1 for a phrase, else
    the likeness of the best notice, 0 without one) and ``notices``, the word spans of
    the notices. Null and empty texts have no words; repeated rows repeat their result.
    """
    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        patterns, compiled = _phrase_patterns(phrases), compile_notices(notices)
        rows = [row for block in text_blocks(batch.column("text"))
                for row in _scan(block, patterns, compiled)]
        columns = [batch.column("doc_id").cast(pa.int64())]
        columns += [pa.array([r[i] for r in rows], field.type) for i, field in enumerate(list(_RESULT)[1:])]
        return pa.RecordBatch.from_arrays(columns, schema=_RESULT)

    return map_batches(text_rows(docs), scan,
                       "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                       "base_labels string, labels string, score double, notices array<struct<"
                       "first_word: long, last_word: long, label: string, likeness: double>>")


@job
def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in all ``documents``."""
    return scan_licenses(read_corpus(spark, root, "documents", "doc_id", "text"))
