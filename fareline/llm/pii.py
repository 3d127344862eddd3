"""Personal data in texts: exact patterns, and a conditional random field for the rest.

Four kinds follow fixed patterns (addresses for mail and network, card and phone
numbers). People also write them in ways no strict pattern covers: spelled-out mail
addresses, two card numbers in a row, grouped phone numbers, secret tokens. A
linear-chain random field over word shapes, trained from a small labelled table,
tags those. It reads the words around every digit, at-sign and spelled-out dot or at-sign
of the whole text; no kind can occur elsewhere.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fareline.llm.corpus import map_batches, read_corpus, text_rows
from fareline.llm.crf import ChainModel, decode_chain, train_chain
from fareline.session import job

KINDS = ("email", "ip", "card", "phone", "secret")

# Made-up labelled lines: [kind: words] marks personal data. None of it belongs to anyone.
LABELLED_LINES = [
    "please write to [email: jane dot roe at example dot org] before noon",
    "mail [email: sales at example dot com] for prices",
    "contact [email: max.m (at) example.net] oder anrufen",
    "escriba a [email: ana [at] example [dot] com] hoy",
    "her address is [email: k.lee@example] as far as i know",
    "write to [email: JOHN DOT MILLER AT EXAMPLE DOT COM] today",
    "MAIL [email: SALES AT EXAMPLE DOT ORG] NOW",
    "LOOK AT A DOT ON THE MAP AND WAIT",
    "we looked at the dot in the sky all night",
    "ask [email: tom(dot)baker at example(dot)net] for it",
    "or [email: eva(dot)klein(at)example(dot)com] instead",
    "reach us under [email: info @ example.org] any time",
    "we met at noon and at 5 we left",
    "he was born in 1984 and moved in 2001 with 3 friends",
    "see page 12 at the end of part 4",
    "the card [card: 4000 1234 5678 9010] was refused",
    "cards [card: 4111222233334444] [card: 4111222233334444] were used",
    "number [card: 5500000000000004] on file",
    "de la carte [card: 4929123412341234] la semaine",
    "paid with [card: 3782 822463 10005] last week",
    "call [phone: +1 (555) 010-2030] after six",
    "tel [phone: (555) 010-7788] or come by",
    "phone [phone: 555-010-4455] for help",
    "fax [phone: 0049 30 5550100] in berlin",
    "telefon [phone: 030 555 0199] am abend",
    "host [ip: 192.0.2.17] did not answer",
    "ping [ip: 198 . 51 . 100 . 7] failed",
    "the server at [ip: 203.0.113.9] is down",
    "version 2.10.3 came after 2.9 last may",
    "token = \"[secret: 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432]\" in the log",
    "api key [secret: a1b2c3d4e5f60718293a4b5c6d7e8f90] leaked",
    "password = \"[secret: 0a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d6e7f8091]\" was stored",
    "order 4711 has 12 parts and costs 19.99 each",
    "in 2023 about 1,250,000 people came, 3 % more than in 2022",
    "row | 17 | 23 | 42 | end of table",
    "le 14 juillet 1789 et le 11 novembre 1918",
    "am 3. oktober 1990 um 12 uhr",
    "results 10-12 and 14-16 on 2024-05-17 at 10:30:00",
    "section 3.1.4 and figure 7 show 25 cases",
    "isbn 978-3-16-148410-0 is a book number",
]

_TOKEN = re.compile(r"[0-9a-fA-F]{16,}|[^\W\d_]+|\d+|[^\w\s]|_")
_TRIGGER = re.compile(r"[0-9@]")
_SPELLED = re.compile(r" dot |[(\[](?:at|dot)[)\]]", re.IGNORECASE)
_AROUND = 40
_MARK = re.compile(r"\[(%s): (.*?)\](?=[\s\"]|$)" % "|".join(KINDS))


def labelled_table(lines: list[str] = LABELLED_LINES) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Texts without their marks, and the marked spans."""
    out = []
    for line in lines:
        text, spans, at = "", [], 0
        for mark in _MARK.finditer(line):
            text += line[at:mark.start()]
            spans.append((mark[1], len(text), len(text) + len(mark[2])))
            text += mark[2]
            at = mark.end()
        out.append((text + line[at:], spans))
    return out


def _shape(token: str) -> str:
    if len(token) >= 16 and token.isalnum() and not token.isdecimal():
        return "hex"
    if token.isdecimal():
        return f"d{min(len(token), 20)}"
    if token.isalpha():
        return ("A" if token.isupper() else "Aa" if token[0].isupper() else "a") + ("+" if len(token) > 3 else "")
    return token


def _token_features(text: str, tokens: list[tuple[int, int]]) -> list[list[str]]:
    words = [text[a:b] for a, b in tokens]
    shapes = ["<", *map(_shape, words), ">"]
    lower = ["<", *(w.lower() if w.isalpha() and len(w) < 10 else "" for w in words), ">"]
    glued = [int(i > 0 and tokens[i - 1][1] == tokens[i][0]) for i in range(len(tokens))] + [0]
    return [[f"s{shapes[i + 1]}", f"p{shapes[i]}{glued[i]}", f"n{shapes[i + 2]}{glued[i + 1]}",
             f"b{shapes[i]}|{shapes[i + 1]}", f"c{shapes[i + 1]}|{shapes[i + 2]}",
             f"w{lower[i + 1]}", f"v{lower[i]}", f"x{lower[i + 2]}"] for i in range(len(tokens))]


class PiiTagger:
    """The trained random field with its feature numbers."""

    def __init__(self, table: list[tuple[str, list[tuple[str, int, int]]]]):
        rows, labels = [], []
        for text, spans in table:
            tokens = [m.span() for m in _TOKEN.finditer(text)]
            if not tokens:
                continue
            rows.append(_token_features(text, tokens))
            tags = np.zeros(len(tokens), np.int64)
            for kind, begin, end in spans:
                inside = [i for i, (a, b) in enumerate(tokens) if a >= begin and b <= end]
                tags[inside] = 2 + 2 * KINDS.index(kind)
                tags[inside[:1]] -= 1
            labels.append(tags)
        seen = Counter(f for row in rows for token in row for f in token)
        # A word counts as a cue only if several lines share it.
        kept = [f for f, n in seen.items() if f[0] not in "wvx" or n > 1]
        self.numbers = {f: i + 1 for i, f in enumerate(sorted(kept))}
        self.model: ChainModel = train_chain([self._rows(r) for r in rows], labels,
                                             len(self.numbers) + 1, 1 + 2 * len(KINDS))

    def _rows(self, tokens: list[list[str]]) -> np.ndarray:
        return np.array([[self.numbers.get(f, 0) for f in token] for token in tokens], np.int64)

    def tag(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Spans ``(kind, start, end)`` of each text, in code points."""
        sequences, places = [], []
        for i, text in enumerate(texts):
            for begin, end in _passages(text):
                tokens = [m.span() for m in _TOKEN.finditer(text, begin, end)]
                if tokens:
                    sequences.append(self._rows(_token_features(text, tokens)))
                    places.append((i, tokens))
        found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        order = sorted(range(len(sequences)), key=lambda k: len(sequences[k]))
        for first in range(0, len(order), 256):
            group = order[first:first + 256]
            for k, tags in zip(group, decode_chain(self.model, [sequences[k] for k in group])):
                i, tokens = places[k]
                found[i].extend(_plausible(texts[i], _spans(tags, tokens)))
        return [sorted(spans, key=lambda s: s[1]) for spans in found]


def _passages(text: str) -> list[tuple[int, int]]:
    """Stretches around digits and at-signs, widened to whole words and merged where they meet."""
    triggers = sorted(match.start() for pattern in (_TRIGGER, _SPELLED) for match in pattern.finditer(text))
    out: list[list[int]] = []
    for at in triggers:
        if out and at <= out[-1][1]:
            out[-1][1] = max(out[-1][1], at + _AROUND)
        else:
            out.append([max(at - _AROUND, out[-1][1] if out else 0), at + _AROUND])
    merged: list[tuple[int, int]] = []
    for begin, end in out:
        while begin > 0 and not text[begin - 1].isspace() and begin > (merged[-1][1] if merged else 0):
            begin -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, min(end, len(text))))
    return merged


def _spans(tags: np.ndarray, tokens: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    out: list[tuple[str, int, int]] = []
    before = 0
    for tag, (begin, end) in zip(tags.tolist(), tokens):
        if tag:
            kind = KINDS[(tag - 1) // 2]
            if tag % 2 == 0 and before in (tag, tag - 1) and out:
                out[-1] = (kind, out[-1][1], end)
            else:
                out.append((kind, begin, end))
        before = tag
    return out


# What a tagged span of each kind must look like as a whole, and how many digits it may hold.
_FORMS = {
    "email": (re.compile(r"(?i).*(?:@|\(at\)|\[at\]).*|.+ at .+(?: dot |\(dot\)|\[dot\]).+"), 0, 99),
    "ip": (re.compile(r"\d+(?:\s?\.\s?\d+){3}"), 4, 12),
    "card": (re.compile(r"[\d -]+"), 12, 19),
    "phone": (re.compile(r"[+(\d][\d ()./-]+"), 7, 15),
    "secret": (re.compile(r"[^\W_]{16,}"), 1, 999),
}


def _plausible(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    out = []
    for kind, begin, end in spans:
        form, least, most = _FORMS[kind]
        part = text[begin:end]
        if form.fullmatch(part) and least <= sum(c.isdecimal() for c in part) <= most:
            out.append((kind, begin, end))
    return out


# Possessive repeats and look-behinds keep the scans linear; they match what the plain patterns
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card  [0-9]([ -]?[0-9])+
#   phone \+[0-9][ ().0-9-]+[0-9]
# match from left to right. Mail addresses are found at their at-sign and widened to the left.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the exact patterns, by start, then in the order of ``KINDS``."""
    out, done = [], 0
    for match in _DOMAIN.finditer(text):
        begin = match.start()
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        if begin < match.start():
            out.append(("email", begin, match.end()))
            done = match.end()
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            out.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            out.append(("phone", *match.span()))
    return sorted(out, key=_span_order)


def _span_order(span: tuple[str, int, int]) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{begin}:{end}" for kind, begin, end in spans)


_RESULT = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS[:4]),
                     ("base_sha256", pa.string()), ("spans", pa.string())])


def find_personal_data(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Personal data in every whole text, one row per input row.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the exact patterns,
    ``base_sha256`` is the digest of their spans (``kind:start:end``, joined by commas) and
    ``spans`` lists them together with the tagger's spans, which never overlap them.
    Positions are code points, ends exclusive. Null and empty texts hold nothing.
    """
    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        rows = []
        for text, tagged in zip(texts, tagger.tag(texts)):
            base = pattern_spans(text)
            extra = [s for s in tagged if all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
            count = Counter(s[0] for s in base)
            rows.append((*(count[k] for k in KINDS[:4]), hashlib.sha256(_joined(base).encode()).hexdigest(),
                         _joined(sorted(base + extra, key=_span_order))))
        columns = [batch.column("doc_id").cast(pa.int64())]
        columns += [pa.array(c, f.type) for c, f in zip(zip(*rows), list(_RESULT)[1:])]
        return pa.RecordBatch.from_arrays(columns, schema=_RESULT)

    return map_batches(text_rows(docs), scan, "doc_id long, n_email long, n_ip long, n_card long, "
                                              "n_phone long, base_sha256 string, spans string")


@job
def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all ``documents``, tagged by a model of the built-in labelled lines."""
    return find_personal_data(read_corpus(spark, root, "documents", "doc_id", "text"),
                              PiiTagger(labelled_table()))
