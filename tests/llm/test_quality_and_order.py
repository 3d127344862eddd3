"""Filter audit, fill-in-middle and SimHash against plain versions, on small texts made up for the tests.

The rows hold nulls, empty texts, ties, repeated rows and identifiers, and an extra column.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest
import xxhash

from fareline.llm.fill_middle import WaveletMatrix, fill_in_middle, restored_text
from fareline.llm.filter_audit import audit_filters, text_measures
from fareline.llm.simhash_dedup import GrayIndex, fingerprint_links, simhash_duplicates

SCHEMA = "doc_id long, text string, lang string, part string"
BLANKS = r"[^\x20\x09-\x0D]+"


def _rows():
    rng = random.Random(7)
    words = ["a", "Bb", "é", "ÉA", "x" * 9, "y" * 8, "#", "10%", "\U0001F600", "z" * 200, "z" * 201]
    texts = [rng.choice(["", " ", "\n"]) + "".join(rng.choice(words) + rng.choice([" ", "\t ", "\v"])
                                                   for _ in range(rng.choice([0, 1, 2, 5, 30, 300]))) for _ in range(80)]
    texts += ["q" * 5000, "w" + " w" * 3000, "only words here", "<P> held", "tail é"]
    rows = [(i, t, rng.choice(["en", "de", None, ""]), "odd") for i, t in enumerate(texts)]
    copies = [(100 + i, texts[i % 9], "en", None) for i in range(30)]
    return rows + copies + [rows[3], rows[5], (4, "other text", "en", ""), (None, texts[5], "de", ""), (None, None, None, None),
                            (200, None, "en", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_one_pass_counts_equal_patterns(docs):
    want = sorted((i is None, i or 0, len(words := re.findall(BLANKS, t or "")), len(set(words)), len(t or ""),
                   len(re.findall("[A-Z]", t or "")), len(re.findall("[#$%&*|]", t or "")))
                  for i, t, _, _ in _rows())
    got = sorted((r[0] is None, r[0] or 0, *r[1:6]) for r in text_measures(docs, "doc_id").collect())
    assert got == want


def test_audit_equals_filtering_in_every_order(spark, docs, empty):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 140, 3)] + [(3, 0, 1), (None, 1, 1), (6, None, None)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    rows, failed = _rows(), []
    for doc_id, text, _, _ in rows:
        words, body = re.findall(BLANKS, text or ""), text or ""
        failed.append({name for name, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", body)) > 3 * len(body),
            re.search("[#$%&*|]", body), doc_id is not None and any(
                other is not None and other < doc_id and (t or "") == body for other, t, _, _ in rows))) if fails})
    want = {}
    for part in {lang or "" for _, _, lang, _ in rows}:
        here = [(i, f) for (i, _, lang, _), f in zip(rows, failed) if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                out = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                total[name] += len(out)
                fails = sum(name in f for _, f in here)
                want[part, "".join(order), step] = [len(left), len(out), fails - len(out), sum(f == {name} for _, f in here),
                                                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(total[order[step - 1]])
    got = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in audit_filters(docs, marks).collect()}
    assert got == want
    assert audit_filters(empty, marks).count() == 0


def test_wavelet_ranks_equal_counting():
    values = np.random.default_rng(3).integers(0, 4, 1000).astype(np.uint8)
    matrix, places = WaveletMatrix(values, 2), np.arange(1001)
    for value in range(4):
        assert matrix.rank(value, places).tolist() == [0, *np.cumsum(values == value).tolist()]


def test_middles_are_cut_between_units_and_restored(spark, docs, empty):
    want = []
    for doc_id, text, _, _ in _rows():
        text = text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        first, second = sorted(draw % (len(units) + 1) for draw in draws[:2])
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
        if not text or "<P>" in text or draws[2] % 100 >= 90:
            want.append((len(units), "plain", None, None, text, text))
        elif draws[3] % 100 < 20:
            want.append((len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text))
        else:
            want.append((len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text))
    got = fill_in_middle(docs).select("n", "form", "prefix_chars", "middle_chars", "output", restored_text())
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert {form for _, form, *_ in want} == {"plain", "spm", "psm"}
    assert fill_in_middle(empty).count() == 0


def _components(ids, prints, most=2):
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= most and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for doc_id, r in zip(ids, root):
        known = [i for i in (doc_id, least.get(r)) if i is not None]
        least[r] = min(known, default=None)
    return [least[r] for r in root]


def test_simhash_components_equal_pairwise_comparison(spark, empty):
    rng = random.Random(8)
    rows = _rows()
    base = [f"w{i}" for i in range(400)]
    for doc_id in range(1000, 1060):
        words = list(base)
        words[rng.randrange(400)] = f"v{doc_id}"
        rows.append((doc_id, " ".join(words), "en", ""))
    prints = []
    for _, text, _, _ in rows:
        words = re.findall(BLANKS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    want = [(i, f"{p:016x}", c) for (i, *_), p, c in zip(rows, prints, _components([r[0] for r in rows], prints))]
    got = simhash_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert simhash_duplicates(empty).count() == 0


def test_gray_index_finds_every_close_pair():
    rng = np.random.default_rng(9)
    prints = np.unique(rng.integers(0, 1 << 12, 900).astype(np.uint64))
    groups = np.sort(rng.integers(0, 5, len(prints)))
    found = sorted((int(a), int(b)) for left, right in GrayIndex(prints, groups).links(2) for a, b in zip(left, right))
    assert found == [(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints))
                     if groups[a] == groups[b] and int(prints[a] ^ prints[b]).bit_count() <= 2]


def test_links_connect_fingerprints_that_share_no_block_start(spark):
    rng = random.Random(10)
    prints = {rng.getrandbits(64) for _ in range(150)}
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in list(prints)[:100]}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in sorted(prints)]
    links = fingerprint_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    near = {frozenset((a, b)) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2}
    assert {frozenset(link) for link in links} <= near and len(near) > 50
    ids = [p for p, in signed]
    tree = dict.fromkeys(ids)
    root = {p: p for p in ids}
    for a, b in links:
        old, new = root[a], root[b]
        root = {p: new if r == old else r for p, r in root.items()}
    assert all(root[a] == root[b] for a, b in map(tuple, near)) and tree
