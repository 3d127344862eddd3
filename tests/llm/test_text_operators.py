"""Corpus operators against brute-force versions, on small texts made up for the tests.

The rows hold nulls, empty texts, repeats, repeated identifiers and an extra column.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from fareline.llm import near_dedup, repeated_passages
from fareline.llm.decontaminate import find_benchmark_passages
from fareline.llm.exact_dedup import RadixTrie, exact_duplicates
from fareline.llm.license_scan import scan_licenses
from fareline.llm.near_dedup import near_duplicates
from fareline.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, host string"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _rows(seed, words, n=120, longest=40):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(words, k=rng.randint(0, longest))) for _ in range(n)]
    copies = [(n + i, t + rng.choice(["", " ", "\n", " x"])) for i, t in enumerate(texts[:40])]
    return [(i, t, "h") for i, t in [*enumerate(texts), *copies, (3, texts[3]), (5, None), (9000, None), (9001, "")]]


def _sorted(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_the_longest_original(spark, empty):
    rows = _rows(1, ["a", "b\t", "é", "C"], longest=3)
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    want = []
    for doc_id, text, _ in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep = min(groups[body])[1]
        want.append((doc_id, keep, len(groups[body]), doc_id == keep, hashlib.sha256(body.encode()).hexdigest()))
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert _sorted(got, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(want)
    assert exact_duplicates(empty).count() == 0


def test_trie_returns_every_string_once():
    rng = random.Random(2)
    keys = [bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(500)]
    trie = RadixTrie()
    for i, key in enumerate(keys):
        trie.insert(key, (len(key), i, 1))
    got = {key: group for key, group in trie.spill()}
    assert {k: g[2] for k, g in got.items()} == Counter(keys)
    assert all(g[1] == keys.index(k) for k, g in got.items())


def test_near_duplicates_equal_pairwise_comparison(spark, empty):
    rows = [r for seed in range(3) for r in _rows(3, [f"w{i}" for i in range(60)])]
    sets = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()})
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for (doc_id, _, _), r in zip(rows, root):
        least[r] = min(doc_id, least.get(r, doc_id))
    want = sorted((row[0], len(s), least[r], row[0] == least[r]) for row, s, r in zip(rows, sets, root))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=3, percent=85)
    assert _sorted(got, "doc_id", "n_shingles", "component_id", "kept") == want
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_of_a_cluster_in_many_blocks(spark, monkeypatch):
    # Texts made up for the test: a chain of overlapping texts, copies with one word changed, and texts that
    # share keys with these but too few shingles.
    rng, words = random.Random(7), [f"w{i}" for i in range(300)]
    texts = [" ".join(words[start:start + 100]) for start in range(0, 120, 4)]
    for share in (2, 2, 2, 9, 9, 12):
        changed = words[:100]
        for place in rng.sample(range(100), share):
            changed[place] = f"x{rng.random()}"
        texts.append(" ".join(changed))
    rows = [(i, text, "h") for i, text in enumerate(rng.sample(texts, len(texts)))]
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = _sorted(near_duplicates(docs, words=3, percent=85), "doc_id", "component_id")
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 450)
    assert _sorted(near_duplicates(docs, words=3, percent=85), "doc_id", "component_id") == whole
    assert 1 < len({component for _, component in whole}) < len(rows)


def test_near_duplicates_link_through_texts_without_identifier(spark):
    words = [f"w{i}" for i in range(110)]
    chain = [(i, " ".join(words[start:start + 100]), "h") for i, start in ((1, 0), (None, 5), (2, 10))]
    got = near_duplicates(spark.createDataFrame(chain, SCHEMA), words=3, percent=85)
    assert {r["component_id"] for r in got.collect()} == {1}


def test_repeated_passages_equal_a_search_of_all_strings(spark, empty, monkeypatch):
    rows, length = _rows(4, ["ab", "ba" * 6, "é", "x" * 30, "aab"], longest=9), 20
    bodies = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    seen = Counter(b[i:i + length] for _, b in bodies for i in range(len(b) - length + 1))
    want = []
    for doc_id, body in bodies:
        gone = [any(seen[body[i:i + length]] > 1 for i in range(max(0, k - length + 1), min(k, len(body) - length) + 1))
                for k in range(len(body))]
        kept = bytes(b for b, g in zip(body, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want.append((doc_id, len(body), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length)
    assert _sorted(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(want)
    assert remove_repeated_passages(empty).count() == 0
    # The same result where the lists are too long to be sent to every task.
    monkeypatch.setattr(repeated_passages, "BROADCAST_RUNS", 0)
    monkeypatch.setattr(repeated_passages, "BROADCAST_NAMES", 0)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length)
    assert _sorted(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(want)


def test_benchmark_passages_equal_a_search_of_all_windows(spark, empty):
    rows = _rows(5, ["a", "B", "b", "é", "É", "c-d"], longest=60)
    items = [(1, "a b a b é b a a b c d"), (2, None), (3, "c d c d"), (4, ""), (5, rows[7][1])]
    split = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    index = defaultdict(set)
    for item, text in items:
        words = re.findall(split, _lower(text))
        for i in range(max(len(words) - 9, 1) if words else 0):
            index[tuple(words[i:i + 10])].add(str(item))
    want = []
    for doc_id, text, _ in rows:
        words, hit, found = re.findall(split, _lower(text)), set(), set()
        for size in {len(k) for k in index}:
            for i in range(len(words) - size + 1):
                if items_here := index.get(tuple(words[i:i + size])):
                    found |= items_here
                    hit |= set(range(i, i + size))
        want.append((doc_id, len(words), len(hit), len(found),
                     hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(spark.createDataFrame(rows, SCHEMA), table)
    assert _sorted(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(want)
    assert find_benchmark_passages(empty, table).count() == 0


def test_licences_are_found_with_errors(spark, empty):
    rows = [(1, "x. Released under the MIT Licence.", "h"), (2, "GNU General-Public License; cc by", "h"),
            (3, None, "h"), (4, "admit license", "h")]
    got = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1]["n_base"], got[1]["labels"]) == (0, "mit-notice") and 0.8 < got[1]["score"] < 1
    assert (got[2]["n_base"], got[2]["first_word"], got[2]["last_word"], got[2]["base_labels"]) == (2, 0, 4, "cc-by,gpl")
    assert (got[3]["n_words"], got[3]["first_word"], got[3]["score"]) == (0, None, 0.0)
    assert got[4]["n_base"] == 0
    assert scan_licenses(empty).count() == 0
