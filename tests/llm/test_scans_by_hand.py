"""Personal data, licence phrases and URL rules against plain versions.

All rows are made up for the tests; they hold nulls, empty and very long texts, repeats and an extra column.
"""

from __future__ import annotations

import hashlib
import random
import re
from urllib.parse import quote

import pytest

from fareline.llm.license_scan import scan_licenses
from fareline.llm.pii import PiiTagger, find_personal_data, labelled_table, passes_luhn
from fareline.llm.url_filter import DEFAULT_RULES, RULES_SCHEMA, apply_url_rules

SCHEMA = "doc_id long, text string, spans string"


def _texts(pieces, seed, n=300, most=12):
    rng = random.Random(seed)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, most))) for _ in range(n)]
    texts += [texts[0], "plain words " * 60_000 + pieces[0], "", None]
    return [(i % n, text, "odd") for i, text in enumerate(texts)] + [(None, texts[1], None)]


def _rows(df):
    return sorted(str(tuple(row)) for row in df.collect())


@pytest.fixture(scope="module")
def tagger():
    return PiiTagger(labelled_table())


def test_personal_data_equals_the_patterns_tried_one_by_one(spark, tagger):
    pieces = ["mo@ex-a.example.org", "@", "a.b%c", " ", ".", "10.0.0.255", "300.1.1.1", "1.2.3", "4111 1111-1111 1111", "0000000000000",
              "+49 (30) 555.010-20", "+", "(", "7", "é", "-", "\n", " at ", "+1 23"]
    rows, want = _texts(pieces, 11), []
    checks = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and passes_luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    for doc_id, text, _ in rows:
        spans = [(m.start(), place, kind, m.end()) for place, (kind, pattern, good) in enumerate(checks)
                 for m in re.finditer(pattern, text or "") if good(m[0])]
        digest = hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)).encode()).hexdigest()
        want.append(str((doc_id, *(sum(s[2] == kind for s in spans) for kind, *_ in checks), digest)))
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA), tagger)
    assert _rows(found.drop("spans")) == sorted(want)
    assert find_personal_data(spark.createDataFrame([], SCHEMA), tagger).count() == 0


def test_spelled_out_addresses_are_found_in_any_case(tagger):
    texts = {"ask JANE DOT ROE AT EXAMPLE DOT ORG about it": "JANE DOT ROE AT EXAMPLE DOT ORG",
             "send it to bob(dot)lee at example(dot)org thanks": "bob(dot)lee at example(dot)org",
             "we met at the dot com boom in 1999": None, "STARE AT THE DOT ABOVE": None}
    for (text, want), spans in zip(texts.items(), tagger.tag(list(texts))):
        assert [text[a:b] for _, a, b in spans] == ([want] if want else [])


def test_licence_phrases_equal_a_search_word_by_word(spark):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    pieces = ["GNU general ", "public-License", "gnu ", "Apache\n", "license ", "CC", " by ", "mit ", "é", ".", "cc by "]
    rows, want = _texts(pieces, 12), []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in at]
        want.append(str((doc_id, len(words), len(at), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in at})))))
    found = scan_licenses(spark.createDataFrame(rows, SCHEMA))
    assert _rows(found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")) == sorted(want)


def test_url_rules_equal_trying_each_rule(spark):
    pieces = ["http://", "://", "example.", "net", "com", "org", "/", "/en/", "/de/", "/fr/x", "?", "#", ".", "WWW.", quote("é"), "é"]
    rng = random.Random(13)
    urls = ["".join(rng.choices(pieces[:2], k=rng.random() < .95)) + "".join(rng.choices(pieces[2:], k=rng.randint(0, 7)))
            for _ in range(2000)]
    rows, want = [*enumerate([*urls, *urls[:50], None, ""]), (None, urls[3])], []
    for page_id, url in rows:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
        fits = [(len(h + p), h + p, verdict) for verdict, h, p in DEFAULT_RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        want.append(str((page_id, host, path, rule, verdict)))
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, host string")
    rules = spark.createDataFrame(DEFAULT_RULES, RULES_SCHEMA)
    assert _rows(apply_url_rules(pages, rules)) == sorted(want)
    assert apply_url_rules(pages.limit(0), rules).count() == 0
