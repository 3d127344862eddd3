"""Trained, sampling and writing corpus operators, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from fareline.llm.corpus import read_corpus
from fareline.llm.language_id import document_evidence, fit_letters, identify_languages
from fareline.llm.mixing import mix_documents
from fareline.llm.pii import PiiTagger, labelled_table, passes_luhn, pattern_spans
from fareline.llm.token_store import document_checks, write_token_shards
from fareline.llm.url_filter import DEFAULT_RULES, RULES_SCHEMA, apply_url_rules
from fareline.session import scratch_path


def test_pattern_spans_equal_the_plain_patterns():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("a1.@+- (94", k=rng.randint(0, 40)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                want.append(("card", *m.span()))
        assert [s for s in pattern_spans(text) if s[0] in ("email", "card")] == sorted(want, key=lambda s: s[1])


def test_tagger_finds_unseen_personal_data_only():
    tagger = PiiTagger(labelled_table())
    found, clean = tagger.tag(["we paid with 4222333344445555 then", "it took 12 days in 1999 at most"])
    assert found == [("card", 13, 29)] and clean == []


def test_languages_of_held_out_texts(spark, root):
    docs = read_corpus(spark, root, "documents", "doc_id", "text", "lang", "source")
    model = fit_letters(docs.where("doc_id % 2 = 0").select("text", F.col("lang").alias("language")), 100)
    held_out = docs.where("doc_id % 2 = 1")
    found = identify_languages(document_evidence(held_out), model).join(held_out, "doc_id")
    right, total = found.agg(F.count_if(F.expr("language = lang AND accepted")), F.count("*")).first()
    assert right >= 0.99 * total
    blank = spark.createDataFrame([(1, None, None, None), (2, "  12", "en", "x.de")], docs.schema)
    assert {r["accepted"] for r in identify_languages(document_evidence(blank), model).collect()} == {False}


def test_mixture_meets_its_targets(spark, root):
    docs = read_corpus(spark, root, "documents", "doc_id", "text", "source", "lang")
    rows = mix_documents(docs).toPandas()
    assert len(rows) == docs.count() and rows["probability"].between(0, 1).all()
    assert abs((rows["tokens"] * rows["probability"]).sum() / rows["tokens"].sum() - 0.5) < 0.01
    shares = rows.groupby("language")["tokens"].sum() / rows["tokens"].sum()
    aims = shares ** 0.7 / (shares ** 0.7).sum()
    scaled = (rows["tokens"] * rows["scale"]).groupby(rows["language"]).sum() / rows["tokens"].sum()
    assert np.allclose(scaled.sort_index(), aims.sort_index(), atol=1e-4)
    assert mix_documents(docs.limit(0)).count() == 0


def test_token_files_hold_the_tokenizer_s_ids(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(3)
    parts = ["a", "é", " ", "  ", "\n", "'s", "1", ".", " ", "漢", "Word", "%%"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(300)] + [(300, None)]
    rows += [(301, "a <|endoftext|> b"), (302, "x<|endoftext|><|endoftext|>\n y"), (303, "<|endoftext|")]
    want, start = [], 0
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    shards = write_token_shards(docs, scratch_path(spark, "tokens-test"), path, length=16)
    assert sorted(tuple(r) for r in document_checks(shards).collect()) == want
    assert document_checks(write_token_shards(docs.limit(0), scratch_path(spark, "tokens-test"), path)).count() == 0


def test_longest_url_rule_wins(spark):
    urls = ["http://a.example.net/en/x", "http://example.net/de", "HTTP://EXAMPLE.com/de/?q", "ftp://x.org/fr/", None,
            "no address", "http://net/", "http://example.net", "http://notnet/", "http://a.com#/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = apply_url_rules(pages, spark.createDataFrame(DEFAULT_RULES, RULES_SCHEMA)).orderBy("page_id").collect()
    assert [r["rule"] for r in got] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None,
                                        None, "net/", None, None, None]
    assert [r["verdict"] for r in got[:4]] == ["allow", "block", "block", "allow"]
