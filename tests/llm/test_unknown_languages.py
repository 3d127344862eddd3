"""Texts in languages that no label names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fareline.llm.corpus import read_corpus
from fareline.llm.language_id import document_evidence, fit_letters, identify_languages

FOREIGN = [
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i "
    "sumieniem i powinni postępować wobec innych w duchu braterstwa.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и "
    "должны поступать в отношении друг друга в духе братства.",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja "
    "omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
    # Random letters, made up for the test.
    "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz    ", k=1500)),
]


@pytest.fixture(scope="module")
def docs(spark, root):
    return read_corpus(spark, root, "documents", "doc_id", "text", "lang", "source")


def test_unlabelled_languages_are_rejected(spark, docs):
    model = fit_letters(docs.select("text", F.col("lang").alias("language")))
    foreign = spark.createDataFrame([(-i - 1, text, None, "src0") for i, text in enumerate(FOREIGN)], docs.schema)
    found = identify_languages(document_evidence(docs.unionByName(foreign)), model).where("doc_id < 0").collect()
    assert [(r["language"], r["confidence"], r["accepted"]) for r in found] == [(None, 0.0, False)] * len(FOREIGN)


@pytest.mark.parametrize("left_out", ["es", "de"])
def test_a_language_left_out_of_the_labels_is_rejected(docs, left_out):
    model = fit_letters(docs.where(F.col("lang") != left_out).select("text", F.col("lang").alias("language")))
    found = identify_languages(document_evidence(docs), model).join(docs.select("doc_id", "lang"), "doc_id")
    shares = {r[0]: r[1] for r in found.groupBy(F.col("lang") == left_out).agg(F.avg(F.col("accepted").cast("int"))).collect()}
    assert shares[True] < 0.1 and shares[False] > 0.99
