"""The drawn sample meets its targets, also where some groups hold less than they are to give."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline.llm.corpus import read_corpus
from fareline.llm.mixing import mix_documents, mixture_shares
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def skewed(spark):
    """Texts dealt to 300 sources: the first has 30 % of them, the last ones a few each."""
    docs = read_corpus(spark, data_dir("sf0.1"), "documents", "doc_id", "text", "lang")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(10_000)) / 10_000
    rest = F.floor(F.pow((draw - 0.3) / 0.7, 3) * 299).cast("int") + 1
    return docs.withColumn("source", F.when(draw < 0.3, F.lit(0)).otherwise(rest).cast("string"))


def test_sample_of_skewed_sources_has_the_target_shares(skewed):
    mixed = mix_documents(skewed).cache()
    kept = mixed.agg(F.sum(F.col("tokens") * F.col("copies")) / F.sum("tokens")).first()[0]
    shares = mixture_shares(mixed).toPandas()
    assert mixed.where("copies > 1").count() and abs(kept - 0.5) < 0.02 and shares["reachable"].all()
    wide = shares[(shares["kind"] != "source") | (shares["name"] == "0")]
    assert len(wide) > 5 and (wide["sampled"] - wide["target"]).abs().max() < 0.015


def test_given_weights_are_met_or_reported(skewed):
    weights = {"language": {"en": 1, "de": 1, "fr": 2}, "source": {"0": 3, "1": 1}}
    shares = mixture_shares(mix_documents(skewed, weights=weights), weights).toPandas().set_index(["kind", "name"])
    assert shares.loc[("language", "fr"), "planned"] == pytest.approx(0.5, abs=1e-4)
    assert shares.loc[("source", "0"), "planned"] == pytest.approx(0.75, abs=1e-4)
    assert shares.loc[("language", "es"), "sampled"] == 0
    weights = {"language": {"en": 1, "xx": 1}}
    shares = mixture_shares(mix_documents(skewed, weights=weights), weights).toPandas().set_index(["kind", "name"])
    assert not shares.loc[("language", "xx"), "reachable"] and shares.loc[("language", "xx"), "target"] == 0.5
