"""From raw documents to training tokens: the corpus operators as one pipeline.

Each stage takes the session, the documents its predecessor kept and the folder of the
input tables. All but the last return documents again, with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.corpus import read_corpus
from fareline.llm.decontaminate import find_benchmark_passages
from fareline.llm.language_id import document_evidence, fit_letters, identify_languages
from fareline.llm.mixing import mix_documents
from fareline.llm.near_dedup import near_duplicates
from fareline.llm.token_store import document_checks, write_token_shards
from fareline.session import job, scratch_path
from fareline.sinks.tables import materialize

# Lists of dropped documents up to this length are sent to every task; longer ones are shuffled.
BROADCAST_ROWS = 500_000


def _row_name() -> Column:
    """Names a row by identifier and text, as identifiers may be null or repeated."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def _named(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(_row_name().alias("doc_id"), "text", *columns)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose row name is not in the only column of ``dropped``."""
    names = materialize(dropped.toDF("_dropped").distinct(), "dropped-documents")
    names = F.broadcast(names) if names.count() <= BROADCAST_ROWS else names
    return docs.join(names, _row_name() == F.col("_dropped"), "left_anti")


@job
def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no known language: those without letters or with doubtful evidence."""
    model = fit_letters(docs.select("text", F.col("lang").alias("language")))
    found = identify_languages(document_evidence(_named(docs, "source")), model)
    return _without(docs, found.where(~F.col("accepted")).select("doc_id"))


@job
def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of exact repeats of it."""
    groups = materialize(near_duplicates(_named(docs)), "near-decisions")
    single = _without(docs, groups.where(~F.col("kept")).select("doc_id"))
    repeated = materialize(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                           "repeated-rows")
    if repeated.isEmpty():
        return single
    once = single.join(repeated.toDF("_repeated"), _row_name() == F.col("_repeated"), "left_semi")
    return _without(single, repeated).unionByName(once.dropDuplicates(["doc_id", "text"]))


@job
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(_named(docs), read_corpus(spark, root, "benchmark", "item_id", "text"))
    return _without(docs, found.where("contaminated").select("doc_id"))


@job
def keep_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares.

    Documents of groups that are to hold more than they have come more than once.
    """
    name = F.xxhash64("doc_id", *[F.coalesce(c, F.lit("")) for c in ("text", "source", "lang")])
    mixed = mix_documents(docs.select(name.alias("doc_id"), "text", "source", "lang"))
    drawn = materialize(mixed.where("sampled").select(F.col("doc_id").alias("_drawn"), F.col("copies").alias("_copies"))
                        .distinct(), "drawn-documents")
    drawn = F.broadcast(drawn) if drawn.count() <= BROADCAST_ROWS else drawn
    return (docs.join(drawn, name == F.col("_drawn"))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_copies").cast("int"))))
            .select(*docs.columns))


@job
def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token ids as Arrow files and list where each document lies in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return document_checks(write_token_shards(docs, scratch_path(spark, "tokens"), tokenizer))


STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", keep_mixture),
    ("token output", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs = read_corpus(spark, root, "documents", "*")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
