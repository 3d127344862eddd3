"""Benchmark passages inside training documents, found by winnowing.

Every window of ten words has a fingerprint: the smallest hash among its runs of five
words. Neighbouring windows mostly share it, so a text is represented by few
fingerprints, yet two texts that share any window share its fingerprint. Documents and
benchmark items are joined on fingerprints; each hit is then extended, that is, the
windows around it are compared in full.

Only the texts with such a hit are read a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.corpus import read_corpus
from fareline.session import job
from fareline.sinks.tables import materialize
from fareline.sources.tables import union_by_name

WINDOW = 10  # words that count as a copied passage
GRAM = 5     # words per hashed run

# Fingerprints or keys up to this number are sent to every task; beyond it both sides are shuffled.
BROADCAST_ROWS = 500_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _word_hashes(text: Column) -> Column:
    """Hash of each word; A-Z is lower-cased, other letters are not."""
    # lower() is faster, and changes nothing but A-Z where all characters are ASCII.
    lower = (F.when(F.octet_length(text) == F.length(text), F.lower(text))
             .otherwise(F.translate(text, _UPPER, _LOWER)))
    return F.transform(F.filter(F.split(lower, _SEPARATORS), lambda w: w != ""), lambda w: F.xxhash64(w))


def _computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an array column that later expressions read instead of computing it again per element."""
    return rows.withColumn(name, F.explode(F.array(value)))


def _marks(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``marks`` to rows of ``words``: winnowing fingerprints, and whole runs of shorter lengths.

    Texts below the window's length have no fingerprints.
    """
    grams = F.expr("transform(sequence(0, size(words) - {0}), i -> xxhash64({1}))".format(
        GRAM, ", ".join(f"get(words, i + {k})" for k in range(GRAM))))
    rows = _computed(rows, "grams", F.when(F.size("words") >= WINDOW, grams).otherwise(F.array().cast("array<long>")))
    spread = WINDOW - GRAM + 1
    least = F.expr("transform(sequence(0, size(grams) - {0}), i -> least({1}))".format(
        spread, ", ".join(f"get(grams, i + {k})" for k in range(spread))))
    parts = [F.when(F.size("grams") > 0, F.array_distinct(least)).otherwise(F.array().cast("array<long>"))]
    for length in lengths:
        if length < WINDOW:
            parts.append(F.transform(_runs(length), lambda run: run["a"]))
    return rows.withColumn("marks", F.concat(*parts)).drop("grams")


def _runs(length: int) -> Column:
    """Every run of ``length`` words as two independent hashes, compared as one 128-bit value."""
    return F.expr(f"""CASE WHEN size(words) >= {length} THEN transform(sequence(1, size(words) - {length} + 1),
        i -> struct(xxhash64(slice(words, i, {length})) AS a, xxhash64({length}, slice(words, i, {length})) AS b))
        ELSE array() END""")


def _passages(rows: DataFrame, lengths: list[int], *columns: str) -> DataFrame:
    """One row per run of each length: ``columns``, ``length``, ``at`` and ``whole``."""
    parts = [rows.select(*columns, F.lit(length).alias("length"), F.posexplode(_runs(length)).alias("at", "whole"))
             for length in lengths]
    return union_by_name(parts)


def find_benchmark_passages(docs: DataFrame, items: DataFrame, item_id: str = "item_id") -> DataFrame:
    """Words of each document that lie in a passage copied from a benchmark item.

    A passage is ten consecutive words of an item, or all words of a shorter one. Returns
    per row ``doc_id``, ``n_words``, ``n_hit`` (words inside copied passages), ``n_items``,
    ``items_sha256`` (digest of the sorted, comma-joined item ids) and ``contaminated``.
    Null and empty texts have no words; items without words and null items match nothing;
    repeated rows repeat their result.
    """
    item_words = materialize(_computed(
        items.select(F.col(item_id).cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")),
        "words", _word_hashes(F.col("text"))).drop("text").where(F.size("words") > 0), "benchmark-words")
    lengths = sorted(r[0] for r in item_words.select(
        F.least(F.size("words"), F.lit(WINDOW)).alias("length")).distinct().collect()) or [WINDOW]
    full = F.size("words") >= WINDOW
    marks = _marks(item_words.where(full), []).select(F.explode("marks").alias("mark"))
    wanted = [_passages(item_words.where(full), [WINDOW], "item_id", "words")]
    for length in lengths:
        if length < WINDOW:
            wanted.append(_passages(item_words.where(F.size("words") == length), [length], "item_id", "words"))
            marks = marks.union(wanted[-1].select("whole.a"))
    marks = materialize(marks.distinct().withColumn("hit", F.lit(True)), "benchmark-marks")

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")))
    hashed = _computed(texts, "words", _word_hashes(F.col("text"))).drop("text")
    # The null mark stands for the document itself, so that one pass over the texts yields both.
    found = (_marks(hashed, lengths)
             .select("doc_id", "key", F.size("words").alias("n_words"),
                     F.explode(F.concat(F.array(F.lit(None).cast("long")), "marks")).alias("mark"))
             .join(_sized(marks), "mark", "left").where(F.col("mark").isNull() | F.col("hit")))
    found = materialize(found.select("doc_id", "key", "n_words", "hit"), "benchmark-hits")
    suspects = materialize(found.where("hit").select("key").distinct(), "benchmark-suspects")
    again = _computed(texts.join(_sized(suspects), "key", "left_semi"), "words", _word_hashes(F.col("text")))
    hits = materialize(_passages(again, lengths, "key").distinct()
                       .join(union_by_name(wanted).select("item_id", "length", "whole"), ["length", "whole"])
                       .select("key", "at", "length", "item_id").distinct(), "benchmark-passages")
    words_hit = (hits.select("key", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("word"))
                 .distinct().groupBy("key").agg(F.count(F.lit(1)).alias("n_hit")))
    items_hit = hits.groupBy("key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return (found.where("hit IS NULL").join(words_hit.join(items_hit, "key"), "key", "left")
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def _sized(rows: DataFrame) -> DataFrame:
    """Send a written table to every task if it is small; otherwise the join shuffles both sides."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


@job
def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passages of ``benchmark`` items in all ``documents``."""
    return find_benchmark_passages(read_corpus(spark, root, "documents", "doc_id", "text"),
                                   read_corpus(spark, root, "benchmark", "item_id", "text"))
