"""Language identification that weighs several kinds of evidence.

The text gives a likelihood under each language's letter statistics. Where a page
declares a language in its markup, where its address ends in a country's suffix, and
what else its host publishes are further, independent evidence. All of it is multiplied
by Bayes' rule. Host priors are smoothed in steps: a host with few texts leans on its
parent domain, a small domain on the whole corpus.

"None of these" competes as a language of its own. Its likelihood follows from how held-out
texts of a language, and texts of the others, score under that language's statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.corpus import read_corpus
from fareline.llm.textbytes import lower_ascii, text_blocks
from fareline.session import job
from fareline.sinks.tables import materialize

# Languages of country suffixes; others say nothing.
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es",
                    "uk": "en", "us": "en", "ie": "en", "au": "en"}

# Distinct labelled texts per language that the letter statistics are fitted on, at most.
SAMPLE_PER_LANGUAGE = 500
SAMPLE_GROUPS = 16
# Likelihood ratio of a declared language, and of an address suffix, against each other language.
DECLARED_ODDS = 20.0
SUFFIX_ODDS = 5.0
# Letter triples overlap, so each counts for a part of its information only.
TRIPLE_WEIGHT = 0.3
# Texts of its own that outweigh what a host or domain inherits from the level above.
PRIOR_STRENGTH = 5.0
# An unknown language scores, per triple, this far from a language's own texts towards those of
# the other languages, and at least so much below its own: close relatives may both be labelled.
UNKNOWN_SHARE = 0.5
LEAST_GAP = 1.0
# Texts less certain than this are rejected.
LEAST_CONFIDENCE = 0.5

_SLOTS = 1 << 16


@dataclass
class LetterModel:
    languages: list[str]
    log_likelihood: np.ndarray  # languages x triple slots
    unknown: np.ndarray  # log-likelihood per triple of "none of these" where a language fits best


def _triples(block) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each byte triple, and whether it lies within one text and holds a letter."""
    data = lower_ascii(block).data
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    code = np.where(letter, data, 32).astype(np.uint32)
    slots = (code[:-2] * np.uint32(40503) + code[1:-1] * np.uint32(2654435) + code[2:] * np.uint32(97)) % _SLOTS
    good = letter[:-2] | letter[1:-1] | letter[2:]
    inner = block.offsets[1:-1]
    for back in (1, 2):
        at = inner - back
        good[at[(at >= 0) & (at < len(good))]] = False
    return slots.astype(np.int64), good


def _log_shares(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + 0.5
    return np.log(smoothed / smoothed.sum(1, keepdims=True)).astype(np.float32)


def _unknown_scores(halves: np.ndarray) -> np.ndarray:
    """Score per triple below which a text is in none of the languages, for each best language.

    ``halves`` holds the triple counts of two halves of the labelled texts. One half is scored by
    the statistics of the other, so no text is measured by itself.
    """
    fitted, held_out = _log_shares(halves[0]).astype(np.float64), halves[1]
    lowest = fitted.min(1)
    scores = held_out @ fitted.T / np.maximum(held_out.sum(1, keepdims=True), 1)
    out = lowest.copy()
    for k in np.flatnonzero((halves.sum(2) > 0).all(0)):
        others = np.delete(scores[:, k], k)[np.delete(held_out.sum(1), k) > 0]
        gap = scores[k, k] - (np.median(others) if len(others) else lowest[k])
        out[k] = scores[k, k] - max(LEAST_GAP, UNKNOWN_SHARE * gap)
    return out


def fit_letters(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LetterModel:
    """Fit letter statistics on ``text`` and ``language`` rows.

    At most ``per_language`` distinct texts of each language are used, chosen by a hash of the
    text. Every label is learned; each takes 256 KB of the model. Executors count; the driver
    receives the counts, which only more languages can make larger.
    """
    rows = (labelled.where(F.col("text").isNotNull() & F.col("language").isNotNull())
            .select("language", "text", F.xxhash64("text").alias("name")))
    # Chosen within groups first, so that one task per language sees a fixed number of texts.
    names = rows.select("language", "name", F.pmod("name", F.lit(SAMPLE_GROUPS)).alias("group")).distinct()
    for keys in (["language", "group"], ["language"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("name"))
        names = names.withColumn("place", place).where(F.col("place") <= per_language)
    chosen = materialize(names.drop("group"), "language-sample")
    sample = (rows.join(F.broadcast(chosen), ["language", "name"]).dropDuplicates(["language", "name"])
              .select("language", "text", (F.col("place") % 2).alias("half")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.empty(batch.num_rows, object)
            names[:] = list(zip(batch.column("language").to_pylist(), batch.column("half").to_pylist()))
            for block in text_blocks(batch.column("text")):
                slots, good = _triples(block)
                owner = np.repeat(np.arange(len(block)), np.diff(block.offsets))[:len(slots)]
                here = names[block.first:block.first + len(block)]
                for name in set(here):
                    own = np.array([other == name for other in here])
                    sums = np.bincount(slots[good & own[owner]], minlength=_SLOTS)
                    kept = np.flatnonzero(sums)
                    yield pa.RecordBatch.from_pydict({"language": [name[0]] * len(kept), "half": [name[1]] * len(kept),
                                                      "slot": kept, "n": sums[kept]})

    sums = (sample.mapInArrow(count, "language string, half long, slot long, n long")
            .groupBy("language", "half", "slot").agg(F.sum("n").alias("n"))).toPandas()
    languages = sorted(r[0] for r in chosen.select("language").distinct().collect())
    halves = np.zeros((2, len(languages), _SLOTS))
    if len(sums):
        rank = sums["language"].map({name: i for i, name in enumerate(languages)})
        halves[sums["half"].to_numpy(), rank.to_numpy(), sums["slot"].to_numpy()] = sums["n"]
    return LetterModel(languages, _log_shares(halves.sum(0)), _unknown_scores(halves))


def text_evidence(rows: DataFrame, model: LetterModel) -> DataFrame:
    """Replace ``text`` by ``letters`` (triples read) and ``evidence``.

    The evidence is the log-likelihood of each language and, last, of none of them.
    """
    columns = [c for c in rows.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read, sums = np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, len(model.languages)))
            for block in text_blocks(batch.column("text")):
                slots, good = _triples(block)
                starts = np.minimum(block.offsets[:-1], len(slots))
                here = slice(block.first, block.first + len(block))
                total = np.concatenate([[0], np.cumsum(good)])
                ends = np.minimum(block.offsets[1:], len(slots))
                read[here] = total[ends] - total[starts]
                for k in range(len(model.languages)):
                    total = np.concatenate([[0.0], np.cumsum(model.log_likelihood[k][slots] * good, dtype=np.float64)])
                    sums[here, k] = total[ends] - total[starts]
            if len(model.languages):
                sums = np.column_stack([sums, read * model.unknown[sums.argmax(1)]])
                sums = (sums - sums.max(1, keepdims=True)) * TRIPLE_WEIGHT
            evidence = pa.ListArray.from_arrays(
                pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * sums.shape[1]), pa.array(sums.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(read), evidence],
                                             names=[*columns, "letters", "evidence"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in columns)
    return rows.mapInArrow(score, f"{kinds}, letters long, evidence array<double>")


def _posterior(scores: Column) -> Column:
    """Turn log-scores into probabilities."""
    parts = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    total = F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(parts, lambda x: x / total)


def _sums(column: str, n: int) -> list[Column]:
    return [F.sum(F.get(column, F.lit(i))).alias(f"s{i}") for i in range(n)]


def _smoothed(sums: list[Column], size: Column, above: Column) -> Column:
    return F.array(*[(s + PRIOR_STRENGTH * F.get(above, F.lit(i))) / (size + PRIOR_STRENGTH)
                     for i, s in enumerate(sums)])


def identify_languages(texts: DataFrame, model: LetterModel, id_col: str = "doc_id") -> DataFrame:
    """The language of every row of ``id_col``, ``text``, ``declared``, ``suffix`` and ``host``.

    ``declared`` is a language code from markup, ``suffix`` the end of the address; null or
    unknown values carry no evidence. Returns ``id_col``, ``language``, ``confidence`` (its
    posterior probability), ``text_language`` (by the text alone), ``letters`` and
    ``accepted``. A text without letters, null ones included, has no language and confidence 0
    and is rejected; so is one that fits none of the model's languages. A text below the least
    confidence is rejected too. Repeated rows repeat their result.
    """
    n = len(model.languages) + 1  # the last is "none of these"
    if not model.languages:
        return texts.select(id_col, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
                            F.lit(None).cast("string").alias("text_language"), F.lit(0).cast("long").alias("letters"),
                            F.lit(False).alias("accepted"))
    rows = texts.select(id_col, F.coalesce("text", F.lit("")).alias("text"),
                        F.lower(F.substring("declared", 1, 2)).alias("declared"),
                        F.lower("suffix").alias("suffix"), F.coalesce("host", F.lit("")).alias("host"))
    scored = materialize(text_evidence(rows, model).withColumn("alone", _posterior(F.col("evidence")))
                         .withColumn("domain", F.regexp_extract("host", r"[^.]*\.?[^.]*$", 0)), "language-evidence")
    # Expected texts per language of each host, then of each parent domain and of the corpus.
    hosts = (scored.where("letters > 0").groupBy("domain", "host")
             .agg(F.count(F.lit(1)).alias("size"), *_sums("alone", n)))
    whole = hosts.agg(F.sum("size").alias("size"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(n)]).first()
    corpus = F.array(*[F.lit(((whole[f"s{i}"] or 0.0) + 1) / ((whole["size"] or 0) + n)) for i in range(n)])
    columns = [F.col(f"s{i}") for i in range(n)]
    domains = (hosts.groupBy("domain").agg(F.sum("size").alias("size"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(n)])
               .select("domain", _smoothed(columns, F.col("size"), corpus).alias("above")))
    priors = (hosts.join(domains, "domain")
              .select("host", _smoothed(columns, F.col("size"), F.col("above")).alias("prior")))
    names = F.array(*map(F.lit, model.languages), F.lit(None).cast("string"))
    suffixes = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair])

    def evidence(value: Column, odds: float) -> Column:
        return F.transform(names, lambda name: F.when(value == name, F.lit(float(np.log(odds)))).otherwise(0.0))

    declared = evidence(F.col("declared"), DECLARED_ODDS)
    by_suffix = evidence(F.try_element_at(suffixes, F.coalesce("suffix", F.lit(""))), SUFFIX_ODDS)
    parts = F.arrays_zip(F.col("evidence").alias("a"), declared.alias("b"), by_suffix.alias("c"),
                         F.coalesce("prior", corpus).alias("d"))
    return (scored.join(priors, "host", "left")
            .withColumn("posterior", _posterior(F.transform(
                parts, lambda p: p["a"] + p["b"] + p["c"] + F.log(p["d"]))))
            .withColumn("language", F.when(F.col("letters") > 0, F.get(names, F.expr(
                "array_position(posterior, array_max(posterior)) - 1").cast("int"))))
            .withColumn("confidence", F.when(F.col("language").isNotNull(), F.array_max("posterior")).otherwise(0.0))
            .select(id_col, "language", "confidence",
                    F.when(F.col("letters") > 0, F.get(names, F.expr(
                        "array_position(alone, array_max(alone)) - 1").cast("int"))).alias("text_language"),
                    "letters", (F.col("confidence") >= LEAST_CONFIDENCE).alias("accepted")))


_DECLARED = r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-zA-Z]{2})"


def document_evidence(docs: DataFrame) -> DataFrame:
    """Evidence columns of ``documents`` rows: markup in the text, and the source as host."""
    declared = F.when(F.instr("text", "<html") > 0, F.regexp_extract("text", _DECLARED, 1))
    return docs.select("doc_id", "text", declared.alias("declared"),
                       F.when(F.instr("source", ".") > 0, F.regexp_extract("source", r"[^.]*$", 0)).alias("suffix"),
                       F.col("source").alias("host"))


@job
def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all ``documents``; their ``lang`` labels fit the letter statistics only."""
    docs = read_corpus(spark, root, "documents", "doc_id", "text", "lang", "source")
    model = fit_letters(docs.select("text", F.col("lang").alias("language")))
    return identify_languages(document_evidence(docs), model)


@job
def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all web ``pages`` from text, declared language, address suffix and host."""
    docs = read_corpus(spark, root, "documents", "text", "lang")
    model = fit_letters(docs.select("text", F.col("lang").alias("language")))
    host = F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#:]*)", 1))
    body = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    pages = read_corpus(spark, root, "pages", "page_id", "url", "html").select(
        "page_id", body.alias("text"), F.regexp_extract("html", _DECLARED, 1).alias("declared"),
        F.regexp_extract(host, r"[^.]*$", 0).alias("suffix"), host.alias("host"))
    return identify_languages(pages, model, "page_id")
