"""Mixing sources to target weights by iterative proportional fitting.

Tokens are counted per cell of source, language and topic. Raking scales the cells
until the shares of every source, language and topic meet their targets at once; the
scales have the form ``source x language x topic``. A document is then drawn at a rate
proportional to its cell's scale. Where a group is to hold more than it has, the rate is
above 1 and its documents are repeated, so the other groups keep their targets.

Source factors follow from the other two within each source, so a pass over the cells
needs one small aggregate per language and topic, whatever the number of sources.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.corpus import read_corpus
from fareline.session import job
from fareline.sinks.tables import materialize

# Share of the corpus's tokens that the sample is to hold.
KEPT_SHARE = 0.5
# Targets are the present shares to this power: below 1 large groups shrink and small ones grow.
SOURCE_POWER = 0.5
LANGUAGE_POWER = 0.7
TOPIC_POWER = 1.0
# Raking stops when no language or topic share is off by more than this part of itself.
TOLERANCE = 1e-6
MOST_PASSES = 100
_UNKNOWN = "(none)"

# Target weights by group, for any of "source", "language" and "topic".
Weights = Mapping[str, Mapping[str, float]]


def _powered(shares: dict[str, float], power: float) -> dict[str, float]:
    raised = {k: v ** power for k, v in shares.items() if v > 0}
    total = sum(raised.values())
    return {k: v / total for k, v in raised.items()}


def _factor(column: str, factors: dict[str, float]) -> Column:
    pairs = [F.lit(x) for pair in factors.items() for x in pair]
    return F.try_element_at(F.create_map(*pairs), F.col(column))


def _goals(shares: dict[str, float], power: float, weights: Mapping[str, float] | None) -> dict[str, float]:
    if weights is None:
        return _powered(shares, power)
    total = sum(weights.get(name, 0.0) for name in shares)
    if not total:
        raise ValueError(f"no group with a target weight has any tokens: {sorted(weights)[:5]}")
    return {name: weights.get(name, 0.0) / total for name in shares}


def _weight_table(cells: DataFrame, weights: Mapping[str, float], column: str) -> DataFrame:
    return cells.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], f"{column} string, weight double")


def rake(cells: DataFrame, language_power: float = LANGUAGE_POWER, topic_power: float = TOPIC_POWER,
         source_power: float = SOURCE_POWER, weights: Weights | None = None) -> DataFrame:
    """Add ``scale`` to cells of ``source``, ``language``, ``topic`` and ``tokens``.

    ``weights`` replace the powers of the present shares; a group they leave out gets nothing.

    The scaled tokens of every source, language and topic have their target shares, and their
    sum is that of the cells. Languages and topics are few (their table of sums comes
    to the driver); sources may be many and stay distributed.
    """
    by_source, weights = Window.partitionBy("source"), weights or {}
    cells = cells.where("tokens > 0")
    if "source" in weights:
        cells = cells.join(_weight_table(cells, weights["source"], "source"), "source", "left")
        weight = F.coalesce("weight", F.lit(0.0))
    else:
        weight = F.pow(F.sum("tokens").over(by_source).cast("double"), source_power)
    sized = materialize(cells.withColumn("target", weight / F.count(F.lit(1)).over(by_source)), "mixing-cells")
    totals = sized.agg(F.sum("target").alias("target"), F.sum("tokens").alias("tokens")).first()
    if not totals["tokens"]:
        return sized.select("source", "language", "topic", F.lit(1.0).alias("scale"))
    if not totals["target"]:
        raise ValueError("no source with a target weight has any tokens")
    aim = F.sum("target").over(by_source) / F.lit(totals["target"]) * F.lit(float(totals["tokens"]))
    present = sized.groupBy("language", "topic").agg(F.sum("tokens").alias("n")).collect()
    goals = []
    for column, power in (("language", language_power), ("topic", topic_power)):
        shares: dict[str, float] = {}
        for row in present:
            shares[row[column]] = shares.get(row[column], 0.0) + row["n"] / totals["tokens"]
        goals.append(_goals(shares, power, weights.get(column)))
    factors = [{k: float(share > 0) for k, share in goal.items()} for goal in goals]
    reached = 1.0

    def scaled() -> DataFrame:
        inner = _factor("language", factors[0]) * _factor("topic", factors[1])
        return (sized.withColumn("inner", inner)
                .withColumn("scale", F.coalesce(F.try_divide(
                    F.col("inner") * aim, F.sum(F.col("inner") * F.col("tokens")).over(by_source)), F.lit(0.0))))

    for _ in range(MOST_PASSES):
        table = {(r["language"], r["topic"]): r["n"] / totals["tokens"] for r in
                 scaled().groupBy("language", "topic").agg(F.sum(F.col("scale") * F.col("tokens")).alias("n")).collect()}
        # Below 1 if a source holds nothing but languages or topics without a target.
        reached = sum(table.values())
        if not reached:
            raise ValueError("no document belongs to a source, a language and a topic with targets")
        table = {key: share / reached for key, share in table.items()}
        worst = 0.0
        for axis in (0, 1):
            sums = dict.fromkeys(goals[axis], 0.0)
            for key, share in table.items():
                sums[key[axis]] += share
            change = {k: goals[axis][k] / sums[k] if sums[k] else 1.0 for k in sums}
            worst = max(worst, *(abs(c - 1) for c in change.values()))
            factors[axis] = {k: v * change[k] for k, v in factors[axis].items()}
            table = {key: share * change[key[axis]] for key, share in table.items()}
        if worst < TOLERANCE:
            break
    return scaled().select("source", "language", "topic", (F.col("scale") / reached).alias("scale"))


def text_form(text: Column, words: Column) -> Column:
    """A coarse topic by form: tables, short notes, articles or long texts."""
    return (F.when(F.regexp_count(text, F.lit(r"\|")) * 5 > words, "table")
            .when(words < 100, "note").when(words < 2000, "article").otherwise("long"))


def mix_documents(docs: DataFrame, kept_share: float = KEPT_SHARE, seed: int = 7,
                  weights: Weights | None = None) -> DataFrame:
    """Sampling probability and decision of every document.

    ``docs`` has ``doc_id``, ``text``, ``source``, ``lang`` and, if known, ``topic``; without it
    the form of the text is used. Words stand for tokens. Returns ``doc_id``, ``source``,
    ``language``, ``topic``, ``tokens``, ``scale``, ``probability``, ``sampled`` and ``copies``: how
    often the sample holds the document, more than once where a target exceeds what there is.
    ``weights`` set the targets, as ``{"language": {"en": 2, "de": 1}}``; a kind of group they leave
    out is tempered as usual. ``mixture_shares`` tells which targets were met. Null sources,
    languages and topics form a group of their own, "(none)"; texts without words have scale and
    probability 0. The decision hashes ``doc_id`` and text, so it is the same on every run
    and for repeated rows.
    """
    words = F.regexp_count("text", F.lit(r"\S+")).cast("long")
    text = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("tokens", words)
    topic = F.col("topic") if "topic" in docs.columns else text_form(F.col("text"), F.col("tokens"))
    counted = materialize(text.select(
        "doc_id", *[F.coalesce(c, F.lit(_UNKNOWN)).alias(name) for c, name in
                    ((F.col("source"), "source"), (F.col("lang"), "language"), (topic, "topic"))],
        "tokens", F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")), "mixing-documents")
    keys = ["source", "language", "topic"]
    cells = counted.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    scales = materialize(rake(cells, weights=weights), "mixing-scales")
    rate = F.col("scale") * F.lit(float(kept_share))
    drawn = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    return (counted.join(scales, keys, "left")
            .withColumn("scale", F.when(F.col("tokens") > 0, F.col("scale")).otherwise(0.0))
            .withColumn("copies", F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long"))
            .select("doc_id", *keys, "tokens", "scale", F.least(F.lit(1.0), rate).alias("probability"),
                    (F.col("copies") > 0).alias("sampled"), "copies"))


def mixture_shares(mixed: DataFrame, weights: Weights | None = None, tolerance: float = 0.01) -> DataFrame:
    """Target and share of every source, language and topic in the result of ``mix_documents``.

    Returns ``kind``, ``name``, ``target``, ``planned`` (the share that the sampling rates aim at),
    ``sampled`` (the share drawn) and ``reachable``: whether the plan is within ``tolerance`` of the
    target, as a part of it. Groups without documents, and targets that contradict each other, are not.
    """
    parts = []
    for kind, power in (("source", SOURCE_POWER), ("language", LANGUAGE_POWER), ("topic", TOPIC_POWER)):
        groups = mixed.where("tokens > 0").groupBy(kind).agg(
            F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("scale")).alias("planned"),
            F.sum(F.col("tokens") * F.col("copies")).alias("sampled"))
        if weights and kind in weights:
            groups = groups.join(_weight_table(mixed, weights[kind], kind), kind, "full")
        else:
            groups = groups.withColumn("weight", F.pow(F.col("tokens").cast("double"), power))
        groups = materialize(groups.na.fill(0, ["weight", "planned", "sampled"]), "mixing-shares")
        sums = groups.agg(*[F.sum(c).alias(c) for c in ("weight", "planned", "sampled")]).first()
        target, planned, sampled = (F.col(c) / F.lit(float(sums[c] or 1)) for c in ("weight", "planned", "sampled"))
        parts.append(groups.select(F.lit(kind).alias("kind"), F.col(kind).alias("name"), target.alias("target"),
                                   planned.alias("planned"), sampled.alias("sampled"),
                                   (F.abs(planned - target) <= target * tolerance).alias("reachable")))
    return parts[0].unionAll(parts[1]).unionAll(parts[2])


@job
def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Sampling of all ``documents`` towards tempered source, language and topic shares."""
    return mix_documents(read_corpus(spark, root, "documents", "doc_id", "text", "source", "lang"))
