"""Allow and block rules for web addresses, matched by a sorted range sweep.

A rule is a host and a path prefix; it fits the host, all its subdomains and every
path below the prefix, and the longest fitting rule decides. Each address is keyed
by its host and every parent domain, in reversed label order (``com.example``).
Below one such key a path prefix is an interval of the byte order, and the
intervals of different rules are nested or apart. One sweep over the sorted paths
therefore needs only the stack of open rules: opening a rule puts it on top,
closing it uncovers the rule beneath. The stack is kept as links - every rule
knows the rule beneath it - so that a window function can carry its top along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.corpus import join_counted, read_corpus
from fareline.session import job

RULES_SCHEMA = "verdict string, host string, path string"

# The rules used when no table of rules is given.
DEFAULT_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

# Addresses of one parent domain that one window partition sweeps at most, on average.
SWEEP_ROWS = 20_000


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower-case A-Z) and ``path``; both empty for null or no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)"))
    return (pages.withColumn("_rest", F.coalesce(rest, F.lit("")))
            .withColumn("host", _lower_ascii(F.regexp_extract("_rest", r"^[^/?#]*", 0)))
            .withColumn("path", F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1))
            .drop("_rest"))


def _parent_domains(host: Column) -> Column:
    """The host and its parent domains as reversed-label keys: ``com``, ``com.example``, ..."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda n: F.concat_ws(".", F.slice(labels, 1, n)))


def _rule_events(rules: DataFrame) -> DataFrame:
    """Two events per rule: where its interval opens and where the rule beneath takes over."""
    keyed = (rules.where(F.col("host") != "")
             .groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
             .select(F.concat_ws(".", F.reverse(F.split("host", r"\."))).alias("key"), "path",
                     F.struct(F.length(F.concat("host", "path")).alias("size"),
                              F.concat("host", "path").alias("rule"), "verdict").alias("top")))
    shorter = (keyed.where(F.length("path") > 0)
               .select("key", "path", F.explode(F.expr(
                   "transform(sequence(0, length(path) - 1), n -> substring(path, 1, n))")).alias("prefix")))
    beneath = (shorter.join(keyed.select("key", F.col("path").alias("prefix"), "top"), ["key", "prefix"])
               .groupBy("key", "path").agg(F.max("top").alias("beneath")))
    start = F.encode("path", "UTF-8")
    opened = keyed.select("key", start.alias("at"), F.lit(1).alias("kind"),
                          F.struct("top").alias("state"))
    # 0xFF never occurs in UTF-8, so it closes the interval after every path with the prefix.
    closed = (keyed.join(beneath, ["key", "path"], "left")
              .select("key", F.concat(start, F.unhex(F.lit("FF"))).alias("at"), F.lit(0).alias("kind"),
                      F.struct(F.col("beneath").alias("top")).alias("state")))
    return opened.unionByName(closed)


def apply_url_rules(pages: DataFrame, rules: DataFrame, default: str = "allow",
                    id_col: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every address: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` (a prefix; empty fits every path).
    The longest fitting rule decides (``rule`` is its host and path); without one, ``rule`` is
    null and the verdict is ``default``. If a rule is given twice with different
    verdicts, ``allow`` wins. Null addresses and ones without ``://`` have no host, fit
    no rule and still return a row, as do repeated rows; an empty table gives no rows.
    """
    seen = split_url(pages.select(F.col(id_col).alias("page_id"), F.col(url).alias("url")), "url")
    events = _rule_events(rules)
    addresses = (seen.where(F.col("host") != "").select("host", "path").distinct()
                 .withColumn("key", F.explode(_parent_domains(F.col("host")))))
    # A domain that holds many addresses is swept in slices; its rules join every slice.
    slices = (addresses.groupBy("key").count()
              .join(events.select("key").distinct(), "key")
              .select("key", "count", F.ceil(F.col("count") / SWEEP_ROWS).cast("int").alias("slices")))
    probes = (join_counted(addresses, slices, "key", "count")
              .select("key", F.pmod(F.xxhash64("host", "path"), "slices").cast("int").alias("slice"),
                      F.encode("path", "UTF-8").alias("at"), F.lit(2).alias("kind"),
                      F.lit(None).cast(events.schema["state"].dataType).alias("state"),
                      "host", "path"))
    rule_rows = (events.join(slices.drop("count"), "key")
                 .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
                 .drop("slices"))
    sweep = Window.partitionBy("key", "slice").orderBy("at", "kind")
    fits = (probes.unionByName(rule_rows, allowMissingColumns=True)
            .withColumn("open", F.last("state", ignorenulls=True).over(
                sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .where((F.col("kind") == 2) & F.col("open.top").isNotNull())
            .groupBy("host", "path").agg(F.max("open.top").alias("top")))
    return (seen.join(fits, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("top.rule").alias("rule"),
                    F.coalesce("top.verdict", F.lit(default)).alias("verdict")))


@job
def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of the default rules for the address of every page."""
    rules = spark.createDataFrame(DEFAULT_RULES, RULES_SCHEMA)
    return apply_url_rules(read_corpus(spark, root, "pages", "page_id", "url"), rules)
