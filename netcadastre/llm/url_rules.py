"""Allow and block rules for URLs, matched by host suffix and path prefix.

Every URL is expanded into the expressions that could fit it: each suffix of
its host at a label boundary, up to the labels of the longest rule, with each
path prefix of a length that some rule has.  Expressions meet the rules on a short hash prefix, which keeps the join
key small; a match counts only when the full digests agree.  Of several fitting
rules the longest wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netcadastre.session import staged
from netcadastre.sources.tables import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH_PREFIX_DIGITS = 8
DEFAULT_VERDICT = "allow"
RULE_SCHEMA = "verdict string, host string, path string"
DOMAIN_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column, most: int) -> Column:
    """The host and every domain above it (a.b.c, b.c, c) that has at most ``most`` labels."""
    labels = F.split(host, r"\.", -1)
    first = F.greatest(F.lit(1), F.size(labels) - most + 1)
    return F.transform(F.sequence(first, F.size(labels)),
                       lambda first: F.array_join(F.slice(labels, first, F.size(labels)), "."))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with host, path, rule and verdict of every URL appended.

    ``rules`` has verdict, host and path (path starting with ``/``); a rule
    fits its host and all its subdomains when the URL's path starts with the
    rule's.  ``rule`` is the text of the longest fitting rule and null where
    none fits; then the verdict is ``default``.  Null URLs and URLs without
    ``://`` have an empty host and path and fit no rule.  Of two rules with
    the same host and path, ``block`` wins.  Columns of ``pages`` named like a
    result column are replaced; repeated rows stay repeated.
    """
    rules = (rules.where("host is not null and path is not null")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(_digest(F.col("host"), F.col("path")).alias("rule_digest"),
                     F.length("path").alias("path_length"), F.size(F.split("host", r"\.", -1)).alias("labels"),
                     F.struct(F.length(F.concat("host", "path")).alias("length"),
                              F.length("host").alias("host_length"),
                              F.concat("host", "path").alias("rule"), "verdict").alias("fit"))
             .withColumn("prefix", F.substring("rule_digest", 1, HASH_PREFIX_DIGITS)))
    lengths, most_labels = rules.agg(F.sort_array(F.collect_set("path_length")), F.max("labels")).first()
    results = ["host", "path", "rule", "verdict"]
    carried = [c for c in pages.columns if c not in results]
    # written once: the expressions find their page again by its row number
    judged = staged(pages.select(F.struct(*[pages[c] for c in carried]).alias("page"),
                                 url_host(pages[url_col]).alias("host"),
                                 url_path(pages[url_col]).alias("path"),
                                 F.monotonically_increasing_id().alias("page_row")), "pages-by-row")
    usable = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                      lambda n: n <= F.length("path"))
    expressions = (judged.where(F.col("host") != "")
                   .select("page_row", "path", F.explode(host_suffixes(F.col("host"), most_labels or 1)).alias("suffix"),
                           usable.alias("cuts"))
                   .select("page_row", F.explode(F.transform(
                       "cuts", lambda n: _digest(F.col("suffix"), F.substring(F.col("path"), F.lit(1), n))))
                       .alias("digest"))
                   .withColumn("prefix", F.substring("digest", 1, HASH_PREFIX_DIGITS)))
    fits = (expressions.join(rules, "prefix").where(F.col("digest") == F.col("rule_digest"))
            .groupBy("page_row").agg(F.max("fit").alias("fit")))
    return judged.join(fits, "page_row", "left").select(
        "page.*", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge the URL of every page under ``base`` by the domain rules."""
    rules = spark.createDataFrame(DOMAIN_RULES, RULE_SCHEMA)
    return judge_urls(read_table(spark, base, "pages").select("page_id", "url"), rules).drop("url")
