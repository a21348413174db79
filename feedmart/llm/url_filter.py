"""URL rules looked up by hashed host-suffix and path-prefix expressions.

A rule is a host and the beginning of a path, such as ``example.org/en/``; it fits the host, all its
subdomains and every path that starts so. Each URL is expanded into the expressions that a rule of
the list could equal. Expressions meet rules in an equi-join on a short prefix of their SHA-256
digest; the full digest then confirms a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.tables import stored
from feedmart.sources.tables import read_table

#: Hexadecimal digits of a digest that the join compares.
PREFIX_DIGITS = 8
UNLISTED = "allow"
#: The rules that pages are judged by.
PAGE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block"))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_part(url: str, group: int) -> Column:
    """The host (1) or path (2) of a URL; empty for null and without ``://``."""
    part = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.coalesce(lower_ascii(part) if group == 1 else part, F.lit(""))


def _digests(expression: str) -> list[Column]:
    digest = F.sha2(expression, 256)
    return [digest.alias("digest"), F.substring(digest, 1, PREFIX_DIGITS).alias("short")]


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply ``rules`` (``rule``, ``verdict``) to the column ``url``.

    Adds ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``verdict`` (the rule's, else
    allow) to all rows and columns; columns of these names are replaced. Of rules of equal length
    the one with the longer host wins, and block wins over allow for the same rule. Rules without a
    slash or with a null are ignored.
    """
    split = F.instr("rule", "/")
    listed = rules.where((split > 0) & F.col("verdict").isNotNull()).select(
        "rule", "verdict", F.concat(lower_ascii(F.substring_index("rule", "/", 1)),
                                    F.substr("rule", split)).alias("_text"),
        (split - 1).alias("_host_size"))
    listed = listed.select("rule", "verdict", "_host_size", F.length("_text").alias("_size"), *_digests("_text"))
    # The path lengths that rules have: other path prefixes of a URL can't equal any rule.
    sizes = [r[0] for r in listed.select(F.length("rule") - F.col("_host_size")).distinct().collect()]
    distinct = urls.select("url").where("url is not null").distinct().select(
        "url", url_part("url", 1).alias("_host"), url_part("url", 2).alias("_path"))
    labels = F.split("_host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    own = F.array_compact(F.array(*[F.when(F.length("_path") >= n, F.lit(n)) for n in sorted(sizes)]).cast("array<int>"))
    expanded = (distinct.select("url", "_path", F.explode(suffixes).alias("_suffix"))
                .select("url", "_suffix", "_path", F.explode(own).alias("_n"))
                .select("url", F.concat("_suffix", F.substring("_path", F.lit(1), F.col("_n"))).alias("_text"))
                .select("url", *_digests("_text")))
    confirmed = expanded.join(listed, "short").where(expanded["digest"] == listed["digest"])
    rank = F.struct("_size", "_host_size", "verdict", "rule")
    decided = stored(confirmed.groupBy("url").agg(F.max(rank).alias("_best")), "judged-urls")
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return urls.select(kept).join(decided, "url", "left").select(
        *kept, url_part("url", 1).alias("host"), url_part("url", 2).alias("path"),
        F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(UNLISTED)).alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    rules = spark.createDataFrame(PAGE_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
