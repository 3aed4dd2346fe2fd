"""Judge URLs by many pattern rules without trying every rule on every URL.

Each rule is indexed by the one of its literal tokens that is rarest among the
URLs.  The tokens of a URL fetch the rules it might match, and only those run
their regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.sources.lines import read_table

#: Host and path rules: a host with its subdomains, and the start of the path.
SITE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Whole words anywhere in host or path; ``*`` stands for any text.
PATTERN_RULES = [("casino", "block"), ("casinos", "block"), ("poker", "block"), ("free-bets", "block"),
                 ("betting", "block"), ("adult", "block"), ("porn", "block"), ("xxx", "block"),
                 ("spam-farm", "block"), ("ads-track", "block"), ("ads.*/click", "block"), ("doubleclick", "block"),
                 ("cheap*pills", "block")]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, site_rules: list[tuple[str, str]], pattern_rules: list[tuple[str, str]]) -> DataFrame:
    """Rules as a table: ``rule``, ``verdict``, ``site`` (true for host and path rules)."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"), F.lit(site).alias("site"))
            for site, rules in ((True, site_rules), (False, pattern_rules)) for rule, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return _lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def _compiled(rules: DataFrame) -> DataFrame:
    """Rules with their regular expression over host and path, and the whole tokens that a match contains."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(F.col("rule"), F.lit("*"), F.lit(r"\E.*\Q")), F.lit(r"\E"))
    site = F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), F.col("rule"), F.lit(r"\E"))
    word = F.concat(F.lit("(?s)(?:^|[^A-Za-z0-9])"), quoted, F.lit("(?:[^A-Za-z0-9]|$)"))
    lower = _lower_ascii(F.col("rule"))
    # A site rule may end inside a word of the path, so its last word counts only if something follows.
    tokens = F.when(F.col("site"), F.regexp_extract_all(lower, F.lit("[a-z0-9]+(?=[^a-z0-9])"), F.lit(0))).otherwise(
        F.regexp_extract_all(lower, F.lit("(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"), F.lit(0)))
    return rules.select("rule", "verdict", "site", F.when(F.col("site"), site).otherwise(word).alias("regex"),
                        F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(""))).alias("tokens"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the longest site rule that fits and ``verdict`` is its
    verdict.  Without one, ``rule`` is null and the longest matching pattern
    rule decides; with none of either the URL is allowed.  Rules of equal
    length go by byte order.  Columns of ``pages`` with these names are
    replaced.  Each distinct host and path is judged once.
    """
    new = {"host", "path", "rule", "verdict"}
    host, path = url_parts(F.col(url_col))
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in new]
    split = pages.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"))
    sites = split.select("host", "path").distinct()
    words = F.regexp_extract_all(_lower_ascii(F.concat("host", "path")), F.lit("[a-z0-9]+"), F.lit(0))
    # The empty token fetches rules that have no literal token.
    tokens = sites.select("host", "path", F.explode(F.array_distinct(
        F.concat(words, F.array(F.lit(""))))).alias("token"))

    compiled = _compiled(rules)
    wanted = compiled.select("rule", "site", F.explode("tokens").alias("token"))
    counts = tokens.join(wanted.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = wanted.join(counts, "token", "left").groupBy("rule", "site").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token"))["token"].alias("token"))
    index = compiled.drop("tokens").join(rarest, ["rule", "site"])

    matches = tokens.join(index, "token").where(F.expr("concat(host, path) rlike regex"))
    order = F.struct(F.length("rule").alias("n"), "rule", "verdict")
    best = matches.groupBy("host", "path").agg(F.max(F.when(F.col("site"), order)).alias("by_site"),
                                              F.max(F.when(~F.col("site"), order)).alias("by_pattern"))
    return split.join(best, ["host", "path"], "left").select(
        "row.*", "host", "path", F.col("by_site.rule").alias("rule"),
        F.coalesce("by_site.verdict", "by_pattern.verdict", F.lit("allow")).alias("verdict"))


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict for every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, SITE_RULES, PATTERN_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")
