"""URL filter: host and path rules looked up by hash, as browsers look up unsafe sites.

Every URL is expanded into the expressions a rule could be written as: each
host suffix joined to each directory prefix of the path and to the whole path.
Expressions meet the rules on the first 32 bits of their SHA-256 digest; full
digests then confirm a hit, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import literal_rows, read, set_aside

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_HEX_DIGITS = 8

#: Rule (host/path/) and verdict.
SITE_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _expressions(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Host suffixes of at most ``labels`` labels, each with the path's directories down to
    ``depth`` slashes and with the whole path.  No rule is longer, so none is missed."""
    parts = F.reverse(F.slice(F.reverse(F.split(host, r"\.")), 1, labels))
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, i, labels), "."))
    steps = F.split(path, "/")
    inner = F.least(F.size(steps) - 1, F.lit(depth))
    folders = F.when(inner > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(inner, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(steps, F.lit(1), i), "/"), F.lit("/"))))
    paths = F.array_union(F.coalesce(folders, F.array().cast("array<string>")), F.array(path))
    return F.flatten(F.transform(suffixes, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``rule`` (host, then a path from its first slash) and
    ``verdict``.  A rule whose path ends in a slash fits every path below it; any
    other rule fits that path alone.  It holds for its host and all subdomains.
    The longest rule wins; of two verdicts for the same rule, ``block``.  Rows
    without a fitting rule, and null or malformed URLs, get ``default`` and a
    null rule.  Rows are never dropped or merged; columns of ``pages`` that are
    named like an added one are replaced.  An empty rule table is fine.
    """
    pages, restored = set_aside(pages, [url])
    named = rules.select("rule", "verdict").where("rule IS NOT NULL AND verdict IS NOT NULL").distinct()
    size = named.agg(F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))),
                     F.max(F.size(F.split("rule", "/")) - 1)).first()
    labels, depth = size[0] or 1, size[1] or 1

    digest = lambda c: F.sha2(c, 256)
    short = lambda c: F.substring(c, 1, PREFIX_HEX_DIGITS)
    listed = named.withColumn("rule_digest", digest(F.col("rule"))).withColumn("short", short(F.col("rule_digest")))

    # A URL that many rows share is looked up once.
    wanted = pages.select(F.col(url).alias("url")).where("url IS NOT NULL").distinct()
    sought = (wanted.select("url", F.explode(_expressions(url_host(F.col("url")), url_path(F.col("url")),
                                                          labels, depth)).alias("expression"))
              .select("url", digest(F.col("expression")).alias("digest"))
              .withColumn("short", short(F.col("digest"))))
    found = (sought.join(listed, "short").where(F.col("digest") == F.col("rule_digest"))
             .groupBy("url").agg(F.max(F.struct(F.length("rule").alias("size"), "verdict", "rule")).alias("best"))
             .select(F.col("url").alias("_judged_url"), F.col("best.rule").alias("_rule"),
                     F.col("best.verdict").alias("_verdict")))
    return restored(pages.join(found, F.col(url) == F.col("_judged_url"), "left")
                    .withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "rule": F.col("_rule"),
                                  "verdict": F.coalesce("_verdict", F.lit(default))})
                    .drop("_judged_url", "_rule", "_verdict"))


def filter_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Judge every page's URL by the site rules: page_id, host, path, rule, verdict."""
    rules = literal_rows(spark, SITE_RULES, ["rule", "verdict"])
    pages = read(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
