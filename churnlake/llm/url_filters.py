"""URL filters: allow and block rules for hosts, their subdomains and paths.

Each URL is expanded into the texts that a matching rule could have: every suffix of its host
that starts at a label, followed by every prefix of its path. These meet the rules on a short
prefix of their hash. The full hash then confirms a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_HASH = 8
DEFAULT_VERDICT = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash or the end; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def expansions(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """Host suffixes of so many ``labels``, each followed by path prefixes of these ``lengths``."""
    parts = F.split(host, r"\.")
    numbers = lambda values: F.array(*map(F.lit, values)).cast("array<int>")
    suffixes = F.transform(F.filter(numbers(labels), lambda n: n <= F.size(parts)),
                           lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))
    prefixes = F.transform(F.filter(numbers(lengths), lambda n: n <= F.length(path)),
                           lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and
    all subdomains if the URL's path starts with the rule's, at a slash or not. The longest
    rule wins, then the longer host, then block. Without a fitting rule ``rule`` is null and
    the verdict is `DEFAULT_VERDICT`, as for a null URL or one without ``://``. Nulls in a
    rule's host or path count as empty; rules without a verdict are ignored.

    Every URL is expanded once, however many pages have it. Only suffixes and prefixes as long
    as those of some rule are made; both lists are bounded by the longest rule.
    """
    rules = rules.where("verdict is not null").select(
        F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    sizes = rules.agg(F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"),
                      F.collect_set(F.length("rule_path")).alias("lengths")).first()
    named = F.concat("rule_host", "rule_path")
    hashed = rules.select(F.sha2(named, 256).alias("rule_hash"), F.struct(
        F.length(named).alias("length"), F.length("rule_host").alias("host_length"),
        F.col("rule_verdict").alias("verdict"), named.alias("rule")).alias("found"))
    hashed = hashed.withColumn("short", F.substring("rule_hash", 1, SHORT_HASH))

    judged = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    texts = (judged.select("host", "path").distinct()
             .select("host", "path", F.explode(expansions(F.col("host"), F.col("path"), sorted(sizes.labels),
                                                          sorted(sizes.lengths))).alias("text"))
             .withColumn("hash", F.sha2("text", 256)).withColumn("short", F.substring("hash", 1, SHORT_HASH)))
    winners = (texts.join(hashed, "short").where(F.col("hash") == F.col("rule_hash"))
               .groupBy("host", "path").agg(F.max("found").alias("found")))
    return judged.join(winners, ["host", "path"], "left").select(
        id_col, "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
