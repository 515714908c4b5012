"""Allow or block pages by their urls, with rules for hosts and paths.

A rule such as ``example.com/en/`` fits its host and all subdomains where the
path starts with the rule's.  Every url therefore has a few possible rules:
the ending of its host and the beginning of its path that are as long as some
rule's.  Two Bloom filter cascades, built over all such keys of the
corpus, tell exactly which of them are listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.bloom_cascade import build_cascade
from mercata.llm.tables import numbered, read_table, saved

ALLOW, BLOCK = "allow", "block"
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """``(rule, verdict)`` rows of a small rule set."""
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules.items()])
    return spark.range(1).select(F.explode(pairs).alias("r")).select("r.*")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def possible_rules(shapes: list[tuple[int, int]]) -> Column:
    """Every rule that could fit the columns ``host`` and ``path``, for rules of these host labels and path lengths.

    Only as many endings of a host are formed as the rules have different
    numbers of labels, however many the host has.
    """
    labels = "length(host) - length(replace(host, '.', '')) + 1"
    known = ", ".join(f"named_struct('labels', {n}, 'size', {size})" for n, size in shapes)
    fitting = f"filter(array({known}), s -> s.labels <= {labels} AND s.size <= length(path))"
    return F.expr(f"transform({fitting}, s -> concat(substring_index(host, '.', -s.labels), left(path, s.size)))")


def filter_urls(pages: DataFrame, rules: DataFrame, keep: list[str], url: str = "url") -> DataFrame:
    """The columns ``keep`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides; a rule given with both verdicts
    blocks.  A url that no rule fits, null and malformed ones included, has a
    null ``rule`` and is allowed: its keys are in neither list.  Repeated rows
    are judged alike.  A kept column named like one of the results gives way to it.
    """
    keep = [c for c in keep if c.lower() not in ("host", "path", "rule", "verdict")]
    plain, (address, *kept) = numbered(pages, url, *keep)
    host = F.substring_index("rule", "/", 1)
    shape = F.size(F.split(host, "[.]")).alias("labels"), (F.length("rule") - F.length(host)).alias("size")
    shapes = sorted(tuple(r) for r in rules.select(*shape).distinct().collect())
    parts = plain.select(*kept, url_host(F.col(address)).alias("host"), url_path(F.col(address)).alias("path"))
    named = [F.col(k).alias(c) for k, c in zip(kept, keep)]
    if not shapes:
        return parts.select(*named, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(ALLOW).alias("verdict"))
    keyed = parts.withColumn("keys", possible_rules(shapes))
    universe = saved(keyed.select(F.explode("keys").alias("key")).distinct())
    listed = {v: build_cascade(rules.filter(F.col("verdict") == v).select(F.col("rule").alias("key")), universe) for v in (ALLOW, BLOCK)}
    fits = F.filter("keys", lambda k: listed[ALLOW].listed(k) | listed[BLOCK].listed(k))
    longest = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("size"), k.alias("rule"))))["rule"]
    ruled = keyed.withColumn("rule", longest)
    blocked = F.coalesce(listed[BLOCK].listed(F.col("rule")), F.lit(False)) & F.col("rule").isNotNull()
    return ruled.select(*named, "host", "path", "rule", F.when(blocked, BLOCK).otherwise(ALLOW).alias("verdict"))


def url_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return filter_urls(read_table(spark, root, "pages"), rule_table(spark, RULES), ["page_id"])
