"""Allow and block rules for web addresses.

A rule is a host and the beginning of a path, such as ``example.org/news/``. It fits
its host and all subdomains, where the path begins with the rule's path. As in browser
protection lists, every address is expanded into the expressions that some rule could
equal: endings of its host joined with beginnings of its path. Expressions meet the rules
in an equi-join on a short hash, which brings the full digests of all rules with that hash. These
confirm each hit, and the longest rule wins.
The work per address depends on how many shapes the rules have, not on how many rules
there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, ASCII capitals made small; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _CAPITALS, _SMALL), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the ``page_id`` of every page.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and ``verdict``.
    The verdict is that of the longest rule that fits, host and path counted together;
    between rules of one length, of the longer host; where one rule is given twice with
    different verdicts, ``block``. Without a rule, ``rule`` is null and the verdict is
    ``otherwise``. Null addresses have an empty host and path. Rules without a host fit
    nothing. Repeated pages each get their row.
    """
    places = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rules = (
        rules.where(F.length("host") > 0)
        .select(
            F.translate("host", _CAPITALS, _SMALL).alias("_host"),
            F.coalesce("path", F.lit("")).alias("_path"),
            F.col("verdict").alias("verdict"),
        )
        .groupBy("_host", "_path")
        .agg(F.max("verdict").alias("verdict"))
        .select(F.concat("_host", "_path").alias("rule"), "verdict", F.length("_host").alias("_host_length"), "_host", "_path")
    )
    # One row for each pair of host depth and path length that rules have.
    shapes = [
        F.struct(F.lit(depth).alias("depth"), F.lit(length).alias("length"))
        for depth, length in rules.select(F.size(F.split("_host", r"\.")), F.length("_path")).distinct().collect()
    ]
    if not shapes:
        return places.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    labels = F.split("host", r"\.")
    fitting = F.filter(F.array(*shapes), lambda s: (s["depth"] <= F.size(labels)) & (s["length"] <= F.length("path")))
    ending = F.array_join(F.slice(labels, -F.col("_shape.depth"), F.col("_shape.depth")), ".")
    expression = F.concat(ending, F.substring("path", F.lit(1), F.col("_shape.length")))
    expressions = (
        places.select("host", "path", F.explode(fitting).alias("_shape"))
        .select("host", "path", F.sha2(expression, 256).alias("_digest"))
        .withColumn("_short", F.substring("_digest", 1, 8))
    )
    digest = F.sha2("rule", 256)
    listed = rules.groupBy(F.substring(digest, 1, 8).alias("_short")).agg(
        F.collect_list(F.struct(digest.alias("digest"), F.length("rule").alias("length"), "_host_length", "rule", "verdict")).alias("_rules")
    )
    confirmed = F.filter("_rules", lambda rule: rule["digest"] == F.col("_digest"))
    hits = expressions.join(listed, "_short").select("host", "path", F.explode(confirmed).alias("_rule"))
    best = (
        hits.groupBy("host", "path")
        .agg(F.max(F.struct("_rule.length", "_rule._host_length", "_rule.rule", "_rule.verdict")).alias("_best"))
        .select(F.col("host").alias("_hit_host"), F.col("path").alias("_hit_path"), "_best")
    )
    return places.join(best, (F.col("host") == F.col("_hit_host")) & (F.col("path") == F.col("_hit_path")), "left").select(
        "page_id",
        "host",
        "path",
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"),
    )
