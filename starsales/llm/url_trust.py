"""URL verdicts: explicit rules first, then trust and distrust spread over links between hosts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsales.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The ``rule`` and ``verdict`` of the longest rule that fits, nulls if none does.

    A rule like ``example.com/en/`` fits that host and its subdomains, for paths that start with its own.
    """
    fits = []
    for rule, verdict in rules:
        own_host, slash, rest = rule.partition("/")
        same = (host == own_host) | host.endswith("." + own_host)
        made = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(same & path.startswith(slash + rest), made))
    return F.array_max(F.array(*fits))


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``links``: how often pages of one host link to another host."""
    found = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link")
    links = pages.select(url_host(F.col("url")).alias("source"), found)
    links = links.select("source", url_host(F.col("link")).alias("target"))
    return links.where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread_trust(links: DataFrame, seeds: DataFrame, rounds: int = 10, damping: float = 0.7) -> DataFrame:
    """Personalised PageRank of each host, as ``trust`` and ``distrust``.

    ``seeds`` has ``host`` and ``verdict``. Trust starts at allowed hosts and follows links; distrust starts at
    blocked hosts and follows links backwards, to those who link there. Every seed starts with 1, so that seeds a host has no
    link to don't weigh on its score; what is left unspread after ``rounds`` is under ``damping ** rounds`` a seed.
    """
    forward = links.select(F.lit("allow").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links")
    backward = links.select(F.lit("block").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "links")
    edges = forward.union(backward)
    total = edges.groupBy("kind", "host").agg(F.sum("links").alias("total"))
    edges = staged(edges.join(total, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("total")).alias("part")), "edges")

    seeds = seeds.select(F.col("verdict").alias("kind"), "host").distinct()
    start = staged(seeds.withColumn("score", F.lit(1.0)), "seeds")
    now = start
    for _ in range(rounds):
        moved = now.join(edges, ["kind", "host"]).select("kind", F.col("to").alias("host"), (damping * F.col("score") * F.col("part")).alias("score"))
        kept = start.withColumn("score", (1 - damping) * F.col("score"))
        now = moved.union(kept).groupBy("kind", "host").agg(F.sum("score").alias("score"))
    return now.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "allow", F.col("score")).otherwise(0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "block", F.col("score")).otherwise(0)).alias("distrust"),
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], least_trust: float = 0.5) -> DataFrame:
    """Whether each page's URL is allowed or blocked.

    ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``. The longest
    fitting rule decides. Other URLs go by their host: blocked if trust is under ``least_trust`` of trust and distrust
    together, allowed otherwise, also if neither reaches it. Hosts with a page that a rule allows or blocks are
    the seeds. ``pages`` has ``page_id``, ``url`` and ``html``; a null URL has an empty host and path and is allowed.
    """
    url = F.col("url").cast("string")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.where("found is not null").groupBy("host", F.col("found.verdict").alias("verdict")).count()
    scores = spread_trust(host_links(pages), seeds)
    share = F.col("trust") / (F.col("trust") + F.col("distrust"))
    by_host = F.when(share < least_trust, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_host).alias("verdict"), "trust", "distrust"
    )
