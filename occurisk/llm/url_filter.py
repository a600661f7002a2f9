"""URL filter: explicit rules first, then trust spread over the link graph.

A rule names a host and the start of a path; it fits the host and its
subdomains, and the longest fitting rule decides. Pages that no rule fits are
judged by their host. Trust starts at hosts with allowed pages and follows
their links; distrust starts at hosts with blocked pages and runs against the
links, to the hosts that point there. Both are personalised PageRanks counted
in pages, so they compare directly: a host is blocked when its distrust exceeds
its trust by more than `threshold` times its number of pages.

Edges are links to other hosts in the HTML, the tie between a host and its
parent domain where both have pages, and one edge from each host to itself, so
that a host without links keeps what it has. Everything is grouped by host before it is
joined, so that a host with most of the pages or links sends one row per task.

Odd rows: a NULL url, or one without `://`, has an empty host and path and
belongs to the empty host, which has no rules or links. Repeated pages count
each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from occurisk.llm.words import ascii_lower, text_or_empty, without
from occurisk.session import saved

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
RULE = "host string, path string, verdict string"


def with_host(pages: DataFrame) -> DataFrame:
    url = text_or_empty(F.col("url"))
    return without(pages, "host", "path").withColumns({
        "host": ascii_lower(F.regexp_extract(url, URL, 1)), "path": F.regexp_extract(url, URL, 2)})


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): for each distinct host the rules of it and its parent
    domains. `hosts` has one column, host."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    rule = F.struct(F.length(F.concat("rule_host", "path")).alias("length"), F.concat("rule_host", "path").alias("rule"),
                    F.col("path").alias("start"), "verdict")
    return (
        hosts.select("host", F.explode(suffixes).alias("suffix"))
        .join(rules.withColumnRenamed("host", "rule_host"), F.col("suffix") == F.col("rule_host"))
        .groupBy("host").agg(F.collect_set(rule).alias("rules"))
    )


def host_edges(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """(src, dst, links): links between different hosts, domain ties and self-edges."""
    links = (
        pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("dst"))
        .select("src", ascii_lower(F.col("dst")).alias("dst"))
    )
    parent = F.regexp_extract("host", r"^[^.]*\.(.*)$", 1)
    ties = hosts.select("host", parent.alias("parent")).join(hosts.select(F.col("host").alias("parent")), "parent")
    both = ties.select(F.explode(F.array(F.struct(F.col("host").alias("src"), F.col("parent").alias("dst")),
                                         F.struct(F.col("parent").alias("src"), F.col("host").alias("dst")))).alias("e"))
    own = hosts.select(F.col("host").alias("src"), F.col("host").alias("dst"))
    return links.filter("src != dst").union(both.select("e.src", "e.dst")).union(own).groupBy("src", "dst").agg(F.count("*").alias("links"))


def propagate(seeds: DataFrame, edges: DataFrame, damping: float = 0.85, rounds: int = 10,
              rounds_per_save: int = 5) -> DataFrame:
    """(host, trust, distrust) after `rounds` steps of personalised PageRank.

    `seeds` has (host, trust, distrust). Trust and distrust run together, one
    along `edges` and the other against them."""
    ways = edges.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to"), "links"),
        F.struct(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("to"), "links"))).alias("e")).select("e.*")
    out = ways.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    ways = saved(ways.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("all_links")).alias("part")),
                 "host-edges")
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "mass"))
    start = saved(start.filter("mass > 0").select("kind", "host", F.col("mass").cast("double").alias("mass")), "host-seeds")
    base = start.withColumn("mass", F.col("mass") * (1 - damping))
    ranks = start
    for step in range(1, rounds + 1):
        moved = ranks.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("mass") * F.col("part") * damping).alias("mass"))
        ranks = base.union(moved).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        if step % rounds_per_save == 0 and step < rounds:
            ranks = saved(ranks, "host-ranks")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], threshold: float = 0.5, damping: float = 0.85,
               rounds: int = 10) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of every page.

    `rules` are (host, path, verdict) with verdict `allow` or `block`."""
    spark = pages.sparkSession
    pages = with_host(pages)
    hosts = saved(pages.groupBy("host").agg(F.count("*").alias("pages")), "hosts")
    known = host_rules(hosts.select("host"), spark.createDataFrame(list(rules), RULE))
    known = saved(known, "host-rules").withColumnRenamed("host", "rules_host")
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    ruled = (
        pages.select("page_id", "host", "path").join(known, F.col("host") == F.col("rules_host"), "left")
        .withColumn("best", F.array_max(fits)).select("page_id", "host", "path", "best.rule", "best.verdict")
    )
    of = lambda verdict: F.count(F.when(F.col("verdict") == verdict, True))
    seeds = ruled.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))
    scores = saved(propagate(seeds, host_edges(pages, hosts.select("host")), damping, rounds), "host-scores")
    scores = scores.withColumnRenamed("host", "scored_host")
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    scores = scores.join(hosts.withColumnRenamed("host", "scored_host"), "scored_host")
    return ruled.join(scores, F.col("host") == F.col("scored_host"), "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(distrust - trust > threshold * F.col("pages"), "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
