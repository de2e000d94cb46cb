"""URL filtering: explicit rules first, then trust and distrust passed along links between hosts.

Pages without a rule are judged by their host.  Trust starts at hosts with
allowed pages and follows links forward: a trusted host vouches for what it
links to.  Distrust starts at hosts with blocked pages and follows links
backward: who links to a blocked host is suspect.  A host starts with the share
of its pages that the rules allow or block.  Both are personalised PageRank.
Each score is held against what the host would have if all pages everywhere were
allowed or blocked; so one blocked page among many condemns neither its own
host nor others of the same domain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Where anyone can register a name below two labels, as in ``co.uk``: no site of its own.
SHARED_SUFFIX = r"^(ac|co|com|edu|gov|net|org)\.[a-z]{2}$"

LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(rest, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``name`` and ``verdict`` of the longest fitting rule, or null."""
    fitting = F.array(*[
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.struct(
            F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("name"),
            F.lit(r.verdict).alias("verdict")))
        for r in rules])
    return F.array_max(fitting)


def host_edges(pages: DataFrame) -> DataFrame:
    """``source``, ``target``, ``n``: each host's links, and one to and from the parent of it and of each domain above it.

    ``pages`` has ``host`` and ``html``.  Links within a host are left out.
    Domains connect their hosts whether they have pages or not.  Numeric
    addresses have no domains, nor have names longer than the 253 characters of a
    host name.  Sites below a shared suffix such as ``co.uk`` aren't connected over it.
    """
    links = stored(pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
             .groupBy(F.col("host").alias("source"), F.lower("target").alias("target")).agg(F.count("*").cast("double").alias("n")), "host-links")
    hosts = pages.select("host").unionByName(links.select(F.col("target").alias("host"))).distinct()
    labels = F.split("host", r"\.")
    domains = hosts.where(r"length(host) <= 253 and not host rlike '^[0-9.]+(:[0-9]*)?$'").select(F.explode(F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))).alias("host"))
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    family = domains.select(F.col("host").alias("source"), parent.alias("target")).where((F.col("target") != "") & ~F.col("target").rlike(SHARED_SUFFIX)).distinct()
    family = family.unionByName(family.select(F.col("target").alias("source"), F.col("source").alias("target")))
    edges = links.unionByName(family.withColumn("n", F.lit(1.0))).where("source <> target and source <> '' and target <> ''")
    return edges.groupBy("source", "target").agg(F.sum("n").alias("n"))


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int = 8, damping: float = 0.85) -> DataFrame:
    """``kind``, ``host``, ``score``, ``most``: personalised PageRank from ``seeds`` (``kind``, ``host``, ``score``, ``most``).

    ``trust`` follows the edges, ``distrust`` runs against them; both are
    computed in one pass per round.  ``most`` spreads as ``score`` does.  What a host
    without edges would pass on is lost.
    """
    forward = edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "n")
    back = edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "n")
    both = forward.unionByName(back)
    out = both.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    steps = stored(both.join(out, ["kind", "host"]).select("kind", "host", "next", (F.col("n") / F.col("total")).alias("share")),
                   "host-steps")
    start = stored(seeds.select("kind", "host", "score", "most"), "host-seeds")
    scores = start
    for done in range(1, rounds + 1):
        moved = steps.join(scores, ["kind", "host"]).select(
            "kind", F.col("next").alias("host"), *[(damping * F.col("share") * F.col(c)).alias(c) for c in ("score", "most")])
        scores = (moved.unionByName(start.withColumns({c: (1 - damping) * F.col(c) for c in ("score", "most")}))
                  .groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("most").alias("most")))
        if done % 4 == 0:
            scores = stored(scores, "host-scores")
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], max_distrust: float = 0.2) -> DataFrame:
    """``row`` (all input columns), ``host``, ``path``, ``rule``, ``verdict`` for every page (``url``, ``html``).

    The longest fitting rule decides; else the page is blocked if its host has
    more than ``max_distrust`` of the distrust that it could have, and a smaller part of the
    trust.  Urls without a host are allowed.
    """
    parsed = pages.select(F.struct("*").alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parsed.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    share = {v: F.count_if(F.col("found.verdict") == v) / F.count("*") for v in ("allow", "block")}
    hosts = ruled.where("host <> ''").groupBy("host").agg(share["allow"].alias("allowed"), share["block"].alias("blocked"))
    seeds = hosts.select("host", F.lit(1.0).alias("most"), F.explode(F.create_map(
        F.lit("trust"), F.col("allowed"), F.lit("distrust"), F.col("blocked"))).alias("kind", "score"))
    scores = propagate(host_edges(parsed.select("host", F.col("row.html").alias("html"))), seeds)
    part = {kind: F.coalesce(F.max(F.when(F.col("kind") == kind, F.try_divide("score", "most"))), F.lit(0.0)) for kind in ("trust", "distrust")}
    suspect = (scores.groupBy("host").agg(part["trust"].alias("trust"), part["distrust"].alias("distrust"))
               .where((F.col("distrust") > max_distrust) & (F.col("distrust") > F.col("trust"))).select("host", F.lit(True).alias("suspect")))
    return ruled.join(suspect, "host", "left").select(
        "row", "host", "path", F.col("found.name").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("suspect"), "block").otherwise("allow")).alias("verdict"))
