"""Mixing a corpus to target weights of source, language and topic.

Tokens are counted per cell (source, language, topic).  Iterative proportional
fitting scales the cells until the weights of every source, language and topic
meet their targets; a cell's factor, relative to the largest, is the
probability with which each of its documents is drawn.

Languages and topics have given targets.  Those of the sources follow from
the corpus itself: a source keeps its share of the tokens up to a typical share,
so large sources are cut back, and no small one thins out the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

OTHER = "other"
#: Target shares by dimension; None derives them from the corpus.
TARGETS = {
    "source": None,
    "lang": {"en": 0.56, "de": 0.17, "fr": 0.15, "es": 0.12},
    "topic": {"legal": 0.025, "contact": 0.025},
}


def topic(text: Column) -> Column:
    """``legal`` for texts with a licence or copyright line, ``contact`` for those with mail addresses, else null."""
    return (F.when(text.rlike(r"[Ll]icen[sc]ed under|[Cc]opyright|©"), "legal")
            .when(text.rlike(r"@[A-Za-z0-9-]+\.[a-z]"), "contact"))


def group_of(value: Column, targets: Mapping[str, float] | None) -> Column:
    """The value if it has a target of its own, else ``other``; without given targets, every value has one."""
    return F.coalesce(value, F.lit(OTHER)) if targets is None else F.when(value.isin(*targets), value).otherwise(OTHER)


def with_balanced_shares(cells: DataFrame, name: str) -> DataFrame:
    """``cells`` with ``<name>_share``: the group's share of all tokens, but at most the typical share.

    The typical share is the geometric mean of the shares, weighted by tokens.
    Among equal groups it is the share of each, and tiny groups hardly move it.
    """
    everything = Window.partitionBy()
    part = F.col("tokens") / F.sum("tokens").over(everything)
    df = cells.withColumn("_own", F.sum("tokens").over(Window.partitionBy(name)) / F.sum("tokens").over(everything))
    typical = F.exp(F.sum(part * F.log("_own")).over(everything))
    return df.withColumn(f"{name}_share", F.least("_own", typical)).drop("_own")


def raked(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | None], rounds: int = 10) -> DataFrame:
    """``cells`` (a column per dimension, and ``tokens``) with ``weight``, whose sums meet the targets.

    What the targets of a dimension leave of 1 goes to ``other``.  If they leave
    nothing, ``other`` keeps its own share of the tokens, and they share the rest.
    Targets of groups without tokens are shared out over the rest, too.  There is at most one
    cell for each combination of groups, a few per source, so all fit one task.
    """
    df, wanted_shares = cells.repartition(1), {}
    for name, shares in targets.items():
        if shares is None:
            df = with_balanced_shares(df, name)
            wanted_shares[name] = F.col(f"{name}_share")
            continue
        given, everything = sum(shares.values()), Window.partitionBy()
        own = F.sum(F.when(F.col(name) == OTHER, F.col("tokens")).otherwise(0)).over(everything) / F.sum("tokens").over(everything)
        df = df.withColumn(f"{name}_other", F.lit(1 - given) if given < 1 - 1e-9 else own)
        share = F.col(f"{name}_other")
        for value, wanted in shares.items():
            share = F.when(F.col(name) == value, F.lit(wanted / given) * (1 - F.col(f"{name}_other"))).otherwise(share)
        wanted_shares[name] = share
    df = df.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(rounds):
        for name, share in wanted_shares.items():
            df = df.withColumn("weight", F.coalesce(
                F.try_divide(F.col("weight") * share, F.sum("weight").over(Window.partitionBy(name))), F.lit(0.0)))
    return df.withColumn("weight", F.try_divide("weight", F.sum("weight").over(Window.partitionBy())))


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float] | None] = TARGETS, seed: int = 1) -> DataFrame:
    """``row`` (all input columns), ``source``, ``lang``, ``topic``, ``n_tokens``, ``probability``, ``drawn`` of every document.

    Tokens are counted as words between white space; a document without any
    counts as one.  Whether a document is drawn depends on its id, its text and
    ``seed`` only, so repeated rows are drawn together.
    """
    names = list(targets)
    groups = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic(F.col("text"))}
    parsed = docs.select(
        F.struct("*").alias("row"), *[group_of(groups[n], targets[n]).alias(n) for n in names],
        F.greatest(F.size(F.split(F.trim("text"), r"\s+")), F.lit(1)).cast("long").alias("n_tokens"),
        (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)).alias("draw"))
    cells = parsed.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"))
    factor = F.col("weight") / F.col("tokens")
    # Stored, the table's size is known: a small one is broadcast, and one with very many sources is joined by shuffling.
    chances = stored(raked(cells, targets).select(
        *names, F.coalesce(F.try_divide(factor, F.max(factor).over(Window.partitionBy())), F.lit(0.0)).alias("probability")), "chances")
    return (parsed.join(chances, names)
            .select("row", *names, "n_tokens", "probability", (F.col("draw") < F.col("probability")).alias("drawn")))
