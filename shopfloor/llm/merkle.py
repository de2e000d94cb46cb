"""Merkle manifest: one digest for all documents, and for each a proof that it is part of them.

Every document is a leaf.  The leaves of a source, by ascending ``doc_id``,
form a tree: every three neighbours become the digest of their digests, until
one is left, the source's ``subroot``.  The subroots, by source, form another
tree with the ``root``.

A tree is built from the base-3 digits of its leaves' ranks.  Within blocks of
``3 ** DIGITS`` nodes, the lowest digit is grouped away, then the next, and each
group nests the structs of its children; so one shuffle serves all levels of a
block, and a block is one row of bounded size.  The blocks' own digests are the
leaves of the next round.  On the way back, each block's row is joined with the
path above it and opened into one path for each of its nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGITS = 6
BLOCK = 3 ** DIGITS

#: A path: for every level from a leaf up, the digests beside its own, before and after it.
PATH = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(text: str = "text") -> Column:
    """Digest of a document's fields, with the column ``text`` as its text: ``-`` for null, else length, ``:`` and value."""
    values = [F.col(text if name == "text" else name).cast("string") for name in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def proof(path: str = "path") -> Column:
    """One digest of all digests in a path, level by level and left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))


def fold(start: str, path: str = "path") -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, F.col(start), lambda node, level: digest(level["left"], node, level["right"]))


def _ranked(df: DataFrame, by: str, order: list[str]) -> DataFrame:
    """``df`` with ``_rank`` (from 0) and ``_size`` of its ``by`` group; a large group is spread over many tasks."""
    keys = [F.col(c).asc_nulls_first() for c in (by, *order)]
    placed = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns(
        {"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "ranked")
    runs = placed.groupBy(F.col(by).alias("_by"), F.col("_task").alias("_of")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy("_by")
    runs = runs.withColumns({
        "_before": F.coalesce(F.sum("_n").over(group.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_size": F.sum("_n").over(group)})
    return (placed.join(runs, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_task") == F.col("_of")))
            .withColumn("_rank", F.col("_before") + F.col("_row") - F.col("_first"))
            .select(*df.columns, "_rank", "_size"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree``, ``size``, ``block``, ``digest``, ``nodes`` of every block of ``nodes`` (``tree``, ``size``, ``rank``, ``digest``, ``item``).

    ``nodes`` holds the block's nodes nested by level.  A tree stops growing once one node is left.
    """
    digits = [f"digit_{k}" for k in range(DIGITS)]
    level = (nodes.withColumns({name: F.expr(f"cast(rank div {3 ** k} % 3 as int)") for k, name in enumerate(digits)})
             .withColumn("block", F.expr(f"rank div {BLOCK}")).withColumnRenamed("item", "nodes")
             .repartition("tree", "size", "block"))
    for k, name in enumerate(digits):
        level = level.groupBy("tree", "size", "block", *digits[k + 1:]).agg(
            F.sort_array(F.collect_list(F.struct(F.col(name).alias("digit"), "digest", "nodes"))).alias("nodes"))
        joined = F.array_join(F.transform("nodes", lambda node: node["digest"]), "")
        level = level.withColumn("digest", F.when(F.col("size") > 3 ** k, digest(joined)).otherwise(joined))
    return level


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of these, and so on; the last round has one block for each tree."""
    rounds = []
    while True:
        rounds.append(stored(_blocks(nodes), "blocks"))
        if (rounds[-1].agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return rounds
        nodes = rounds[-1].select("tree", F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"),
                                  F.col("block").alias("rank"), "digest", F.struct("tree", "block").alias("item"))


def _opened(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``item``, ``path`` and ``above``'s ``found`` for every node in ``blocks``.

    ``above`` has each block's ``path`` to the root: ``tree``, ``block``, ``path``, ``found``.
    """
    above = above.select(F.col("tree").alias("_tree"), F.col("block").alias("_block"), "path", "found")
    rows = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
    opened = F.array(F.struct("nodes", "path"))

    def digests(run: Column, keep) -> Column:
        return F.array_join(F.transform(F.filter(run, keep), lambda node: node["digest"]), "")

    def below(k: int):
        """A node and the path from it to the root, for all children of a node that digit ``k`` tells apart."""
        def children(parent: Column) -> Column:
            def child(node: Column) -> Column:
                beside = F.struct(digests(parent["nodes"], lambda other: other["digit"] < node["digit"]).alias("left"),
                                  digests(parent["nodes"], lambda other: other["digit"] > node["digit"]).alias("right"))
                grown = F.when(F.col("size") > 3 ** k, F.concat(F.array(beside), parent["path"])).otherwise(parent["path"])
                return F.struct(node["nodes"].alias("nodes"), grown.alias("path"))
            return F.transform(parent["nodes"], child)
        return children

    for k in reversed(range(DIGITS)):
        opened = F.flatten(F.transform(opened, below(k)))
    return rows.select("found", F.explode(opened).alias("_node")).select("_node.nodes", "_node.path", "found") \
        .withColumnRenamed("nodes", "item")


def _paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``item``, ``path``, ``found`` of every node in the first round, from each tree's path in ``above``."""
    for k, blocks in enumerate(reversed(rounds)):
        opened = _opened(blocks, above)
        if k < len(rounds) - 1:
            above = opened.select("item.tree", "item.block", "path", "found")
    return opened


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``source``, ``doc_id``, ``leaf``, any other columns) as ``row``, with ``subroot``, ``root`` and ``path``.

    Rows without a source form a tree of their own, which comes first; rows
    without ``doc_id`` come first in theirs.  Rows that repeat a ``doc_id`` are
    ordered by digest.  No leaves give no rows.
    """
    rows = leaves.select(F.col("source").alias("_source"), F.col("doc_id").alias("_id"), F.col("leaf").alias("_leaf"),
                         F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"))
    # Stored first: sorting by range reads its input twice, and texts should be hashed once.
    ranked = _ranked(stored(rows, "leaves"), "_source", ["_id", "_leaf"])
    sources = _rounds(ranked.select(F.col("_source").alias("tree"), F.col("_size").alias("size"), F.col("_rank").alias("rank"),
                                    F.col("_leaf").alias("digest"), F.col("row").alias("item")))
    tops = sources[-1].select(F.lit(0).alias("all"), "tree", F.col("digest").alias("subroot"))
    all_sources = _rounds(_ranked(tops, "all", ["tree"]).select(
        F.col("all").alias("tree"), F.col("_size").alias("size"), F.col("_rank").alias("rank"), F.col("subroot").alias("digest"),
        F.struct("tree", "subroot").alias("item")))
    root = all_sources[-1].select("tree", "block", F.lit(None).cast(PATH).alias("path"), F.col("digest").alias("found"))
    root = root.withColumn("path", F.coalesce("path", F.array().cast(PATH)))
    of_source = _paths(all_sources, root).select(
        "item.tree", F.lit(0).cast("long").alias("block"), "path", F.struct(F.col("item.subroot"), F.col("found").alias("root")).alias("found"))
    return _paths(sources, of_source).select(F.col("item").alias("row"), "found.subroot", "found.root", "path")
