"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_folder)`` and returns the documents it
keeps, with their columns as they came; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm import mixing, near_dedup, packing, quality, toxicity
from shopfloor.llm.queries import table, tokenizer_file
from shopfloor.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.judge(docs, table(spark, base, "labels")).where("kept").select("row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that score below the lexicon's cutoff."""
    return toxicity.score(docs, toxicity.learn(docs, table(spark, base, "labels"))).where("score < 0.5").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates; rows without ``doc_id`` all stay, and so do different texts of one ``doc_id``."""
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    unnamed = docs.where("doc_id is null")
    named = docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti").select(*docs.columns)
    return named.dropDuplicates(["doc_id", "text"]).unionByName(unnamed)


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their target weights."""
    return mixing.mix(docs).where("drawn").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token pieces of all documents, ``ids`` included, with their place in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("source mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` of a tables folder; each result is stored before the next stage reads it."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
