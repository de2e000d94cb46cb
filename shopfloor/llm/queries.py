"""Corpus jobs over a folder of tables: each takes ``(spark, tables_folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import mixing, near_dedup, packing, quality, ranked_search, token_count, token_files, toxicity, url_filter, vectors, warc

#: Sites to keep and to drop, with all their subdomains.
URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    judged = quality.judge(table(spark, base, "documents"), table(spark, base, "labels"))
    return judged.select("row.doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
                         "stats.n_repeat_words", "stats.base_failed", "kept")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as its record reads back from the archives."""
    records = warc.read_archives(warc.write_archives(table(spark, base, "pages")), with_payload=False)
    return records.where("gap is null").select(
        F.expr("try_cast(regexp_extract(record_id, '^<urn:page:(-?[0-9]+)>$', 1) as long)").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(regexp_extract(refers_to, '^<urn:page:(-?[0-9]+)>$', 1) as long)").alias("refers_to"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of near-equal vectors within each label."""
    return vectors.near_vectors(table(spark, base, "embeddings"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Every document's probability of being drawn into the mixture, and whether it is."""
    mixed = mixing.mix(table(spark, base, "documents"))
    return mixed.select("row.doc_id", "source", "lang", "topic", "n_tokens", "probability", "drawn")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose shingles of four words overlap by 80 percent or more."""
    return near_dedup.near_duplicates(table(spark, base, "documents"), words=4)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    docs = table(spark, base, "documents")
    held_out = lambda name: F.crc32(F.coalesce(F.col(name).cast("string"), F.lit(""))) % 5 == 0
    lexicon = toxicity.learn(docs, table(spark, base, "labels").where(~held_out("doc_id")))
    return toxicity.score(docs, lexicon).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.token_pieces(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    judged = url_filter.judge_urls(table(spark, base, "pages"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    counted = token_count.count_tokens(table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.select("row.doc_id", "n_tokens")


def token_id_files(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place and checksum as read back from bit-packed token files."""
    files = token_files.write_token_files(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(files)


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    return ranked_search.search(table(spark, base, "documents"), table(spark, base, "benchmark"))
