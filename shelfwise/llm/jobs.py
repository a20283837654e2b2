"""Corpus jobs over a folder of input tables: one Parquet dataset each for
``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``. Every job covers its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontamination,
    labelled,
    ngram_join,
    quality_classifier,
    quality_rules,
    repeated_spans,
    source_mix,
    token_attribution,
    token_files,
    toxicity,
    vector_search,
    web_archive,
    whitening,
)
from shelfwise.llm.tokens import tokenizer_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many bytes passages of 200 bytes found elsewhere cover,
    in how many spans, and the SHA-256 of the bytes that remain."""
    spans = repeated_spans.repeated_spans(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["length"])
    return spans.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size in words, its source's size and target in the mix,
    how many of its words the mix takes, and the output shards that draw it."""
    plan = source_mix.plan_mix(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document and line: its tokens when the document is encoded whole."""
    return token_attribution.section_tokens(_table(spark, folder, "documents"), tokenizer_file())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a toxicity score from its sentences, learnt from the
    documents that aren't held out, and the sentences that offend."""
    docs = _table(spark, folder, "documents")
    scores = toxicity.score(docs, toxicity.train(docs, _table(spark, folder, "labels")))
    return scores.select("doc_id", labelled.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its figures, and whether it is kept after lines frequent in its source are removed."""
    return quality_rules.quality_figures(_table(spark, folder, "documents")).drop("boilerplate_lines")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a quality score learnt from the documents that aren't held out."""
    docs = _table(spark, folder, "documents")
    scores = quality_classifier.score(docs, quality_classifier.train(docs, _table(spark, folder, "labels")))
    return scores.select("doc_id", labelled.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words that repeat benchmark passages, and of which items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), items.alias("items_sha256"), "contaminated")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its distinct 4-word shingles and the group that links of 85 percent overlap reach."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files; per document, what reading them back gives."""
    return token_files.token_files(_table(spark, folder, "documents"), tokenizer_file()).drop("ids")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives; per page, what reading them back through the index gives."""
    return web_archive.archive_pages(_table(spark, folder, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector: the 20 others with the largest inner products."""
    return vector_search.top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its 32 leading components, scaled to unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=32)
