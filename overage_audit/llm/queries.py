"""The corpus operators applied to a folder of tables, with production
parameters. Each function takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overage_audit.llm import bpe_codec, exact_dedup, html_text, ngram_join, simhash, site_quality, source_mix, token_counts, topk_search, toxicity, warc
from overage_audit.llm.common import table


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return topk_search.top_k(table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half epochs takes."""
    return source_mix.mix(table(spark, folder, "documents"))


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its group of identical texts and the one that stays."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"))


def bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe_codec.encode(table(spark, folder, "documents"), vocabulary)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives written from all pages hold when read back."""
    return warc.archive_round_trip(table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return html_text.extract(table(spark, folder, "pages"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram pieces of each document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary)


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_texts(docs, table(spark, folder, "labels")).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), F.col("toxic_score").alias("score"),
        F.col("toxic_predicted").alias("predicted"))


def page_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each page's main text, from the text, its host and the first
    part of its path there, learned from labelled documents."""
    path = F.regexp_extract("url", r"^[^:]*://[^/?#]*/([^/?#]*)", 1)
    texts = html_text.extract(table(spark, folder, "pages")).select(
        "page_id", "text", html_text.host_of("url").alias("host"), path.alias("path"))
    return site_quality.score_sites(
        texts, table(spark, folder, "labels"), id_col="page_id", site_col="host", section_col="path",
        examples=table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return ngram_join.similar_groups(table(spark, folder, "documents"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the group of documents with similar ones."""
    return simhash.similar_groups(table(spark, folder, "documents"))
