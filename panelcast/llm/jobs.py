"""Jobs of ``(spark, data_dir)`` over the document and page tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    lm_scoring,
    near_dedup,
    packing,
    phrases,
    quality_discriminant,
    quality_rules,
    simhash,
    substring_dedup,
    url_filter,
)
from panelcast.llm.frames import written
from panelcast.session import read_table


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules and the verdict of the quality classifier for every document."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_rules.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.judge_quality(docs, model)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens per document, with digests of its ids and of the text decoded from them."""
    return bpe.encoded_digests(read_table(spark, data_dir, "documents"), bpe.vocabulary_path())


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its copies stays and how many there are."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the keys is held out of training, to measure the classifier."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    table = written(quality_discriminant.with_statistics(read_table(spark, data_dir, "documents")), "statistics")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    model = quality_discriminant.fit_discriminant(table.join(labels.where(~held_out), "doc_id"), "quality")
    scored = quality_discriminant.score_statistics(table, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every tokenised document in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), bpe.vocabulary_path())


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    model = url_filter.fit_url_model(url_filter.known_urls(spark))
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), model)


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document: four fifths of their four-word runs in common."""
    return near_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"), size=4)


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the others."""
    return substring_dedup.repeated_words(read_table(spark, data_dir, "documents"))


def find_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of every document nearly repeat an earlier line."""
    return line_dedup.removed_lines(read_table(spark, data_dir, "documents"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document reads like those of good quality than like the corpus."""
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return lm_scoring.score_documents(read_table(spark, data_dir, "documents"), labels.where("quality = 1"))


def find_close_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of documents with close ones."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 firmest phrases of two to four words in every language of the documents."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), top=2000)
