"""From raw documents to packed training sequences, one written stage after another.

Every stage reads all that the stage before it kept, so a lost run can be taken
up at its last finished stage. ``python corpus_pipeline.py DATA_DIR`` runs it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import bpe, exact_dedup, near_dedup, packing, quality_rules, substring_dedup
from panelcast.llm.frames import written
from panelcast.session import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    model = quality_rules.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.keep_distinct(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.keep_representatives(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return substring_dedup.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents, as tokens, in training sequences."""
    return packing.pack_documents(docs, bpe.vocabulary_path())


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    print(run(SparkSession.builder.getOrCreate(), sys.argv[1]).count(), "pieces packed")
