"""Raw documents to packed training sequences, in five stages.

``STAGES`` lists them as (name, function). Each function takes the session, the
documents that the stage before it kept, and the folder of the tables, and returns the
documents that go on; the last one returns where each document lies in the packed
sequences. ``run`` applies them in order and writes each result to the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riverbank.llm.frames import held_out
from riverbank.llm.jaccard_join import drop_near_duplicates
from riverbank.llm.line_quality import drop_poor_documents
from riverbank.llm.personal_data import mask_personal_data
from riverbank.llm.quality_classifier import drop_low_scores, train_quality_model
from riverbank.llm.slack_packing import pack_documents
from riverbank.session import checkpoint


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents."""
    return drop_poor_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, finds poor."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return drop_low_scores(docs, train_quality_model(docs, labels.where(~held_out("doc_id", 4, 2))))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every document in sequences of 2,048 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, base_dir))
    return docs
