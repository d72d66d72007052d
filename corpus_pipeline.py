"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and gets all rows that the one
before it kept.  ``run`` applies the stages to the ``documents`` table and
writes each result to shared storage, so that a stage can be repeated alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm import packing, quality, shingle_join, toxicity
from rowtide.llm.tables import keep, load, prepare

SEQUENCE_TOKENS = 2048


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from ``labels``, finds bad."""
    return quality.keep_good(docs, quality.learn(docs, load(spark, tables_dir, "labels")))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a span that the toxicity model, learned from ``labels``, is sure of."""
    return toxicity.drop_toxic(docs, toxicity.learn(docs, load(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 0.8 or more of its 5-word shingles."""
    prepare(spark)
    return shingle_join.one_of_each(docs, width=5, least=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents, tokenized and ended by id 0, in sequences of SEQUENCE_TOKENS.

    Each piece comes with its token ids; ``packing.fill_sequences`` joins those of a sequence.
    """
    prepare(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, SEQUENCE_TOKENS, end_id=0)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces, with their token ids, of the documents that pass all stages."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
