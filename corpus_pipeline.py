"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes the documents that the stage before it kept and is written as Parquet, so
a lost executor never reaches back past the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.llm.near_duplicates import first_of_each_class
from dealflow.llm.packing import pack_documents
from dealflow.llm.personal_data import mask_personal_data
from dealflow.llm.repeated_spans import without_repeated_spans
from dealflow.llm.texts import default_vocabulary, read_documents
from dealflow.llm.tokens import ended_encoder
from dealflow.llm.toxicity import fit_on, without_toxic
from dealflow.session import fresh_dir, write_and_read


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the labelled ones, does not reject."""
    return without_toxic(docs, fit_on(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return first_of_each_class(docs)


def drop_repeated_spans(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the long passages that earlier ones hold."""
    return without_repeated_spans(docs)


def mask_personal(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with their personal data masked."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return pack_documents(docs, ended_encoder(default_vocabulary(), 1))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated spans", drop_repeated_spans),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents under ``base_dir``; returns what the last one gives."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, base_dir), fresh_dir(spark, f"corpus/{name.replace(' ', '-')}"))
    return docs
