"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, with the columns of the
``documents`` table, and its result is written as Parquet before the next begins. A lost
executor therefore repeats a part of one stage at most. The last stage returns the packed
pieces with their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dimforge.llm.decontaminate import decontaminate
from dimforge.llm.line_rules import clean_documents
from dimforge.llm.packing import pack_documents
from dimforge.llm.personal_data import mask_personal_data
from dimforge.llm.signature_tree import keep_one_of_each
from dimforge.session import new_table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove page furniture line by line; documents that are poor or lose too much go."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its five-word shingles."""
    return keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents of which benchmark items cover a twentieth or more, and benchmark passages from the others."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask addresses, numbers and logins that belong to persons."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_table_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
