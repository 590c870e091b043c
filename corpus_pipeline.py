"""Clean a corpus for language-model training and pack it into sequences.

Each stage takes the documents that the one before it kept:

1. language identification: documents whose language can't be told go;
2. line deduplication: lines that many documents share stay in one of them;
3. near-duplicate removal: one document of each group stays;
4. benchmark decontamination: documents with test passages go;
5. packing: the rest is tokenized and placed in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bowser.llm.decontamination import decontaminate
from bowser.llm.language import identified
from bowser.llm.line_dedup import drop_shared_lines
from bowser.llm.packing import packed_documents
from bowser.llm.simhash import one_per_group
from bowser.llm.text import read
from bowser.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Learns from the documents' own language labels; labels are not changed."""
    return identified(docs, docs.select("doc_id", "text", "lang"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``n_chars`` follows the shortened text."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate(docs, read(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packed_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written and read again by the next stage."""
    folder = new_work_dir(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
