"""Words, tables and column names shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One stored table, ``<tables_dir>/<table>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))


def free_name(df: DataFrame, stem: str) -> str:
    """``stem``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def spaced_words(data: bytes) -> list[bytes]:
    """UTF-8 words between ASCII white space, A-Z lower-cased."""
    return data.translate(LOWER_BYTES).split()


def learned_from(doc_id: str | Column, folds: int, held_out: int) -> Column:
    """True for documents outside the held-out fold, by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds != held_out, F.lit(True))
