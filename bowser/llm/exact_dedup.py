"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

A document can only have a copy if another one has the same length, and then the
same beginning.  Both are gathered in one pass as a few bytes per document, and
whole texts are hashed only for the documents that still have a possible partner.
Texts themselves are never shuffled, unless too many candidates remain to send
their ids to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bowser.llm.text import SPACES, read
from bowser.session import ensure_checkpoint_dir

PREFIX_CHARS = 256
BROADCAST_IDS = 2_000_000  # at most 16 MB of ids


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for c in SPACES:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def _refined(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ids that may have copies, and the rows with these ids, judged by their own text.

    The ids may bring in rows that only share the id of a candidate; their full hash tells them apart.
    """
    ensure_checkpoint_dir(source.sparkSession)
    chars = F.length(F.coalesce("text", F.lit(""))).alias("chars")
    sized = source.select("doc_id", without_spaces(F.col("text")).alias("body")).select(
        "doc_id", F.octet_length("body").alias("size"), F.xxhash64(F.substring("body", 1, PREFIX_CHARS)).alias("prefix")
    ).checkpoint()

    # By length, and within a length by prefix hash.  Written, so that the join can split a hot group.
    same_start = (
        sized.groupBy("size", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("size", "prefix")
    ).checkpoint()
    suspects = sized.join(same_start, ["size", "prefix"], "left_semi").select("doc_id").distinct().checkpoint()
    if suspects.count() <= BROADCAST_IDS:
        suspects = F.broadcast(suspects)
    whole = (
        source.join(suspects, source.doc_id.eqNullSafe(suspects.doc_id), "left_semi")
        .select("doc_id", chars, F.sha2(without_spaces(F.col("text")), 256).alias("digest"))
    ).checkpoint()
    groups = whole.groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("chars"), F.col("doc_id"))).alias("best")
    ).checkpoint()
    judged = whole.join(groups, "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.struct(-F.col("chars"), F.col("doc_id")).eqNullSafe(F.col("best")).alias("kept"), "digest",
    )
    return suspects, judged


def _with_single(judged: DataFrame, suspects: DataFrame, rows: DataFrame) -> DataFrame:
    """``judged`` and those of ``rows`` whose ids have no copies."""
    single = rows.join(suspects, rows.doc_id.eqNullSafe(suspects.doc_id), "left_anti")
    return judged.unionByName(
        single.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    )


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept) for every row.

    Texts are equal when they are the same without ASCII white space; NULL equals
    the empty text.  Of equal texts the one with the most characters before that
    removal stays, then the one with the smallest id; a NULL id sorts before all others.
    Rows that repeat an id, or have none, are judged each by its own text; if their texts
    are equal and equally long too, nothing tells them apart and they stay or go together.
    Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    suspects, judged = _refined(source)
    return _with_single(judged.drop("digest"), suspects, source.select("doc_id"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its text's digest."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    suspects, judged = _refined(docs)
    # Written first: the join below then moves digests, not texts.
    digests = docs.select("doc_id", F.sha2(without_spaces(F.col("text")), 256).alias("digest")).checkpoint()
    return _with_single(judged, suspects, digests).withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
  FROM documents)
SELECT doc_id, first(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = first(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM t WINDOW w AS (PARTITION BY body ORDER BY chars DESC, doc_id)
"""
