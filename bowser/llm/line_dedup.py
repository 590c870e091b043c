"""Line deduplication: lines that many documents share stay only in one of them.

Lines become small records (hash, document, position).  These are range-partitioned
by hash and sorted by document and position, so a line's first occurrence in each
document streams past in order; a hash's records are dealt over several slices of
documents, so that a line found everywhere fills no single task.  What returns to the
documents is a bitmap of dropped positions, held as its non-zero 64-bit words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bowser.llm.text import SPACES, fold_ascii, free_name, read
from bowser.session import ensure_checkpoint_dir

MIN_CHARS = 40
MIN_DOCS = 5
SLICES = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def dropped_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """(doc_id, bits, n): per document that loses lines, a map from position / 64 to the dropped bits."""
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.trim(F.col("line"), F.lit(SPACES))
    records = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("doc_id"), F.posexplode(_lines(F.col(text_col))).alias("pos", "line"))
        .where(F.octet_length("line") >= min_chars)
        .select("doc_id", "pos", fold_ascii(key).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "pos", F.xxhash64("key").alias("h"), F.hash("key").alias("h2"))
        .withColumn("slice", F.pmod(F.hash("doc_id"), F.lit(SLICES)))
        .checkpoint()
    )
    in_order = Window.partitionBy("h", "h2", "slice").orderBy(F.desc("doc_id"), "pos")
    firsts = (
        records.repartitionByRange("h", "h2", "slice")
        .withColumn("before", F.lag("doc_id").over(in_order))
        .where("before IS NULL OR before <> doc_id")
    )
    shared = (
        firsts.groupBy("h", "h2").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs).select("h", "h2", "keeper")
    ).checkpoint()  # so that the join can split a line found everywhere
    words = (
        records.join(shared, ["h", "h2"]).where("doc_id <> keeper")
        .groupBy("doc_id", F.shiftright("pos", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, pos & 63)")).alias("bits"), F.count(F.lit(1)).alias("n"))
    )
    return words.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"), F.sum("n").alias("n")
    )


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
    dropped_col: str | None = None,
) -> DataFrame:
    """The documents without lines that at least ``min_docs`` of them share.

    Lines are compared without white space at the ends and with A-Z lower-cased;
    those under ``min_chars`` characters always stay.  A shared line stays, as often
    as it stands there, in the document with the largest id that holds it.  NULL
    text is one empty line.  Rows that repeat an id are one document.  Documents
    without an id keep all lines and are not counted.  All columns of ``docs`` return; ``dropped_col``, if
    given, names an added count of dropped lines.
    """
    found = dropped_lines(docs, id_col, text_col, min_chars, min_docs)
    bits, n, key = (free_name(docs, x) for x in ("dropped_bits", "dropped_count", "dropped_doc"))
    found = found.select(F.col("doc_id").alias(key), F.col("bits").alias(bits), F.col("n").alias(n))

    def stays(_, pos: Column) -> Column:
        word = F.coalesce(F.element_at(F.col(bits), F.shiftright(pos, 6)), F.lit(0).cast("long"))
        return F.getbit(word, pos.bitwiseAND(63)) == 0

    kept = F.array_join(F.filter(_lines(F.col(text_col)), stays), "\n")
    text = F.when(F.col(bits).isNull(), F.col(text_col)).otherwise(kept)
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    if dropped_col:
        columns.append(F.coalesce(n, F.lit(0)).cast("long").alias(dropped_col))
    return docs.join(found, F.col(id_col) == F.col(key), "left").select(*columns)


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the digest of the text that remains."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    counted = docs.withColumn("n_lines", F.size(_lines(F.col("text"))).cast("long"))
    return drop_shared_lines(counted, dropped_col="n_dropped").select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


SHARED_LINE_REPORT_SQL = r"""
WITH l AS (
  SELECT doc_id, pos, line, lower_ascii AS key FROM (
    SELECT doc_id, pos, lines[pos] AS line,
           translate(regexp_replace(lines[pos], '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_ascii
    FROM (SELECT doc_id, lines, unnest(range(1, len(lines) + 1)) AS pos
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)))),
shared AS (
  SELECT key, max(doc_id) AS keeper FROM l WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (SELECT l.*, coalesce(doc_id <> keeper, false) AS dropped FROM l LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
