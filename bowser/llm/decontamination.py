"""Benchmark decontamination: find test passages in training documents and take them out.

The benchmark's windows of consecutive words are hashed into a set that every task
holds.  Documents are scanned once: window hashes are looked up in a bit table, and
each possible hit is compared with the real window.  A benchmark too large for one
set is split into blocks, each scanned on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bowser.llm.text import free_name, read
from bowser.session import ensure_checkpoint_dir

WINDOW = 10
BLOCK_BYTES = 16 << 20  # benchmark text held by a task at a time
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if WORD.match(bytes([b])) else 32 for b in range(256))
_FILTER_BITS = 20
FOUND = "struct<n_words: bigint, hits: array<int>, items: array<string>>"
FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def benchmark_words(data: bytes) -> list[bytes]:
    """Runs of digits, ASCII letters (lower-cased) and non-ASCII characters."""
    return data.translate(_FOLDED).split()


def _mixed(ids: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each window of ``length`` word numbers."""
    out = np.zeros(len(ids) - length + 1, np.uint64)
    for i in range(length):
        out = (out ^ ids[i : len(ids) - length + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class BenchmarkWindows:
    """The windows of some benchmark items, by length: an item shorter than a window is one window."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        self.tables: dict[int, dict[bytes, set[int]]] = {}
        for item, (_, text) in enumerate(items):
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in benchmark_words(text)]
            length = min(window, len(ids))
            for i in range(len(ids) - length + 1 if ids else 0):
                key = np.array(ids[i : i + length], np.uint64).tobytes()
                self.tables.setdefault(length, {}).setdefault(key, set()).add(item)
        self.filters = {}
        for length, table in self.tables.items():
            flags = np.zeros(1 << _FILTER_BITS, bool)
            for key in table:
                flags[_mixed(np.frombuffer(key, np.uint64), length) >> np.uint64(64 - _FILTER_BITS)] = True
            self.filters[length] = flags

    def find(self, text: bytes | None) -> dict:
        """Number of words, positions of words inside a window's occurrence, and the items found."""
        words = benchmark_words(text or b"")
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        hit, found = np.zeros(len(words), bool), set()
        for length, table in self.tables.items():
            if len(words) < length:
                continue
            possible = self.filters[length][_mixed(ids, length) >> np.uint64(64 - _FILTER_BITS)]
            for i in np.flatnonzero(possible):
                if items := table.get(ids[i : i + length].tobytes()):
                    hit[i : i + length] = True
                    found |= items
        names = sorted({self.names[i] for i in found} - {None})
        return {"n_words": len(words), "hits": np.flatnonzero(hit).astype(np.int32), "items": names}


def _finder(spark: SparkSession, items: list[tuple[str | None, bytes]], window: int):
    shared = spark.sparkContext.broadcast((items, window))

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = BenchmarkWindows(*shared.value)
        for texts in batches:
            yield pa.array([windows.find(t.as_py()) for t in texts], FOUND_TYPE)

    return find


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, found_col: str, text_col: str = "text", window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a struct column: ``n_words``, ``hits`` (positions of the words hit) and ``items``.

    ``benchmark`` has ``item_id`` and ``text``.  A window is ``window`` consecutive words of an item, or a
    shorter item's whole text.  NULL texts have no words.  An item without an id is searched for but not listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")
    ).where("text IS NOT NULL")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    text = F.col(f"`{text_col}`").cast("binary")
    if blocks <= 1:
        return docs.withColumn(found_col, _finder(spark, [tuple(r) for r in items.collect()], window)(text))

    # Equal texts have equal hits, so a block's hits are kept and joined back per text.
    ensure_checkpoint_dir(spark)
    key, found_key, found_all = (free_name(docs, x) for x in ("text_digest", "found_digest", "found_all"))
    keyed = docs.withColumn(found_col, _finder(spark, [], window)(text)).withColumn(key, F.sha2(text, 256))
    by_block = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        find = _finder(spark, [tuple(r) for r in own.collect()], window)
        hits = keyed.select(F.col(key).alias("digest"), find(text).alias("f")).where("size(f.hits) > 0")
        hits = hits.dropDuplicates(["digest"]).checkpoint()
        by_block = hits if by_block is None else by_block.union(hits)
    merged = by_block.groupBy("digest").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("f.hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("f.items")))).alias("items"),
    ).select(F.col("digest").alias(found_key), F.struct("hits", "items").alias(found_all))
    old, new = F.col(found_col), F.col(found_all)
    joined = keyed.join(merged, F.col(key) == F.col(found_key), "left").withColumn(
        found_col,
        F.struct(old["n_words"].alias("n_words"), F.coalesce(new["hits"], old["hits"]).alias("hits"),
                 F.coalesce(new["items"], old["items"]).alias("items")),
    )
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], found_col)


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
    def cut(text: bytes, words: list[int]) -> str:
        places = [m.span() for m in WORD.finditer(text)]
        out, at = [], 0
        for i, w in enumerate(words):
            if i == 0 or words[i - 1] != w - 1:
                out.append(text[at : places[w][0]])
            at = places[w][1]
        return b"".join([*out, text[at:]]).decode()

    return pa.array([None if t is None else cut(t, h) for t, h in zip(texts.to_pylist(), hits.to_pylist())], pa.string())


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", remove: str = "documents", window: int = WINDOW
) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window, or (``remove="spans"``) without those passages.

    All columns of ``docs`` return, whatever their names; an empty benchmark changes nothing.
    """
    found = free_name(docs, "benchmark_found")
    marked = benchmark_hits(docs, benchmark, found, text_col, window)
    hits = F.col(found)["hits"]
    if remove == "documents":
        return marked.where(F.size(hits) == 0).drop(found)
    text = F.col(f"`{text_col}`")
    cut = F.when(F.size(hits) > 0, _cut(text.cast("binary"), hits)).otherwise(text)
    return marked.select(*[cut.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and which items they come from."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    marked = benchmark_hits(docs, read(spark, tables_dir, "benchmark"), "found").select("doc_id", "found.*")
    return marked.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
