"""Near-duplicate groups by SimHash fingerprints and vantage-point trees.

A fingerprint holds, per bit, the majority over the hashes of a text's word
shingles, so similar texts differ in few bits.  To link all fingerprints within a
few bits, a tree of vantage points is fitted on a bounded sample and deals all
distinct fingerprints into shards: near the point or far from it.  Points close to
the boundary go to both sides, and by the triangle inequality every pair within the
radius then meets in some shard.  Each shard links its own fingerprints, pruning by
further vantage points, and returns one link per fingerprint rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bowser.llm.text import free_name, read, spaced_words
from bowser.operators.graph import connected_components
from bowser.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SAMPLE = 65_536  # fingerprints the tree of shards is fitted on
SHARD_POINTS = 65_536  # about a second of a task's time
SAMPLE_LEAF = 16
SCAN_POINTS = 2_048


def simhash(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the XXH64 hashes of all shingles; 0 for a text without words."""
    tokens = spaced_words(text or b"")
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    starts = [0, *accumulate(len(t) + 1 for t in tokens)]
    size = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[size:])), np.uint64, len(tokens) - size + 1
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i : i + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprinter(words: int):
    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return fingerprint


def _far(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _split(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """The vantage point and distance that leave the smallest larger side, if both sides shrink by a tenth."""
    best = (0.9 * len(points), None)
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        upto = np.cumsum(np.bincount(_far(points, vantage), minlength=65))
        for cut in range(0, 64):
            beyond = len(points) - (upto[cut - radius] if cut >= radius else 0)
            if (larger := max(upto[cut], beyond)) < best[0]:
                best = (larger, (vantage, cut))
    return best[1]


def fit_tree(points: np.ndarray, leaf: float, radius: int) -> list:
    """Nested [vantage, distance, near tree, far tree]; an empty list is a leaf."""
    if len(points) <= leaf or (found := _split(points, radius)) is None:
        return []
    vantage, cut = found
    far = _far(points, vantage)
    return [vantage, cut, fit_tree(points[far <= cut], leaf, radius), fit_tree(points[far > cut - radius], leaf, radius)]


def shards_of(tree: list, points: np.ndarray, radius: int, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, its points): all pairs within ``radius`` share a shard."""
    if not tree:
        yield path, points
    elif len(points):
        vantage, cut, near, beyond = tree
        far = _far(points, vantage)
        yield from shards_of(near, points[far <= cut], radius, 2 * path)
        yield from shards_of(beyond, points[far > cut - radius], radius, 2 * path + 1)


def links(points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (least point, other point) that connect all points within ``radius`` of each other."""
    if len(points) > SCAN_POINTS and (tree := fit_tree(points, SCAN_POINTS, radius)):
        for _, part in shards_of(tree, points, radius):
            yield from links(part, radius)
        return
    rest = np.sort(points)
    while len(rest):
        least, rest = rest[0], rest[1:]
        open_points = [least]
        while open_points and len(rest):
            close = _far(rest, open_points.pop()) <= radius
            if close.any():
                new = rest[close]
                rest = rest[~close]
                open_points.extend(new)
                yield np.full(len(new), least), new


def similar_fingerprints(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) links between distinct fingerprints (column ``fp``): their connected groups are those of all
    pairs at ``max_bits`` or fewer differing bits."""
    total = points.count()
    fraction = max(1, total // SAMPLE)
    sample = points.where(F.pmod(F.xxhash64("fp"), F.lit(fraction)) == 0).toArrow()["fp"].to_numpy().view(np.uint64)
    tree = fit_tree(np.sort(sample), max(SAMPLE_LEAF, SHARD_POINTS * len(sample) / max(1, total)), max_bits)
    shared = points.sparkSession.sparkContext.broadcast(tree)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch["fp"].to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, own in shards_of(shared.value, fps, max_bits):
                if len(own):
                    shards = np.full(len(own), shard, np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array(own.view(np.int64))], ["shard", "fp"])

    def link(shard: pa.Table) -> pa.Table:
        fps = shard["fp"].to_numpy().view(np.uint64)
        pairs = [np.stack(x) for x in links(fps, max_bits)]
        both = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.uint64)
        return pa.table({"src": both[0].view(np.int64), "dst": both[1].view(np.int64)})

    dealt = points.select("fp").mapInArrow(deal, "shard bigint, fp bigint")
    return dealt.groupBy("shard").applyInArrow(link, "src bigint, dst bigint").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fp, component_id): the smallest id reachable over fingerprints at ``max_bits`` or fewer bits.

    NULL and blank texts have fingerprint 0 and link like any other.  Repeated rows return as often as
    they come.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(f"`{text_col}`").cast("binary")
    prints = docs.select(F.col(id_col).alias("doc_id"), _fingerprinter(words)(text).alias("fp")).checkpoint()
    points = prints.groupBy("fp").agg(F.min("doc_id").alias("least")).checkpoint()
    edges = similar_fingerprints(points, max_bits).checkpoint()
    linked = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(linked, edges).select(F.col("id").alias("fp"), "component")
    joined = points.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(joined.join(least, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id"
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that have the smallest id of their near-duplicate group, with all their columns."""
    key = free_name(docs, "group_doc")
    first = near_duplicate_groups(docs, id_col, text_col).where("doc_id <=> component_id").select(
        F.col("doc_id").alias(key)
    ).distinct()
    return docs.join(first, F.col(f"`{id_col}`").eqNullSafe(F.col(key)), "left_semi")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
