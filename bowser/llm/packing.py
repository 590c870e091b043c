"""Packing of tokenized documents into training sequences of fixed length.

Only a histogram of piece lengths reaches the driver.  Patterns are sets of one to
three lengths that fill a sequence exactly; non-negative least squares fits how often
to repeat each, so that together they use up the histogram.  The repeats are rounded,
and the pieces left over go, longest first, where they fit most tightly.  The result
is a plan by length and rank, from which every piece reads its place on its own.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bowser.llm.text import read
from bowser.session import ensure_checkpoint_dir

SEQUENCE = 1024
END_ID = 2
RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before merging bytes.  Only runs of white space need
#: the look-ahead, which makes splitting slow.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
WHITE_SPACE_RUNS, WHITE_SPACE = r"|\s+(?!\S)", r"|\s+"
TWO_SPACES = re.compile(r"\s\s")
RUN_ROWS = 50_000  # pieces ranked by one task at a time
FIT_STEPS = 300
#: Shares of the fitted repeats to place; the rest keeps the histogram's shape, so that
#: short pieces are left to fill gaps.  The share that needs the fewest sequences counts.
FITTED_SHARES = (0.9, 0.7, 0.5, 0.3)


class ByteTokenizer:
    """Token ids from a file of byte sequences and their merge ranks."""

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines()]
        merges = {base64.b64decode(a): int(b) for a, b in pairs}
        self.plain, self.spaced = (
            tiktoken.Encoding(split, pat_str=split, mergeable_ranks=merges, special_tokens={})
            for split in (SPLIT + WHITE_SPACE, SPLIT + WHITE_SPACE_RUNS + WHITE_SPACE)
        )

    def ids(self, text: str) -> np.ndarray:
        encoding = self.spaced if TWO_SPACES.search(text) else self.plain
        return np.array(encoding.encode_ordinary(text), "<u4")


PIECES = "doc_id {id}, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = SEQUENCE,
    with_ids: bool = False,
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): documents as token ids with an end id, cut to fit.

    A document longer than a sequence becomes full pieces after a shorter first one.
    NULL text is empty and gives the end id alone.
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(ranks.value)
        for batch in batches:
            rows, doc, tokens = [], [], []
            for n, text in enumerate(batch["text"]):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                first = (len(ids) - 1) % sequence + 1
                edges = [0, *range(first, len(ids) + 1, sequence)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                    doc.append(n)
                    if with_ids:
                        tokens.append(ids[a:b].astype(np.int32))
            columns = [batch["doc_id"].take(pa.array(doc, pa.int64()))]
            columns += [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(tokens, pa.list_(pa.int32()))], [*names, "ids"]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names)

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = PIECES.format(id=source.schema["doc_id"].dataType.simpleString()) + ", ids array<int>" * with_ids
    return source.mapInArrow(cut, schema)


def _patterns(size: int) -> np.ndarray:
    """All sets of one to three lengths that add up to ``size``, as sorted rows padded with 0."""
    a, b = np.meshgrid(np.arange(size // 3 + 1), np.arange(size // 2 + 1), indexing="ij")
    c = size - a - b
    fits = (a <= b) & (b <= c) & ((a == 0) | (b > 0))
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def fit_repeats(histogram: np.ndarray, patterns: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares by accelerated projected gradients."""
    size = len(histogram)

    def used(x: np.ndarray) -> np.ndarray:
        total = np.zeros(size)
        for column in patterns.T:
            total += np.bincount(column, x, size)
        total[0] = 0
        return total

    bound = 1.0  # the largest eigenvalue of the normal equations, by power iteration
    x = np.ones(len(patterns))
    for _ in range(20):
        x = used(x)[patterns].sum(axis=1)
        bound = np.linalg.norm(x)
        x /= bound
    x = np.zeros(len(patterns))
    ahead, pace = x, 1.0
    for _ in range(steps):
        left = histogram - used(ahead)
        left[0] = 0
        new = np.maximum(0, ahead + left[patterns].sum(axis=1) / (1.05 * bound))
        next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = new + (pace - 1) / next_pace * (new - x)
        x, pace = new, next_pace
    return x


def packing_plan(histogram: np.ndarray) -> np.ndarray:
    """Rows (length, first rank, number, first sequence, offset) that place every piece once.

    ``histogram[n]`` is the number of pieces of length n; the last entry is a sequence's length.
    """
    patterns = _patterns(len(histogram) - 1)
    repeats = fit_repeats(histogram.astype(float), patterns)
    plans = [_placed(histogram, patterns, share * repeats) for share in FITTED_SHARES]
    return min(plans, key=lambda plan: plan[0])[1]


def _placed(histogram: np.ndarray, patterns: np.ndarray, repeats: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of sequences, and the plan: rounded patterns first, then best fit for the pieces left."""
    size = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    rank = np.zeros(size + 1, np.int64)
    rows: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, number: int, sequence: int, offset: int) -> None:
        rows.append((length, int(rank[length]), number, sequence, offset))
        rank[length] += number
        left[length] -= number

    rounded = np.diff(np.floor(np.cumsum(repeats) + 0.5).astype(np.int64), prepend=0)
    for k in np.argsort(-repeats, kind="stable"):
        if rounded[k] == 0:
            continue
        lengths = [int(n) for n in patterns[k] if n]
        number = min(int(rounded[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if number > 0:
            offset = 0
            for n in lengths:
                place(n, number, sequences, offset)
                offset += n
            sequences += number

    # Open sequences by free space: (free, first sequence, number), all filled up to size - free.
    free: list[tuple[int, int, int]] = []
    for length in range(size, 0, -1):
        while left[length]:
            at = bisect_left(free, (length, -1, -1))
            if at == len(free):
                fit = size // length
                number = -(-int(left[length]) // fit)
                free.append((size, sequences, number))
                sequences += number
                continue
            room, first, number = free.pop(at)
            used = min(number, int(left[length]))
            place(length, used, first, size - room)
            if used < number:
                insort(free, (room, first + used, number - used))
            if room > length:
                insort(free, (room - length, first, used))
    return sequences, np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` must be 1 to ``sequence``.

    Pieces are ranked within their length in runs, so that a length that most pieces
    share is ranked by many tasks.  Repeated rows get a place each.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()  # at most one row per length
    histogram = np.zeros(sequence + 1, np.int64)
    for r in counts:
        histogram[r["length"]] = r["n"]
    runs = max(1, -(-int(histogram.sum()) // RUN_ROWS))
    plan = spark.sparkContext.broadcast(packing_plan(histogram))

    in_runs = pieces.withColumn("run", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(runs)))
    starts = in_runs.groupBy("length", "run").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "run", (F.sum("n").over(Window.partitionBy("length").orderBy("run")) - F.col("n")).alias("before")
    )
    order = Window.partitionBy("length", "run").orderBy("doc_id", "piece")
    ranked = in_runs.withColumn("rank", F.row_number().over(order) - 1).join(starts, ["length", "run"])

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        rows, n, r = plan.value, lengths.to_numpy(), ranks.to_numpy()
        shift = np.int64(1 << 48)
        at = np.searchsorted(rows[:, 0] * shift + rows[:, 1], n * shift + r, side="right") - 1
        own = rows[at]
        return pa.StructArray.from_arrays(
            [pa.array(own[:, 3] + r - own[:, 1]), pa.array(own[:, 4])], ["sequence_id", "offset"]
        )

    placed = ranked.withColumn("place", place("length", F.col("rank") + F.col("before")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def packed_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    ensure_checkpoint_dir(docs.sparkSession)
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return pack(token_pieces(docs, path).checkpoint())


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every stored document goes."""
    return packed_documents(read(spark, tables_dir, "documents"))
