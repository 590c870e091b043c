"""Sharding along a Hilbert curve over several metadata columns.

Each column is quantised into bins of about equal row counts; a row's bins are a
cell of a small grid, and the Hilbert curve visits the cells so that neighbours on
the curve are neighbours in every dimension.  Cutting the curve into runs of equal
row counts gives shards that each span narrow ranges of all columns, so readers
that filter on any of them skip most files.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bowser.llm.text import read
from bowser.session import ensure_checkpoint_dir

SHARDS = 24
BITS = 4  # 16 bins per column
RUN_ROWS = 50_000  # rows numbered by one task at a time


def _text_cuts(values: DataFrame, shares: list[float]) -> list[str]:
    """The least texts that hold each share of the rows, with all that come before them.

    Distinct texts are counted, put in order over many tasks, and added up from task to task.
    """
    counts = values.where("value is not null").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    ordered = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = ordered.groupBy("part").agg(F.sum("n").alias("own")).select(  # one row per task
        "part", (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("before"),
        F.sum("own").over(Window.partitionBy()).alias("total"),
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    reached = ordered.join(F.broadcast(parts), "part").withColumn("share", upto / F.col("total"))
    return [v for v in reached.agg(*[F.min(F.when(F.col("share") >= s, F.col("value"))) for s in shares]).first() if v is not None]


def _binned(df: DataFrame, name: str, bits: int) -> Column:
    """The column's bin: how many of the cuts between bins of about equal row counts lie below its value."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    value = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, T.NumericType):
        value = value.cast("double")
        cuts = df.agg(F.percentile_approx(value, shares, 10_000)).first()[0] or []
    else:
        value = value.cast("string")
        cuts = _text_cuts(df.select(value.alias("value")), shares)
    # A frequent value takes the bins of all quantiles it fills, so few values still spread over the whole grid.
    return reduce(lambda a, b: a + b, [F.when(value > c, n).otherwise(0) for c, n in Counter(cuts).items()], F.lit(0))


def hilbert_index(bins: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a grid cell with ``bits`` bits per dimension.

    Skilling's transform: from the highest bit down, the coordinates below it are
    inverted or exchanged as the curve's orientation demands, then Gray-decoded and
    their bits interleaved.
    """
    if len(bins) == 1:  # on a single axis the curve is the axis
        return bins[0].cast("long")
    n = len(bins)
    point = F.array(*[b.cast("long") for b in bins])

    def turn(state: Column, step: Column) -> Column:
        axis = step % n
        high = F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(bits - 1) - F.floor(step / n)).cast("int"))
        low = high - 1
        first, own = F.get(state, F.lit(0)), F.get(state, axis.cast("int"))
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        inverted = own.bitwiseAND(high) != 0
        return F.transform(
            state,
            lambda v, i: F.when(inverted, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
            .otherwise(F.when((i == 0) | (i == axis), v.bitwiseXOR(swap)).otherwise(v)),
        )

    steps = F.sequence(F.lit(0), F.lit(n * (bits - 1) - 1))
    turned = F.aggregate(steps, point, turn)

    def coded(p: Column) -> Column:
        gray = [reduce(lambda a, b: a.bitwiseXOR(b), [F.get(p, F.lit(j)) for j in range(i + 1)]) for i in range(n)]
        flip = reduce(
            lambda a, b: a.bitwiseXOR(b),
            [F.when(F.getbit(gray[-1], F.lit(q)) == 1, F.lit((1 << q) - 1)).otherwise(F.lit(0)).cast("long")
             for q in range(1, bits)],
        )
        return reduce(
            lambda a, b: a + b,
            [F.getbit(gray[i].bitwiseXOR(flip), F.lit(q)).cast("long") * (1 << (q * n + n - 1 - i))
             for i in range(n) for q in range(bits)],
        )

    return F.get(F.transform(F.array(turned), coded), F.lit(0))


def hilbert_shards(
    docs: DataFrame, dimensions: list[str], shards: int = SHARDS, id_col: str = "doc_id", bits: int = BITS
) -> DataFrame:
    """``docs`` with columns ``shard`` and ``slot``: runs of the curve whose row counts differ by one at most.

    ``slot`` numbers a shard's rows from 0.  Rows of one cell follow in an order
    spread by the hash of their id.  NULLs take the first bin.  Repeated rows get a
    place each.  A clashing column of ``docs`` is replaced.
    """
    docs = docs.drop("shard", "slot")
    ensure_checkpoint_dir(docs.sparkSession)
    bins = [_binned(docs, c, bits) for c in dimensions]
    cell = reduce(lambda a, b: a * (1 << bits) + b, bins, F.lit(0))
    placed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), cell.alias("cell"))

    # At most 2 ** (bits * dimensions) cells; the curve is computed once for each.
    axes = [F.shiftright("cell", bits * i).bitwiseAND((1 << bits) - 1) for i in reversed(range(len(dimensions)))]
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).select(
        "cell", hilbert_index(axes, bits).alias("curve"), F.ceil(F.col("n") / RUN_ROWS).alias("parts")
    )
    parted = placed.join(F.broadcast(cells), "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    runs = parted.groupBy("curve", "part").agg(F.count(F.lit(1)).alias("n"))  # one row per 50,000 documents
    runs = runs.select(
        "curve", "part", (F.sum("n").over(Window.orderBy("curve", "part")) - F.col("n")).alias("start"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    in_run = Window.partitionBy("curve", "part").orderBy("id")
    return (
        parted.join(runs, ["curve", "part"])
        .withColumn("place", F.col("start") + F.row_number().over(in_run) - 1)
        .withColumn("shard", F.expr(f"cast((place * {shards}) div total as int)"))
        .withColumn("slot", F.expr(f"place - (shard * total + {shards - 1}) div {shards}"))
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of every document, by language, source and length."""
    docs = read(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return hilbert_shards(sized, ["lang", "source", "n_chars"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
