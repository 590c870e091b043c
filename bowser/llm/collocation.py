"""Phrases whose words occur together far more often than their parts suggest.

Tasks number the words they meet by falling frequency, so that the pairs of any two words
form a square of which the frequent corner is dense.  The square is cut into tiles: a tile that
holds many pairs is counted by direct addressing, the others by sorting.  Frequent pairs
are then numbered in the same way and paired with the word that follows, which gives phrases
of three words, and so on.

A phrase can't be frequent unless its parts are.  Tasks therefore leave out phrases whose parts
are known to be too rare, by a bitmap of fixed size: it lets some rare ones through, which the
exact counts then settle, but never stops a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bowser.llm.text import UPPER, read
from bowser.session import written_once

LONGEST = 3  # words of a phrase
LEAST = 10  # occurrences of a phrase
SHOWN = 2_000  # phrases for each language
CONTAINED = 50  # per cent of a phrase's occurrences inside a longer one, from which it goes
TILE = 1_024
DENSE = TILE * TILE // 16  # pairs that make direct addressing the cheaper way
BITS = 1 << 27  # of a bitmap: 16 MB
BLOCK = 1 << 15  # bits that one row of a stored bitmap holds
#: What a task collects before it sends its counts: words in number and bytes, and occurrences.
KEPT_WORDS, KEPT_BYTES, KEPT_TOKENS = 200_000, 16_000_000, 1_000_000
SENT_ROWS = 100_000
COMMON_SHARE = 1e-4  # of all words; 10,000 phrases of one length at most have it
#: Lower-cases A-Z, makes all marks between pieces one mark, and tabs spaces.
FOLD = bytes.maketrans(UPPER.encode() + b".,;:!?\x0a\x0b\x0c\x0d\t", UPPER.lower().encode() + b"\n" * 10 + b" ")
EMPTY, BREAK = 0, 1  # numbers of what stands between two spaces, and of the mark between pieces


class Words(dict):
    """Numbers the words of each language in the order they come."""

    def __init__(self) -> None:
        super().__init__()
        self.words: list[bytes] = [b"", b"\n"]
        self.langs: list[str] = ["", ""]
        self.bytes = 0

    def of(self, lang: str) -> dict[bytes, int]:
        if lang not in self:
            self[lang] = _Numbers(self, lang)
        return self[lang]


class _Numbers(dict):
    def __init__(self, shared: Words, lang: str):
        super().__init__({b"": EMPTY, b"\n": BREAK})
        self.shared, self.lang = shared, lang

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.shared.words)
        self.shared.words.append(word)
        self.shared.langs.append(self.lang)
        self.shared.bytes += len(word)
        return number


def by_frequency(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``numbers`` replaced by their ranks, most frequent first, and the number behind each rank."""
    order = np.argsort(-np.bincount(numbers, minlength=size), kind="stable")
    rank = np.empty(size, np.int64)
    rank[order] = np.arange(size)
    return rank[numbers], order


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs (left, right) of frequency ranks with their counts."""
    tiles = int(right.max(initial=0)) // TILE + 1
    tile = left // TILE * tiles + right // TILE
    found = []
    in_dense = np.zeros(len(left), bool)
    # The most frequent ranks fill the first tiles, so a dense tile lies among the first rows and columns.
    corner = (left < TILE * 8) & (right < TILE * 8)
    for t, n in zip(*np.unique(tile[corner], return_counts=True)):
        if n >= DENSE:
            inside = corner & (tile == t)
            counts = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE, minlength=TILE * TILE)
            cells = np.flatnonzero(counts)
            found.append((t // tiles * TILE + cells // TILE, t % tiles * TILE + cells % TILE, counts[cells]))
            in_dense |= inside
    rest, counts = np.unique((left[~in_dense] << 32) | right[~in_dense], return_counts=True)
    found.append((rest >> 32, rest & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(c) for c in zip(*found))


def _turn(bits: np.ndarray) -> np.ndarray:
    return (bits << np.uint64(1)) | (bits >> np.uint64(63))


class Bitmap:
    """A set of phrases, told apart by BITS places of their hashes, so that it may hold more than was put in."""

    def __init__(self, blocks: dict[int, bytes]):
        self.bytes = np.zeros(BITS // 8, np.uint8)
        for number, block in blocks.items():
            self.bytes[number * BLOCK // 8 :][: len(block)] = np.frombuffer(block, np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bit = (hashes & np.uint64(BITS - 1)).astype(np.int64)
        return (self.bytes[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def frequent_bitmap(phrases: DataFrame) -> Bitmap:
    """The phrases (lang, phrase) as a bitmap; whatever their number, at most ``BITS / BLOCK`` rows reach the driver."""

    def turned(h: Column) -> Column:
        return F.shiftleft(h, 1).bitwiseOR(F.shiftrightunsigned(h, 63))

    word_hashes = F.transform(F.split("phrase", " "), lambda w: F.xxhash64(F.concat("lang", F.lit("\t"), w)))
    hashed = F.aggregate(word_hashes, F.lit(0).cast("bigint"), lambda h, w: turned(h).bitwiseXOR(w))
    bits = phrases.select(hashed.bitwiseAND(F.lit(BITS - 1)).alias("bit"))
    blocks = bits.groupBy(F.floor(F.col("bit") / BLOCK).alias("block")).agg(
        F.bitmap_construct_agg(F.col("bit") % BLOCK).alias("bits")
    )
    return Bitmap({r["block"]: bytes(r["bits"]) for r in blocks.collect()})


def _counted(words: Words, tokens: np.ndarray, size: int, parts: list[Bitmap]) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``size`` words, as rows of word numbers, and their counts; ``tokens`` ends with a mark."""
    if size == 1:
        counts = np.bincount(tokens, minlength=len(words.words))
        counts[[EMPTY, BREAK]] = 0
        found = np.flatnonzero(counts)
        return found[:, None], counts[found]
    keys = [f"{lang}\t".encode() + word for lang, word in zip(words.langs, words.words)]
    word_hashes = np.fromiter((xxhash.xxh64_intdigest(k, 42) for k in keys), np.uint64, len(keys))
    frequent = parts[0].holds(word_hashes)
    frequent[[EMPTY, BREAK]] = False
    word_ids, order = by_frequency(tokens, len(keys))
    word_hashes, word_numbers = word_hashes[order], order

    # ``ids`` are the frequent phrases, of one word first, that begin at ``places``.
    places = np.flatnonzero(frequent[tokens])
    ids, hashes, phrases = word_ids[places], word_hashes, word_numbers[:, None]
    for length in range(2, size + 1):
        begins = np.zeros(len(tokens) + 1, bool)
        begins[places] = True
        onward = begins[places + 1]  # both parts of a frequent phrase, without its last and its first word, are frequent
        places, ids = places[onward], ids[onward]
        after = word_ids[places + length - 1]
        if length == size:
            left, right, counts = count_pairs(ids, after)
            return np.column_stack([phrases[left], word_numbers[right]]), counts
        pairs, ids = np.unique((ids << 32) | after, return_inverse=True)
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        hashes, phrases = _turn(hashes[left]) ^ word_hashes[right], np.column_stack([phrases[left], word_numbers[right]])
        kept = parts[length - 1].holds(hashes)[ids]
        places = places[kept]
        ids, order = by_frequency(ids[kept], len(pairs))
        hashes, phrases = hashes[order], phrases[order]


def phrase_counts(texts: DataFrame, size: int, parts: list[Bitmap]) -> DataFrame:
    """(lang, phrase, n) for the phrases of ``size`` words in (lang, text), words joined by a space.

    ``parts[k]`` holds the frequent phrases of k + 1 words, for all sizes below ``size``; phrases
    with parts outside them are left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(parts)

    def rows(words: Words, tokens: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if not tokens:
            return
        tokens = np.concatenate(tokens)
        phrases, counts = _counted(words, tokens[tokens != EMPTY], size, shared.value)
        texts, langs = pa.array(words.words, pa.binary()), pa.array(words.langs, pa.string())
        for start in range(0, len(phrases), SENT_ROWS):
            some = phrases[start : start + SENT_ROWS]
            columns = [texts.take(pa.array(c)) for c in some.T]
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(some[:, 0])), pc.binary_join_element_wise(*columns, b" ").cast(pa.string()),
                 pa.array(counts[start : start + SENT_ROWS])],
                ["lang", "phrase", "n"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tokens, held = Words(), [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found = ((text.as_py() or b"").translate(FOLD).replace(b"\n", b" \n ") + b" \n").split(b" ")
                tokens.append(np.fromiter(map(words.of(lang).__getitem__, found), np.int64, len(found)))
                held += len(found)
                if held > KEPT_TOKENS or len(words.words) > KEPT_WORDS or words.bytes > KEPT_BYTES:
                    yield from rows(words, tokens)
                    words, tokens, held = Words(), [], 0
        yield from rows(words, tokens)

    found = texts.mapInArrow(count, "lang string, phrase string, n bigint")
    if size > 1:  # few occur again in the same task, so adding up once more before the shuffle would not pay
        found = found.repartition("lang", "phrase")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n, size) of all phrases of up to ``longest`` words that occur ``least`` times, and (lang, n) of all words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = written_once(phrase_counts(texts, 1, []), "words")
    phrases = words.where(F.col("n") >= least).withColumn("size", F.lit(1))
    parts: list[Bitmap] = []
    for size in range(2, longest + 1):
        parts.append(frequent_bitmap(phrases.where(F.col("size") == size - 1)))
        found = phrase_counts(texts, size, parts).where(F.col("n") >= least).withColumn("size", F.lit(size))
        phrases = phrases.union(written_once(found, "phrases"))
    return phrases, words.groupBy("lang").agg(F.sum("n").alias("n"))


def _with_count(phrases: DataFrame, part: str, name: str, counts: DataFrame, common: DataFrame) -> DataFrame:
    """Adds the count of the phrase in column ``part``.

    Common phrases are looked up in a broadcast table.  Their rows then take part in the join with
    all others under keys of their own, so that no key is hot.
    """
    looked_up = common.select("lang", F.col("phrase").alias(part), F.col("n").alias("common_n"))
    phrases = phrases.join(F.broadcast(looked_up), ["lang", part], "left")
    own_key = F.concat(F.lit("\n"), "phrase")  # no phrase holds a line end
    key = F.when(F.col("common_n").isNull(), F.col(part)).otherwise(own_key)
    joined = phrases.withColumn("key", key).join(
        counts.select("lang", F.col("phrase").alias("key"), F.col("n").alias("other_n")), ["lang", "key"], "left"
    )
    return joined.withColumn(name, F.coalesce("common_n", "other_n")).drop("key", "common_n", "other_n")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, shown: int = SHOWN) -> DataFrame:
    """The ``shown`` highest scoring phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs a times is cut in two parts, which occur l and r times, where a * a / (l * r)
    is lowest; the score is that share in millionths.  A phrase goes if a longer one holds half its
    occurrences or more.  n counts the language's words.  Documents without a language are one of their
    own, ``und``; NULL texts are empty.
    """
    counts, totals = frequent_phrases(docs, longest, least)
    all_words = totals.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") >= max(least, all_words * COMMON_SHARE))
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": part(1, F.col("k")), "rest": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = _with_count(cuts, side, name, counts, common)
    exact = {c: f"cast({c} as decimal(15,0))" for c in ("n", "l", "r")}  # products have up to 38 digits
    score = F.expr("{n} * {n} * cast(1000000 as decimal(7,0)) div ({l} * {r})".format(**exact))
    scored = cuts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    )

    inner = phrases.where("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inside = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED * F.col("a"))
    )

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= shown)
    return best.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in the stored documents."""
    return collocations(read(spark, tables_dir, "documents"))
