"""Language-model scores from word classes.

A class model predicts the class of the next word from the class before it, and the
word from its class.  Classes come from exchange clustering: each word moves to the
class where the corpus becomes most likely, until little changes.  The most frequent words
move one by one, all others at first together with the words that end alike, so the table
of neighbours has a fixed largest size however large the corpus.  Then every other word goes
to the class that the classes beside it speak for; only words too rare to judge stay with
their ending.

Every word of the corpus is counted.  Words frequent enough to fit a bounded table are
looked up in the tasks, and the counts and classes of all others are joined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bowser.llm.text import learned_from, read, spaced_words
from bowser.session import ensure_checkpoint_dir

CLASSES = 64
ROUNDS = 8
#: Words with at least this share of all tokens move on their own: 2,000 at most.
OWN_SHARE = 5e-4
ENDINGS = 1_024
JUDGED = 5  # occurrences from which a word's neighbours decide its class
#: Words with at least this share are looked up in the tasks: 2,000,000 at most.
TABLE_SHARE = 5e-7
KEPT_WORDS = 300_000  # by a task at a time
END = b""  # no word is empty, so this marks the end of a text
UNSEEN = CLASSES  # added to the class of a word not seen in training


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, with the end of each text counted as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"]
            )

        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(spaced_words(text.as_py() or b""))
                counts[END] += 1
                if len(counts) > KEPT_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Units(dict):
    """The clustering unit of each word: its own, or that of its ending."""

    def __init__(self, own: list[bytes]):
        super().__init__({w: i for i, w in enumerate(own)})
        self.own = len(own)

    def of(self, word: bytes) -> int:
        found = self.get(word)
        return self.own + zlib.crc32(word[-3:]) % ENDINGS if found is None else found


class Kept(dict):
    """Remembers a function of words, a bounded number at a time."""

    def __init__(self, function: Callable[[bytes], int]):
        self.function = function

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = value = self.function(word)
        return value


def neighbour_counts(docs: DataFrame, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(unit, next unit, count) over all texts, each between two ends."""
    size = units.own + ENDINGS
    shared = docs.sparkSession.sparkContext.broadcast(units)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = Kept(shared.value.of)
        for batch in batches:
            ids = [np.zeros(1, np.int32)]
            for text in batch["text"]:
                tokens = [*spaced_words(text.as_py() or b""), END]
                ids.append(np.fromiter(map(unit.__getitem__, tokens), np.int32, len(tokens)))
            ids = np.concatenate(ids)
            pairs, n = np.unique(ids[:-1] * np.int64(size) + ids[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    table = texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, n = table["pair"].to_numpy(), table["n"].to_numpy()
    return pairs // size, pairs % size, n.astype(float)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_classes(before: np.ndarray, after: np.ndarray, n: np.ndarray, size: int, classes: int = CLASSES) -> np.ndarray:
    """The class of each unit, by moving one at a time to where the likelihood of the classes' sequence is highest.

    Unit 0, the end of a text, keeps class 0 for itself.
    """
    weight = np.bincount(after, n, size)
    order = np.argsort(-weight, kind="stable")
    order = order[order != 0]
    own = np.zeros(size, np.int64)
    own[order] = 1 + np.arange(size - 1) % (classes - 1)

    def by_unit(keys: np.ndarray, others: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        at = np.argsort(keys, kind="stable")
        cuts = np.searchsorted(keys[at], np.arange(1, size))
        return list(zip(np.split(others[at], cuts), np.split(n[at], cuts)))

    following, preceding = by_unit(before, after), by_unit(after, before)
    pairs = np.bincount(own[before] * classes + own[after], n, classes * classes).reshape(classes, classes)
    totals = np.bincount(own[after], n, classes)
    for _ in range(ROUNDS):
        moved = 0
        for u in order[weight[order] > 0]:
            a, (units, counts) = own[u], following[u]
            same = counts[units == u].sum()
            right = np.bincount(own[units], counts, classes)
            units, counts = preceding[u]
            left = np.bincount(own[units], counts, classes)
            right[a] -= same
            left[a] -= same
            pairs[a] -= right
            pairs[:, a] -= left
            pairs[a, a] -= same
            totals[a] -= weight[u]
            now = _xlogx(pairs)
            gain = (_xlogx(pairs + right) - now).sum(axis=1) + (_xlogx(pairs + left[:, None]) - now).sum(axis=0)
            own_now = np.diag(pairs)
            gain -= _xlogx(own_now + right) + _xlogx(own_now + left) - 2 * _xlogx(own_now)
            gain += _xlogx(own_now + right + left + same) - _xlogx(own_now)
            gain -= 2 * (_xlogx(totals + weight[u]) - _xlogx(totals))
            gain[0] = -np.inf
            b = int(gain.argmax())
            own[u] = b
            pairs[b] += right
            pairs[:, b] += left
            pairs[b, b] += same
            totals[b] += weight[u]
            moved += a != b
        if moved < size // 200:
            break
    return own


def _binaries(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``data`` cut at ``starts``, each part as bytes."""
    offsets = np.append(starts, len(data)).astype(np.int32) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


class Numbers(dict):
    """Numbers words in the order they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def context_classes(docs: DataFrame, units: Units, classes: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """(key, class) of each word that is no unit of its own and occurs ``JUDGED`` times or more.

    It is the class in which the classes before and after the word are most likely, given the
    counts ``pairs`` of class and next class.
    """
    shared = docs.sparkSession.sparkContext.broadcast((units, classes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, classes = shared.value
        for batch in batches:
            number = Numbers({END: 0})
            ids = [np.zeros(1, np.int64)]
            for text in batch["text"]:
                tokens = [*spaced_words(text.as_py() or b""), END]
                ids.append(np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens)))
            ids, words = np.concatenate(ids), list(number)
            path = classes[np.fromiter(map(units.of, words), np.int64, len(words))][ids]
            at = np.flatnonzero(np.fromiter((w not in units for w in words), bool, len(words))[ids])
            sides = [ids[at] * 2 * CLASSES + path[at - 1], ids[at] * 2 * CLASSES + CLASSES + path[at + 1]]
            seen, n = np.unique(np.concatenate(sides), return_counts=True)
            own, first = np.unique(seen // (2 * CLASSES), return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_keys([words[i] for i in own])), _binaries((seen % (2 * CLASSES)).astype(np.uint8), first),
                 _binaries(n.astype(np.uint32), first)],
                ["key", "beside", "n"],
            )

    totals = pairs.sum(axis=0)
    share = (totals + 1) / (totals.sum() + CLASSES)
    fit = np.concatenate([np.log((x + CLASSES * share[:, None]) / (totals + CLASSES)) for x in (pairs, pairs.T)])
    fit[:, 0] = -np.inf  # the end of a text keeps its class for itself

    def placed(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        judged = counts[:, :CLASSES].sum(axis=1) >= JUDGED
        best = 1 + (counts[judged] @ fit[:, 1:]).argmax(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(keys[judged]), pa.array(best.astype(np.int32))], ["key", "class"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A word's rows come one after another, so only its counts are held, however many rows it has."""
        last, held = np.zeros(0, np.int64), np.zeros((0, 2 * CLASSES))
        for batch in batches:
            if not len(batch):
                continue
            keys = np.append(last, batch["key"].to_numpy())
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            word = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))[len(last) :]
            beside = batch["beside"].to_pylist()
            at = np.repeat(word, [len(x) for x in beside]) * 2 * CLASSES + np.frombuffer(b"".join(beside), np.uint8)
            n = np.frombuffer(b"".join(batch["n"].to_pylist()), np.uint32)
            counts = np.bincount(at, n, len(first) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            counts[: len(last)] += held
            yield placed(keys[first[:-1]], counts[:-1])
            last, held = keys[-1:], counts[-1:]
        yield placed(last, held)

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    contexts = texts.mapInArrow(count, "key bigint, beside binary, n binary")
    return contexts.repartition("key").sortWithinPartitions("key").mapInArrow(place, "key bigint, class int")


@dataclass
class Words:
    """What is known of words: their classes, and the counts that their probabilities come from."""

    units: Units  # with an entry for each word of the table
    classes: np.ndarray  # of each unit
    class_types: np.ndarray  # words of each class
    discount: float
    table: dict[bytes, int]  # counts of frequent words
    tokens: int
    types: int

    def base(self, count: float | np.ndarray) -> float | np.ndarray:
        return np.log10((count + 0.1) / (self.tokens + 0.1 * (self.types + 1)))


@dataclass
class ClassModel(Words):
    """Words with the transitions between their classes."""

    step: np.ndarray  # log10 of class given the class before
    size: np.ndarray  # tokens of each class
    unseen: np.ndarray  # log10 of a word not seen in training, given its class


def learn_words(docs: DataFrame) -> tuple[Words, DataFrame]:
    """Classes and counts of words; those outside the table as (key, n, class), ``key`` being the XXH64 of the word."""
    counts = word_counts(docs).checkpoint()
    stats = counts.agg(F.sum("n"), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    tokens, types, once, twice = (int(x or 0) for x in stats)
    frequent = counts.where((F.col("n") >= max(2, tokens * OWN_SHARE)) & (F.col("word") != F.lit(END))).toArrow().to_pylist()
    own = [r["word"] for r in sorted(frequent, key=lambda r: (-r["n"], r["word"]))]
    units = Units([END, *own])
    size = units.own + ENDINGS
    before, after, n = neighbour_counts(docs, units)
    classes = exchange_classes(before, after, n, size)
    pairs = np.bincount(classes[before] * CLASSES + classes[after], n, CLASSES**2).reshape(CLASSES, CLASSES)

    shared = docs.sparkSession.sparkContext.broadcast((units, classes))

    @F.arrow_udf("struct<key: bigint, class: int>")
    def first_class(words: pa.Array) -> pa.Array:
        (units, classes), words = shared.value, words.to_pylist()
        own = np.fromiter((classes[units.of(w)] for w in words), np.int32, len(words))
        return pa.StructArray.from_arrays([pa.array(_keys(words)), pa.array(own)], ["key", "class"])

    placed = context_classes(docs, units, classes, pairs).withColumnRenamed("class", "placed")
    known = counts.withColumn("first", first_class("word")).select("word", "n", "first.key", "first.class")
    known = known.join(placed, "key", "left").select("word", "key", "n", F.coalesce("placed", "class").alias("class")).checkpoint()

    class_types = np.zeros(CLASSES)
    for r in known.groupBy("class").count().collect():  # at most one row per class
        class_types[r["class"]] = r["count"]
    classes[np.bincount(after, n, size) == 0] = class_types.argmax()  # endings never seen behave like those of most rare words

    in_table = F.col("n") >= max(2, tokens * TABLE_SHARE)
    table = known.where(in_table).select("word", "n", "class").toArrow()
    words = table["word"].to_pylist()
    all_units = Units([END, *own])
    all_units.update((w, size + c) for w, c in zip(words, table["class"].to_pylist()) if w not in units)
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    return Words(
        all_units, np.append(classes, np.arange(CLASSES)), class_types, discount, dict(zip(words, table["n"].to_pylist())),
        tokens, types,
    ), known.where(~in_table).select("key", "n", "class")


def _keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def class_paths(docs: DataFrame, words: Words, rare: DataFrame) -> DataFrame:
    """(doc_id, path, base, emitted) for each document: the class of each word as a byte, and two sums over its words.

    ``base`` adds up the words' probabilities by frequency alone, ``emitted`` their discounted counts, both
    as log10.  NULL text is an end alone.  Each document gives a row for itself and one for each word outside
    the table, which brings the word's count and class to its places in the path.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        number = {w: i for i, w in enumerate(m.table)}
        n = np.fromiter(m.table.values(), float, len(number))
        own = np.fromiter((m.classes[m.units.of(w)] for w in number), np.int64, len(number))
        # After the table's words comes one entry for each class, for all other words that start in it.
        classes = np.concatenate([own, UNSEEN + np.arange(CLASSES)]).astype(np.uint8)
        base = np.concatenate([m.base(n), np.full(CLASSES, m.base(0))])
        emitted = np.concatenate([np.log10(n - m.discount), np.zeros(CLASSES)])
        entry = Kept(lambda w: number[w] if w in number else len(number) + int(m.classes[m.units.of(w)]))
        for batch in batches:
            if not len(batch):
                continue
            ids, others = [], []
            for text in batch["text"]:
                tokens = [*spaced_words(text.as_py() or b""), END]
                ids.append(np.fromiter(map(entry.__getitem__, tokens), np.int64, len(tokens)))
                others += [tokens[j] for j in np.flatnonzero(ids[-1] >= len(number))]
            lengths = np.array([len(x) for x in ids])
            starts, ids = np.cumsum(lengths) - lengths, np.concatenate(ids)
            rows = batch["row"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(rows * 0x9E3779B97F4A7), _binaries(classes[ids], starts),
                 pa.nulls(len(batch), pa.binary()), pa.array(np.add.reduceat(base[ids], starts)),
                 pa.array(np.add.reduceat(emitted[ids], starts))],
                names,
            )
            at = np.flatnonzero(ids >= len(number))
            doc, keys = np.repeat(np.arange(len(batch)), lengths)[at], _keys(others)
            order = np.lexsort((keys, doc))
            at, doc, keys = (at - starts[doc])[order].astype(np.int32), doc[order], keys[order]
            first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (keys[1:] != keys[:-1]))[: len(at)])
            doc, zeros = pa.array(doc[first]), pa.array(np.zeros(len(first)))
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(doc), batch["doc_id"].take(doc), pa.array(keys[first]), pa.nulls(len(first), pa.binary()),
                 _binaries(at, first), zeros, zeros],
                names,
            )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch["path"]).to_numpy()
            starts = np.cumsum(lengths) - lengths
            path = np.frombuffer(b"".join(batch["path"].to_pylist()), np.uint8).copy()
            found = batch["found"].flatten()
            places = found.field("at").to_pylist()
            times = np.array([len(x) // 4 for x in places], np.int64)
            start = np.repeat(np.repeat(starts, batch["found"].value_lengths().to_numpy()), times)
            path[start + np.frombuffer(b"".join(places), np.int32)] = np.repeat(found.field("class").to_numpy(), times)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], _binaries(path, starts), batch["base"], batch["emitted"]], ["doc_id", "path", "base", "emitted"]
            )

    names = ["row", "doc_id", "key", "path", "at", "base", "emitted"]
    source = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    parts = source.mapInArrow(
        scan, f"row bigint, doc_id {id_type}, key bigint, path binary, at binary, base double, emitted double"
    )
    n, times, seen = F.col("n"), F.octet_length("at") / 4, F.col("at").isNotNull() & F.col("n").isNotNull()
    more = F.log10((n + 0.1) / 0.1)  # than a word never seen
    return parts.join(rare, "key", "left").where(F.col("path").isNotNull() | seen).groupBy("row", "doc_id").agg(
        F.max("path").alias("path"),
        F.sum(F.when(seen, times * more).otherwise(F.col("base"))).alias("base"),
        F.sum(F.when(seen, times * F.log10(n - words.discount)).otherwise(F.col("emitted"))).alias("emitted"),
        F.collect_list(F.when(seen, F.struct("at", "class"))).alias("found"),
    ).select("doc_id", "path", "base", "emitted", "found").mapInArrow(
        fill, f"doc_id {id_type}, path binary, base double, emitted double"
    )


def learn_steps(paths: DataFrame, words: Words) -> ClassModel:
    """The model whose transitions are those of the paths."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES**2, np.int64)
        for batch in batches:
            path = np.frombuffer(b"".join([b"\0", *batch["path"].to_pylist()]), np.uint8).astype(np.int64) % CLASSES
            pairs += np.bincount(path[:-1] * CLASSES + path[1:], minlength=CLASSES**2)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], ["pair", "n"])

    table = paths.select("path").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.bincount(table["pair"].to_numpy(), table["n"].to_numpy(), CLASSES**2).reshape(CLASSES, CLASSES)
    size = pairs.sum(axis=0)
    share = (size + 1) / (size.sum() + CLASSES)
    step = np.log10((pairs + CLASSES * share) / (pairs.sum(axis=1, keepdims=True) + CLASSES))
    unseen = np.log10(np.maximum(words.discount * words.class_types, words.discount) / np.maximum(size, 1))
    return ClassModel(**vars(words), step=step, size=np.maximum(size, 1), unseen=unseen)


def path_scores(paths: DataFrame, model: ClassModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for each document, also for those that share an id or have none."""
    step, of_word = model.step, np.concatenate([-np.log10(model.size), model.unseen])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            paths = batch["path"].to_pylist()
            lengths = np.array([len(p) for p in paths])
            starts = np.cumsum(lengths) - lengths
            path = np.frombuffer(b"".join(paths), np.uint8)
            own = path % CLASSES
            score = of_word[path] + step[np.append(0, own[:-1]), own]  # each path ends in class 0, where the next begins
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths), pa.array(np.add.reduceat((path < UNSEEN).astype(np.int64), starts)),
                 batch["base"], pa.array(np.add.reduceat(score, starts) + batch["emitted"].to_numpy())],
                ["doc_id", *sums],
            )

    sums = ["n_tokens", "n_known", "base_score", "score"]
    id_type = paths.schema["doc_id"].dataType.simpleString()
    return paths.mapInArrow(add_up, f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double")


def train(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model, and (key, n, class) of the words outside its table."""
    words, rare = learn_words(docs)
    return learn_steps(class_paths(docs, words, rare), words), rare


def score(docs: DataFrame, model: ClassModel, rare: DataFrame) -> DataFrame:
    """The scores of documents that the model need not have seen."""
    return path_scores(class_paths(docs, model, rare), model)


def class_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of every document under the class model and under word frequencies alone."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    ensure_checkpoint_dir(spark)
    learned = learned_from("doc_id", 10, 0)
    words, rare = learn_words(docs.where(learned))
    paths = class_paths(docs, words, rare).checkpoint()
    model = learn_steps(paths.where(learned), words)
    return path_scores(paths, model).select(
        "doc_id", (~learned).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
