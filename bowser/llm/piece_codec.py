"""SentencePiece encoding that knows where each piece came from, and decoding.

A text is normalised by the vocabulary's own compiled character map: at each place the
longest entry that matches is replaced.  The place of every character left is recorded, so each
piece of the normalised text leads back to the bytes of the original that it stands for.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from bowser.llm.text import read

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
PART = 200_000  # characters encoded at a time
SENT_PIECES = 500_000  # by a task at a time, or one document's


def read_character_map(data: bytes) -> dict[str, str]:
    """The replacements held in a compiled character map.

    The map is the size of a trie in bytes, the trie as a double array of 32-bit cells, and the
    replacements, each ended by a zero byte.  A cell holds a label in its lowest byte, bit 8 if a
    key ends there, and in the bits from 10 the distance to its children, times 256 if bit 9 is set.
    The cell of a key's end holds the place of its replacement.
    """
    if not data:
        return {}
    size = int.from_bytes(data[:4], "little")
    trie, texts = np.frombuffer(data[4 : 4 + size], "<u4").astype(np.int64), data[4 + size :]

    def children(at: np.ndarray) -> np.ndarray:
        cell = trie[at]
        return at ^ ((cell >> 10) << ((cell & 512) >> 6))

    found: dict[str, str] = {}
    base, keys = children(np.zeros(1, np.int64)), [b""]
    labels = np.arange(1, 256)
    while len(base):  # one byte of all keys at a time
        cells = base[:, None] ^ labels
        inside = cells < len(trie)
        row, label = np.nonzero(inside & (trie[np.where(inside, cells, 0)] & 0x800000FF == labels))
        at = cells[row, label]
        keys = [keys[r] + bytes([b]) for r, b in zip(row.tolist(), labels[label].tolist())]
        base = children(at)
        for i in np.flatnonzero(trie[at] & 256).tolist():
            start = int(trie[base[i]]) & 0x7FFFFFFF
            found[keys[i].decode()] = texts[start : texts.index(b"\0", start)].decode()
    return found


class Normaliser:
    """A vocabulary's rewriting of texts, with the place that each character came from."""

    def __init__(self, character_map: dict[str, str], start_mark: bool, single_spaces: bool):
        self.map, self.start_mark, self.single_spaces = character_map, start_mark, single_spaces
        self.longest = max(map(len, character_map), default=0)
        singles = "".join({re.escape(k) for k in character_map if len(k) == 1})
        firsts, seconds = ("".join({re.escape(k[i]) for k in character_map if len(k) > 1}) for i in (0, 1))
        ways = [f"[{firsts}][{seconds}]"] * bool(firsts) + [f"[{singles}]"] * bool(singles)
        self.candidates = re.compile("|".join(ways)) if ways else None

    def mapped(self, text: str) -> tuple[str, np.ndarray]:
        """``text`` after the character map, and the place of the entry behind each character."""
        parts: list[str] = []
        places: list[np.ndarray] = []
        at = copied = 0
        while self.candidates and (hit := self.candidates.search(text, at)):
            at = hit.start()
            for end in range(min(len(text), at + self.longest), at, -1):
                if (new := self.map.get(text[at:end])) is not None:
                    parts += [text[copied:at], new]
                    places += [np.arange(copied, at), np.full(len(new), at)]
                    at = copied = end
                    break
            else:
                at += 1
        if not copied:
            return text, np.arange(len(text))
        return "".join([*parts, text[copied:]]), np.concatenate([*places, np.arange(copied, len(text))])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and where in ``text`` each of its characters begins, with the end of the last."""
        new, places = self.mapped(text)
        end = len(text)
        if self.single_spaces:
            space = np.frombuffer(new.encode("utf-32-le"), "<u4") == ord(" ")
            length = len(new.rstrip(" " + SPACE))
            used = np.flatnonzero((~space | ~np.append(True, space[:-1]))[:length])
            if len(used) and used[-1] + 1 < len(new):
                end = places[used[-1] + 1]
            new, places = "".join(map(new.__getitem__, used)), places[used]
        if not new:
            return "", np.zeros(1, np.int64)
        if self.start_mark:
            new, places = " " + new, np.append(places[0], places)
        return new.replace(" ", SPACE), np.append(places, end)


class PieceCodec:
    """Encodes with a vocabulary file."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.normalise = Normaliser(
            read_character_map(rules.precompiled_charsmap), rules.add_dummy_prefix, rules.remove_extra_whitespaces
        )
        self.end_id = spec.trainer_spec.eos_id
        rules.Clear()
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces = "identity", False, False
        self.library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        pieces = [p.piece for p in spec.pieces]
        self.lengths = np.array([len(p) for p in pieces])
        byte = [int(p[3:-1], 16) if self.library.is_byte(i) else -1 for i, p in enumerate(pieces)]
        self.is_byte, self.goes_on = np.array(byte) >= 0, np.array([b & 0xC0 == 0x80 and b >= 0 for b in byte])
        # Where no piece runs on into the next word, a text can be encoded in parts.
        by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.word_start = re.compile(f"(?<!{SPACE}){SPACE}") if by_word else None

    def pieces(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a normalised text and the number of its characters that each stands for."""
        ids = np.array(self.library.encode(text), np.int64)
        if (ids == self.library.unk_id()).any():
            return ids, np.array([end - start for start, end in self.library.encode_as_offset_mapping(text)["offsets"]])
        last_byte = ~np.append(self.goes_on[ids[1:]], False)
        return ids, np.where(self.is_byte[ids], last_byte, self.lengths[ids])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with an end id, and the bytes of ``text`` from which to which each stands; the end id stands for none.

        Of the byte pieces that make up one character, the last stands for all of it.
        """
        new, places = self.normalise(text)
        cuts = [0]
        while self.word_start and (start := self.word_start.search(new, cuts[-1] + PART)):
            cuts.append(start.start())
        parts = [self.pieces(new[a:b]) for a, b in zip(cuts, [*cuts[1:], len(new)])]
        ids, lengths = (np.concatenate(c) for c in zip(*parts))
        edges = places[np.append(0, np.cumsum(lengths))]
        if not text.isascii():
            data = np.frombuffer(text.encode(), np.uint8)
            edges = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[edges]
        return np.append(ids, self.end_id), np.append(edges[:-1], edges[-1]), np.append(edges[1:], edges[-1])


def encoded(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, starts, ends) of each document; the spans are in bytes of its text.

    NULL text is empty and gives the end id alone.  Repeated rows each give one.
    """
    model = _shared(docs.sparkSession, vocabulary_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for batch in batches:
            found, first, pieces = [], 0, 0
            for n, text in enumerate(batch["text"], 1):
                found.append([c.astype(np.int32) for c in codec.encode(text.as_py() or "")])
                pieces += len(found[-1][0])
                if pieces >= SENT_PIECES or n == len(batch):
                    offsets = pa.array(np.append(0, np.cumsum([len(ids) for ids, _, _ in found])), pa.int32())
                    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(c))) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, n - first), *lists], ["doc_id", "ids", "starts", "ends"])
                    found, first, pieces = [], n, 0

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(encode, f"doc_id {id_type}, ids array<int>, starts array<int>, ends array<int>")


def decoder(spark: SparkSession, vocabulary_path: str):
    """A function from a column of ids to their text; NULL gives an empty one."""
    model = _shared(spark, vocabulary_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for ids in batches:
            yield pa.array((processor.decode(i.as_py() or []) for i in ids), pa.string())

    return decode


def _shared(spark: SparkSession, path: str):
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def codec_report(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text they decode to."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return encoded(read(spark, tables_dir, "documents"), path).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), digest(F.array_join("ids", " ")).alias("ids_sha256"),
        digest(decoder(spark, path)("ids")).alias("decoded_sha256"),
    )
