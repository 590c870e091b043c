"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character of
a word; dynamic programming keeps, per position, only the best score and the number
of pieces on the way there.  Of equally good ways the one whose last piece begins
earliest wins, as in the tokenizer libraries.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import log

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bowser.llm.text import read

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1_000_000


def read_vocabulary(path: str) -> tuple[list[tuple[str, float]], set[int]]:
    """Pieces with their scores, and the byte values that have a piece of their own.

    The file orders its pieces by merge rank and holds no probabilities.  By Zipf's
    law the piece of rank r has a probability near 1 / r, so its score is -log(r).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), -log(i + 1)) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    own_bytes = {int(model.id_to_piece(i)[3:-1], 16) for i in range(len(model)) if model.is_byte(i)}
    return pieces, own_bytes


class PieceCounter(dict):
    """Number of pieces per word, kept for words seen before."""

    def __init__(self, pieces: list[tuple[str, float]], own_bytes: set[int]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        if pieces:
            self.automaton.make_automaton()
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        self.own_bytes = own_bytes

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = n = self.count(WORD_START + word.decode())
        return n

    def count(self, text: str) -> int:
        """Pieces of the best segmentation; a character without a piece counts as its bytes, or one unknown."""
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        if len(self.automaton):
            for end, match in self.automaton.iter(text):  # longest first for each end
                ends[end].append(match)
        single = [any(size == 1 for size, _ in matches) for matches in ends]
        best, counts, unknown_at = [0.0], [0], [False]
        for i, matches in enumerate(ends):
            score, count, unknown = None, 0, False
            for size, own in matches:
                way = best[i + 1 - size] + own
                if score is None or way > score:
                    score, count = way, counts[i + 1 - size] + 1
            if not single[i]:
                way = best[i] + self.unknown
                if score is None or way > score:
                    score, unknown = way, True
                    own_bytes = text[i].encode()
                    if self.own_bytes.issuperset(own_bytes):
                        count = counts[i] + len(own_bytes)
                    else:  # neighbouring unknown characters are one token
                        count = counts[i] + (not unknown_at[i])
            best.append(score)
            counts.append(count)
            unknown_at.append(unknown)
        return counts[-1]


def token_counter(spark: SparkSession, vocabulary_path: str):
    """A function from a text column to its number of tokens.

    Words stand between ASCII white space, which itself makes no tokens; each begins
    with the word-start mark.  NULL and blank texts have none.  The vocabulary is read
    here, once, and sent to the tasks.
    """
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = PieceCounter(*shared.value)
        for texts in batches:
            yield pa.array([sum(map(pieces.__getitem__, (t.as_py() or b"").split())) for t in texts], pa.int64())

    def counted(text: Column) -> Column:
        return count(text.cast("binary"))

    return counted


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """The number of tokens of every document."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read(spark, tables_dir, "documents")
    return docs.select("doc_id", token_counter(spark, path)(F.col("text")).alias("n_tokens"))
