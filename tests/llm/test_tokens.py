"""Token counts and packing, against the tokenizer libraries and by round trip."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from bowser.llm.packing import RANKS, SEQUENCE, pack, packing_plan, packing_report, token_pieces
from bowser.llm.token_count import VOCABULARY, PieceCounter, document_token_counts, read_vocabulary, token_counter


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def unigram(pieces, byte_values=()):
    vocab = [("<unk>", 0.0), *pieces, *[(f"<0x{b:02X}>", -99.0) for b in byte_values]]
    return Tokenizer(models.Unigram(vocab, 0, bool(byte_values)))


@pytest.mark.parametrize("by_bytes", [False, True])
def test_counts_equal_the_library_with_ties(by_bytes):
    rng = random.Random(by_bytes)
    for _ in range(40):
        letters = "abcdé"
        pieces = {"".join(rng.choices(letters, k=rng.randint(1, 4))): -float(rng.randint(1, 4)) for _ in range(12)}
        byte_values = range(256) if by_bytes else ()
        counter = PieceCounter(list(pieces.items()), set(byte_values))
        library = unigram(pieces.items(), byte_values)
        for _ in range(60):
            text = "".join(rng.choices(letters + "xЖ", k=rng.randint(1, 14)))
            assert counter.count(text) == len(library.encode(text).ids), (pieces, text)


def test_counts_of_documents(spark, make_docs, odd_pairs, sf_small, folder):
    pieces, own_bytes = read_vocabulary(os.path.join(folder, VOCABULARY))
    library = unigram(pieces, sorted(own_bytes))
    count = token_counter(spark, os.path.join(folder, VOCABULARY))
    for r in make_docs(odd_pairs).select("doc_id", "text", count(F.col("text")).alias("n")).collect():
        words = Counter((r.text or "").encode().split())
        assert r.n == sum(k * len(library.encode("▁" + w.decode()).ids) for w, k in words.items()), r.doc_id
    assert document_token_counts(spark, sf_small).count() == spark.read.parquet(f"{sf_small}/documents.parquet").count()


def check_places(rows):
    filled = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in filled.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= SEQUENCE
    return len(filled)


def test_packed_ids_are_the_documents(spark, sf_mid, folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    pieces = {}
    rows = packing_report(spark, sf_mid).collect()
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted(pieces[i])
        assert [p[0] for p in own] == list(range(-(-len(ids) // SEQUENCE)))
        assert sum(p[2] for p in own) == len(ids)
        for _, start, length, crc in own:
            assert crc == zlib.crc32(ids[start : start + length].tobytes())
    sequences, least = check_places(rows), -(-sum(r.length for r in rows) // SEQUENCE)
    assert sequences <= least * 1.01 + 1


def test_odd_texts_round_trip(spark, make_docs, odd_pairs, folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pairs = odd_pairs + [(None, "a  b    \n\n c  "), (501, "<|endoftext|> it's  \t x"), (502, "\u0000́ ٣४ 𝟛")]
    pieces = token_pieces(make_docs(pairs), os.path.join(folder, RANKS), with_ids=True)
    packed = pack(pieces).collect()
    check_places(packed)
    joined = Counter()
    for i, text in set(pairs):
        joined[i, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) + (2,)] += pairs.count((i, text))
    own, parts = Counter(), sorted(packed, key=lambda r: (str(r.doc_id), r.start))
    assert sum(len(r.ids) for r in packed) == sum(len(ids) * n for (_, ids), n in joined.items())
    for r in parts:
        own[r.doc_id] += r.length
    for (i, ids), n in joined.items():
        got = [r for r in parts if r.doc_id == i]
        for k in range(n):
            assert sum((list(r.ids) for r in got[k::n]), []) == list(ids)
    assert pack(token_pieces(make_docs([]), os.path.join(folder, RANKS))).count() == 0


def best_fit(histogram):
    """Sequences that best fit needs, placing one piece at a time from the longest down."""
    free = [0] * len(histogram)
    for length in range(len(histogram) - 1, 0, -1):
        for _ in range(histogram[length]):
            room = next((r for r in range(length, len(free)) if free[r]), len(free) - 1)
            free[room] -= free[room] > 0
            free[room - length] += 1
    return sum(free)


@pytest.mark.parametrize("kind", ["uniform", "long", "half", "one", "empty"])
def test_plan_places_each_piece_once(kind):
    rng = np.random.default_rng(1)
    size = 128
    histogram = np.zeros(size + 1, np.int64)
    if kind == "uniform":
        histogram[1:] = rng.integers(0, 500, size)
    elif kind == "long":
        histogram[70:] = 100
    elif kind == "half":
        histogram[64] = 1001
    elif kind == "one":
        histogram[3] = 1
    plan = packing_plan(histogram)
    placed, room = np.zeros(size + 1, np.int64), {}
    for length, rank, number, sequence, offset in plan.tolist():
        assert rank == placed[length]
        placed[length] += number
        for s in range(sequence, sequence + number):
            room.setdefault(s, []).append((offset, length))
    assert (placed == histogram).all()
    for own in room.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= size
    assert len(room) <= 1.005 * best_fit(histogram)
