"""Benchmark passages found by comparing every window in plain Python."""

from __future__ import annotations

import re

import pytest

from bowser.llm.decontamination import benchmark_hits, decontaminate


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        theirs = words(item)
        n = min(window, len(theirs))
        wanted = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in wanted:
                hit |= set(range(i, i + n))
                found |= {name} - {None}
    return len(own), sorted(hit), sorted(found)


@pytest.fixture(scope="module")
def items(odd_pairs):
    long = dict(odd_pairs)
    return [
        ("b", long[12]), ("a", long[8][500:900]), ("short", "ΖΉΤΑ?"), ("one", "7 Theta"), ("none", "..."), ("null", None),
        (None, long[20]), ("a", long[30]),
    ]


@pytest.mark.parametrize("block_bytes", [16 << 20, 300])
def test_hits_equal_brute_force(spark, make_docs, odd_pairs, items, block_bytes):
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = benchmark_hits(make_docs(odd_pairs), benchmark, "found", window=4, block_bytes=block_bytes)
    assert found.columns[:-1] == make_docs([]).columns
    rows = found.select("doc_id", "text", "found.*").collect()
    assert len(rows) == len(odd_pairs)
    for r in rows:
        assert (r.n_words, r.hits, r["items"]) == expected(r.text, items, 4), r.doc_id


def test_documents_or_passages_go(spark, make_docs):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = make_docs([(1, f"Before, {passage}! After."), (2, "clean"), (3, None), (4, passage.upper())])
    benchmark = spark.createDataFrame([("x", passage)], "item_id string, text string")
    assert {r.doc_id for r in decontaminate(docs, benchmark).collect()} == {2, 3}
    spans = decontaminate(docs, benchmark, remove="spans")
    assert spans.columns == docs.columns
    assert {r.doc_id: r.text for r in spans.collect()} == {1: "Before, ! After.", 2: "clean", 3: None, 4: ""}


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate(make_docs([(1, "a"), (2, None)]), none).count() == 2
    assert decontaminate(make_docs([]), none).count() == 0
