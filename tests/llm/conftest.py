"""Documents that the tests of the corpus operators share."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, hits string, digest string, fp int, bits int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a table of documents from (doc_id, text) pairs, with columns named like the operators' own."""

    def make(pairs):
        rows = [(i, t, "en" if i else None, None, None if t is None else len(t), "x", None, 1, None) for i, t in pairs]
        return spark.createDataFrame(rows, DOCUMENT)

    return make


@pytest.fixture(scope="session")
def odd_pairs():
    """Invented texts: NULL, empty, blank, copies, repeated rows, a very long text and letters beyond ASCII."""
    rng = random.Random(5)
    words = "Alpha beta GAMMA délta épsilon ζήτα 7 theta,iota kappa-lambda mu".split()
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    pairs = [(i, t) for i, t in enumerate(prose, 10)]
    pairs += [(1, None), (2, ""), (3, " \t\n\r"), (4, "\n\n"), (5, prose[0]), (6, prose[0].replace(" ", "\n ")), (7, prose[1])]
    pairs += [(7, prose[1]), (8, " ".join(rng.choices(words, k=50_000))), (9, "word"), (100, "ÀB cd ef")]
    return pairs
