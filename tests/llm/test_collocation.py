"""Phrases against a count of every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from bowser.llm import collocation
from bowser.llm.collocation import collocation_report, collocations, count_pairs


def every_phrase(rows, longest=3, least=10, shown=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", folded):
            words = [w for w in re.split("[ \t]", piece) if w]
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + size] for p, a in phrases.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
            if 100 * a >= 50 * phrases[p[i : i + size]]
        }
        scored = []
        for p in phrases.keys() - inside:
            a = n[p]
            score, _, l, r = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:shown], 1):
            result.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(result)


def test_report_equals_every_phrase(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, collocation_report(spark, odd_dir).collect())) == every_phrase(docs)


@pytest.mark.parametrize("longest", [2, 4])
def test_phrases_of_other_lengths(spark, make_docs, odd_pairs, longest, monkeypatch):
    """Odd texts, counted in small lots, with ties and a top that cuts phrases off."""
    monkeypatch.setattr(collocation, "KEPT_WORDS", 20)
    docs = make_docs(odd_pairs + [(i, "A b\tc d. a B,c  d a b c d") for i in range(200, 230)]).repartition(3)
    found = collocations(docs, longest=longest, least=5, shown=40)
    assert sorted(map(tuple, found.collect())) == every_phrase(docs.select("lang", "text").collect(), longest, 5, 40)


def test_empty_tables(spark, make_docs):
    assert collocations(make_docs([])).collect() == []
    assert collocations(make_docs([(1, None), (2, " .\n")])).collect() == []


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(2)
    left, right = (np.minimum(rng.zipf(1.2, 300_000) - 1, 50_000) for _ in range(2))
    expected = Counter(zip(left.tolist(), right.tolist()))
    assert Counter({(a, b): n for a, b, n in zip(*(c.tolist() for c in count_pairs(left, right)))}) == expected
