from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from leadlens.llm import phrases
from leadlens.llm.phrases import collocations, frequent_prefixes, phrase_collocations


def plain(rows, least=10, top=2000) -> list[tuple]:
    """Counts every phrase of every piece."""
    counts, out = {}, []
    for text, lang in rows:
        seen = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            seen.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, seen in counts.items():
        n, found = sum(c for p, c in seen.items() if len(p) == 1), []
        longer = Counter()
        for p, a in seen.items():
            if len(p) == 3 and a >= least:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        for p, a in seen.items():
            if len(p) < 2 or a < least or 100 * longer[p] >= 50 * a:
                continue
            cuts = [(10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.mark.parametrize("hot_count", [1, 40, 100_000])
def test_matches_plain_counts(spark, odd_docs, hot_count, monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET_SUFFIXES", 500)
    rng = np.random.default_rng(3)
    words = np.array(["a", "B", "of the", "new york city", "x.", "é", "c,d", "\n", "\tt\x1f", "!"])
    rows = [(" ".join(words[rng.zipf(1.5, 60) % 10]), ["en", "de", None][i % 3]) for i in range(200)] + [("new york " * 5000, "en"), (None, "en"), ("", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int")
    for top in (5, 2000):
        assert sorted(map(tuple, collocations(docs, top=top, hot_count=hot_count).collect())) == plain(rows, top=top)


def test_quicksort_counts_prefixes():
    rng = np.random.default_rng(5)
    words, counts = rng.integers(1, 9, (3, 4000)), rng.integers(1, 4, 4000)
    words[2, rng.random(4000) < 0.3] = 0
    expected = Counter()
    for column, n in zip(words.T.tolist(), counts.tolist()):
        for k in (1, 2, 3):
            if column[k - 1]:
                expected[tuple(column[:k] + [0] * (3 - k))] += n
    found, totals = frequent_prefixes(words, counts, 12)
    assert dict(zip(map(tuple, found.T.tolist()), totals.tolist())) == {p: n for p, n in expected.items() if n >= 12}
    assert frequent_prefixes(words[:, :0], counts[:0], 1)[1].size == 0


def test_source_and_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r["text"], r["lang"]) for r in docs.collect()]
    assert sorted(map(tuple, phrase_collocations(spark, sf0001).collect())) == plain(rows)
    assert collocations(docs.where("false")).count() == 0
