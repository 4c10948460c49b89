from __future__ import annotations

import re
from collections import Counter

from leadlens.llm import quality


def expected(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), failed)


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def check(docs):
    rows = quality.measure(docs).select("text", *COLUMNS, "kept").collect()
    for r in rows:
        assert tuple(r[c] for c in COLUMNS) == expected(r["text"]), r["text"]
        assert not (r["base_failed"] and r["kept"])
    return rows


def test_counts_match_a_plain_count(spark, odd_docs, sf0001):
    assert len(check(odd_docs)) == odd_docs.count()
    check(spark.read.parquet(f"{sf0001}/documents.parquet"))


def test_overlapping_windows_count_each_word_once(spark):
    texts = ["a b c d e x a b c d e y z q r s", "a " * 12, "a b c d e f g h i j a b c d e f g h i j k l m n o p q r s t"]
    check(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))


def test_rules_reject_junk_and_keep_prose(spark):
    prose = "The house by the river was sold in spring, and the new owners opened a small shop there for the village."
    junk = " ".join(f"{w}%%%" for w in prose.split())
    docs = spark.createDataFrame([(1, prose, 7), (2, junk, 8), (3, None, 9)], "doc_id long, text string, kept int")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, prose, 7)]


def test_no_rows(no_docs):
    assert quality.measure(no_docs).count() == 0


def test_runs_in_built_in_functions_only(odd_docs):
    plan = quality.measure(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_stop_words_count_only_where_they_are_known(spark):
    # Made up for the test: Russian prose, English prose in capitals, and words in no order.
    russian = " ".join(f"дом{chr(1072 + i % 30)}{chr(1072 + i // 30)} стоит" + "а" * (i % 5) for i in range(40))
    capitals = " ".join(f"THE HOUSE{chr(65 + i % 26)} OF STREET{chr(65 + i // 26)}X" for i in range(30))
    jumble = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    rows = [(1, russian, "ru"), (2, russian, None), (3, capitals, "en"), (4, jumble, "en"), (5, jumble, "EN-us")]
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3]
