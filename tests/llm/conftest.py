"""Rows that every test of the text operators should survive."""

from __future__ import annotations

import pytest

#: Made up for the tests: nulls, no words, white space only, repeats, ties and a very long text.
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "one two",
    "A b a B a b a b c d e f g",
    "same line\nsame line\n\nother line\nsame line",
    "the quick brown fox jumps over the lazy dog near the river bank today",
    "the quick brown fox jumps over the lazy dog near the river bank today",
    "mixed\x0bwhite\x0cspace\rand no-break 中文 café é \U0001f600",
    "long " * 30_000 + "end",
]


@pytest.fixture()
def odd_docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.where("false")
