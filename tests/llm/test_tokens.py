"""Ids from encoding in parts are those of whole texts."""

import random

import numpy as np
import pytest

from leadlens.llm.tokens import encoder, tokenizer_path

BITS = [
    *(" ", "  ", "\n", "\n\n", "\t", "\r\n", "　", "\xa0", "\x1c", "\x00", "a", "foo", "Word", "É", "é", "İ", "ß", "Σ", "日本", "한", "😀"),
    *("'", "'s", "'re", "s", ",", ".", "!?", ":", ";", "-", "_", "1", "23", "²", "½", "٣", "<|endoftext|>"),
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_parts_give_the_ids_of_whole_texts(name):
    rng = random.Random(4)
    texts = [None, "", *("".join(rng.choices(BITS, k=rng.randint(1, 14))) for _ in range(20_000))]
    texts.append(" ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(3_000)))
    found = encoder(tokenizer_path(name))
    whole = found._tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
    assert found.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_repeated_words_are_looked_up_once(name, monkeypatch):
    found = encoder(tokenizer_path(name))
    assert found.encode([None, ""]) == [b"", b""] and found.encode([]) == []
    looked_up, encode_pieces = [], found._encode_pieces
    monkeypatch.setattr(found, "_encode_pieces", lambda pieces: looked_up.extend(pieces) or encode_pieces(pieces))
    text = "one two, " * 1_000 + "end"
    assert found.encode([text]) == [np.array(found._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
    assert sorted(looked_up) == [" end", " one", " two,", "one"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_ascii_letters_need_only_the_model(name, monkeypatch):
    found = encoder(tokenizer_path(name))
    text = "First Lorenipsum, dolorsit naïveté. " + "Ametcon (sectetur) " * 3 + "end!"
    whole = np.array(found._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    found._forget()
    all_steps, encode_texts = [], found._encode_texts
    monkeypatch.setattr(found, "_encode_texts", lambda texts: all_steps.extend(texts) or encode_texts(texts))
    assert found.encode([text]) == [whole]
    assert sorted(all_steps) == ["", " (sectetur)", " naïveté", "!", ",", ".", "First"]
    all_steps.clear()
    assert found.encode([text]) == [whole] and not all_steps


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_marks_of_normalized_letters_go_with_punctuation(name):
    found = encoder(tokenizer_path(name))
    texts = [f"a b{letter}{end} c" for letter in "İक़ড়ਲ਼ଡ଼གྷיִפֿ" for end in (",", "!?", ",\nd", "")]
    assert found.encode(texts) == [np.array(found._tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_forgotten_parts_are_encoded_again(monkeypatch):
    found = encoder(tokenizer_path("word_bpe_49k.json"))
    text = "several words, forgotten and read again"
    first = found.encode([text])
    monkeypatch.setattr("leadlens.llm.tokens._MOST_KEPT", 0)
    assert found.encode([text]) == first and len(found._known) < 10
