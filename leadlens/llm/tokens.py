"""Encoding texts with a ``tokenizers`` file inside Spark tasks."""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Blocks with letters that turn into a letter and a mark when normalized or in lower case; the mark goes with punctuation.
_MARKED = "\u0130\u0958-\u095f\u09dc-\u09df\u0a33-\u0a5e\u0b5c-\u0b5d\u0f43-\u0f69\ufb1d-\ufb4e"
#: Parts that end where a token always ends, so texts are encoded in such parts and frequent ones only once: words before
#: plain punctuation or white space, the punctuation after them, and anything else up to the next space.
_PART = re.compile(
    rf" ?[^\W_{_MARKED}]++(?=[ \n,.!?;:]|\Z)|[,.!?;:]++(?= )|(?:[,.!?;:]++\n?+|\n)(?=[^\W_])|(?s:.)[^ ]*(?: +(?![^ ]))?"
)
#: Parts and ids kept from one call to the next.
_MOST_KEPT = 2_000_000
#: Words that are encoded as one text.
_WORDS_AT_ONCE = 100


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.LargeListArray:
    """``values`` cut into lists of these sizes."""
    return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), values)


def _ids(tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers, without added special tokens.

    Strings of special tokens in a text become those tokens, as the library has it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self._tokenizer = Tokenizer.from_file(path)
        self._forget()
        # A word in a row of words begins with the token that holds its space, or ends with one that bears the suffix.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        # ASCII letters stand for themselves in the vocabulary, so words of them need only the model, not the steps before it.
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        normalizer = self._tokenizer.normalizer
        self._lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        vocabulary = self._tokenizer.get_vocab()
        self._edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self._edge[[i for t, i in vocabulary.items() if (t.endswith(self._suffix) if self._suffix else t.startswith("\u0120"))]] = True

    def _forget(self) -> None:
        self._known = _Numbers()
        self._ids = _lists(np.zeros(0, np.int64), np.zeros(0, "<u4"))

    def _encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        return _ids(self._tokenizer, texts)

    def _encode_ascii(self, rows: list[str]) -> list[np.ndarray]:
        """Ids of rows of words of ASCII letters, each with a space in front."""
        rows = [r.lower() for r in rows] if self._lower else rows
        return _ids(self._model, rows if self._suffix else [r.replace(" ", " \u0120") for r in rows])

    def _encode_new(self, parts: list[str]) -> pa.LargeListArray:
        """Ids of parts; words with a space in front are encoded many at once."""
        ascii_words, words, others = [], [], []
        for k, part in enumerate(parts):
            is_word = part[:1] == " " and part[1:].isalpha()
            (others if not is_word else ascii_words if part.isascii() else words).append(k)
        order, sizes, found = [], [], []
        for members, encode in ((ascii_words, self._encode_ascii), (words, self._encode_texts)):
            rows = [members[i : i + _WORDS_AT_ONCE] for i in range(0, len(members), _WORDS_AT_ONCE)]
            for row, ids in zip(rows, encode(["".join([parts[k] for k in row]) for row in rows])):
                at = np.flatnonzero(self._edge[ids])
                if len(at) == len(row):
                    order += row
                    sizes.append(np.diff(at, prepend=-1) if self._suffix else np.diff(at, append=len(ids)))
                    found.append(ids)
                else:
                    others += row
        alone = self._encode_texts([parts[k] for k in others])
        sizes.append(np.fromiter(map(len, alone), np.int64, len(alone)))
        lists = _lists(np.concatenate(sizes), np.concatenate([*found, *alone, np.zeros(0, "<u4")]))
        return lists.take(pa.array(np.argsort(order + others)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text.  Parts never reach over a single space, so each distinct word between spaces is looked up once."""
        if not texts:
            return []
        texts = [t or "" for t in texts]
        # Runs of spaces and those at the end belong together: such texts stay whole.
        whole = ["  " in t or t.endswith(" ") for t in texts]
        words = pc.split_pattern(pa.array(["" if w else t for t, w in zip(texts, whole)], pa.large_string()), " ")
        edges = words.offsets.to_numpy()
        distinct = words.values.dictionary_encode()
        spaced = [" " + w for w in distinct.dictionary.to_numpy(zero_copy_only=False)]
        # The first word has no space in front.
        pieces = distinct.indices.to_numpy().astype(np.int64)
        pieces[edges[:-1]] = len(spaced) + np.arange(len(texts))
        found = self._encode_pieces(spaced + [t if w else t.partition(" ")[0] for t, w in zip(texts, whole)])
        ids = found.take(pa.array(pieces))
        flat, ends = ids.flatten().to_numpy(), ids.offsets.to_numpy()[edges].tolist()
        return [flat[a:b].tobytes() for a, b in zip(ends, ends[1:])]

    def _encode_pieces(self, texts: list[str]) -> pa.LargeListArray:
        if len(self._known) + len(self._ids.values) > _MOST_KEPT:
            self._forget()
        # Most pieces are a word of letters and the punctuation after it, which all of them are tested for at once.
        column = pc.utf8_rtrim(pa.array(texts, pa.large_string()), string.punctuation)
        words = pc.utf8_is_alpha(pc.utf8_ltrim(column, " ")).to_numpy(zero_copy_only=False)
        beyond_ascii = np.flatnonzero(~pc.string_is_ascii(column).to_numpy(zero_copy_only=False))
        marked = pc.match_substring_regex(column.take(pa.array(beyond_ascii)), f"[{_MARKED}]")
        words[beyond_ascii[marked.to_numpy(zero_copy_only=False)]] = False
        stems = column.to_numpy(zero_copy_only=False).tolist()
        parts = [(s, t[len(s) :]) if w else _PART.findall(t) for t, s, w in zip(texts, stems, words.tolist())]
        before = len(self._known)
        numbers = np.fromiter(map(self._known.__getitem__, chain.from_iterable(parts)), np.int64)
        new = list(islice(self._known, before, None))
        if new:
            self._ids = pa.concat_arrays([self._ids, self._encode_new(new)])
        ids = self._ids.take(pa.array(numbers))
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))])
        return pa.LargeListArray.from_arrays(ids.offsets.to_numpy()[ends], ids.values)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker."""
    return Encoder(path)
