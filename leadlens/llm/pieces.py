"""SentencePiece encoding and decoding in NumPy, many words at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.staging import read_table
from leadlens.llm.tokens import tokenizer_path

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Pieces hold the space mark only at their start, so words are encoded by themselves.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Where no piece of a model holds a Latin letter beside anything else, letters and what lies between them are, too.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_LATIN_WORD = re.compile(f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{SPACE}{_LATIN}]+|{SPACE}+")
_MIXED = re.compile(f"[{_LATIN}][^{_LATIN}]|[^{SPACE}{_LATIN}][{_LATIN}]")
_MOST_KEPT_WORDS = 1_000_000
#: More texts give longer arrays of equally long words.
_TEXTS_AT_ONCE = 2000
#: Equally long words that advance together; larger arrays slow the search down.
_WORDS_AT_ONCE = 16384
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.iinfo(np.int64).max
_LAST = np.iinfo(np.uint64).max
#: First bits of a hash that tell where its keys begin, and that most absent keys have none.
_SIEVE_BITS = 18


def _code_points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(np.uint64)


def _prefix_hashes(chars: np.ndarray) -> np.ndarray:
    """Rolling hashes of all beginnings of equally long words."""
    out = np.zeros((chars.shape[0], chars.shape[1] + 1), np.uint64)
    for i in range(chars.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + chars[:, i] + np.uint64(1)
    return out


class _Table:
    """Keys sorted by their hash, with a value each, for finding many keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = keys.view(np.uint64) * _BASE
        order = np.argsort(hashes)
        self._hashes, self._values = np.append(hashes[order], np.uint64(_LAST)), np.append(values[order], 0)
        cells = np.arange(1 << _SIEVE_BITS, dtype=np.uint64) << np.uint64(64 - _SIEVE_BITS)
        self._first = np.searchsorted(self._hashes[:-1], cells)
        self._sieve = np.diff(self._first, append=len(keys)) > 0

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are present, and their values."""
        hashes = keys.view(np.uint64) * _BASE
        cells = (hashes >> np.uint64(64 - _SIEVE_BITS)).view(np.int64)
        rows = np.flatnonzero(self._sieve[cells])
        hashes, at = hashes[rows], self._first[cells[rows]]
        behind = np.flatnonzero(self._hashes[at] < hashes)
        while behind.size:
            at[behind] += 1
            behind = behind[self._hashes[at[behind]] < hashes[behind]]
        present = (self._hashes[at] == hashes) & (at < len(self._hashes) - 1)
        return rows[present], self._values[at[present]]


class PieceModel:
    """A SentencePiece BPE model with byte fallback.

    Encoding is a Viterbi search.  Of all ways to reach a place in a word, the
    one the model means is the one whose neighbours would not have been merged
    otherwise; ``_apart`` tells that from the order of merges.
    """

    def __init__(self, path: str):
        import sentencepiece

        self._library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = library.get_piece_size()
        plain = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        texts = {i: library.id_to_piece(i) for i in plain}
        if any(SPACE in t.lstrip(SPACE) for t in texts.values()):
            raise ValueError("pieces that go on after a space are not supported")
        self._word = _WORD if any(map(_MIXED.search, texts.values())) else _LATIN_WORD
        self._byte_ids = np.zeros(256, np.int64)
        spelled = [b""] * size
        for i in range(size):
            if library.is_byte(i):
                value = int(library.id_to_piece(i)[1:-1], 16)
                self._byte_ids[value], spelled[i] = i, bytes([value])
            elif i in texts:
                spelled[i] = texts[i].replace(SPACE, " ").encode()
        self._spelled = spelled
        self._known: dict[str, bytes] = {}
        self._learn_merges(texts)

    def _learn_merges(self, texts: dict[int, str]) -> None:
        """Which pieces merge into which, and the last merge that makes each piece."""
        ids = {t: i for i, t in texts.items()}
        self.longest = max(map(len, ids))
        size = max(texts) + 1
        self._rank = np.full(size + 1, -1, np.int64)
        self._left, self._right = np.full(size + 1, -1, np.int64), np.full(size + 1, -1, np.int64)
        splits = [(len(t), ids[t[:k]], ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
        length, first, second, whole = np.array(splits, np.int64).reshape(-1, 4).T
        for t, i in ids.items():
            if len(t) > 1:
                self._rank[i] = round(-self._library.get_score(i))
        self._merges = _Table(first << 32 | second, self._rank[whole])
        for n in range(2, self.longest + 1):
            at = np.flatnonzero(length == n)
            at = at[self._apart(first[at], second[at], self._rank[whole[at]])]
            self._left[whole[at]], self._right[whole[at]] = first[at], second[at]
        reachable = {t: i for t, i in ids.items() if len(t) == 1 or self._left[i] >= 0}
        keys, values = [], []
        for n in {len(t) for t in reachable}:
            same = [t for t in reachable if len(t) == n]
            keys.append(_prefix_hashes(_code_points(same))[:, -1] + np.uint64(n))
            values.append([reachable[t] for t in same])
        self._pieces = _Table(np.concatenate(keys), np.concatenate(values))

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ranks = np.full(len(a), _NEVER)
        rows, found = self._merges.find(a << 32 | b)  # negative, so absent, where either is no piece
        ranks[rows] = found
        return ranks

    def _apart(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Whether neighbours ``a`` and ``b`` are still two pieces when merges up to ``limit`` are done.

        Merges are taken back, the latest first, and at each moment the pieces
        at the seam must have had no earlier merge with each other.
        """
        a, b, limit, ok = a.copy(), b.copy(), limit.copy(), np.ones(len(a), bool)
        live = np.arange(len(a))
        while len(live):
            ok[live] = self._merge_rank(a[live], b[live]) >= limit[live]
            rank_a, rank_b = self._rank[a[live]], self._rank[b[live]]
            go = ok[live] & ((rank_a >= 0) | (rank_b >= 0))
            live, rank_a, rank_b = live[go], rank_a[go], rank_b[go]
            on_left = rank_a > rank_b
            x, y = live[on_left], live[~on_left]
            limit[x], a[x] = rank_a[on_left], self._right[a[x]]
            limit[y], b[y] = rank_b[~on_left] + 1, self._left[b[y]]
        return ok

    def _viterbi(self, words: list[str]) -> list[bytes]:
        """Piece ids of equally long words, which all advance one place at a time, as 32-bit integers."""
        chars = _code_points(words)
        hashes, (m, n) = _prefix_hashes(chars), chars.shape
        last, back = np.full((m, n + 1), -1, np.int64), np.zeros((m, n + 1), np.int64)
        power = np.cumprod(np.array([1, *[_BASE] * self.longest], np.uint64))
        for end in range(1, n + 1):
            back[:, end] = 1  # an unknown character, unless a piece fits
            for length in range(1, min(end, self.longest) + 1):
                start = end - length
                keys = hashes[:, end] - hashes[:, start] * power[length] + np.uint64(length)
                rows, pieces = self._pieces.find(keys)
                if start and len(rows):
                    fits = self._apart(last[rows, start], pieces, np.full(len(rows), _NEVER))
                    rows, pieces = rows[fits], pieces[fits]
                last[rows, end], back[rows, end] = pieces, np.maximum(back[rows, end], length)
        # From the last piece back to the first; -1 - c stands for an unknown character.
        ids, counts, place = np.zeros((m, n), "<i4"), np.zeros(m, np.int64), np.full(m, n)
        while (going := np.flatnonzero(place)).size:
            at = place[going]
            piece, counts[going] = last[going, at], counts[going] + 1
            ids[going, n - counts[going]] = np.where(piece >= 0, piece, -1 - chars[going, at - 1].astype(np.int64))
            place[going] -= back[going, at]
        spelled, ends = ids.tobytes(), range(4 * n, 4 * n * m + 1, 4 * n)
        out = [spelled[end - 4 * count : end] for end, count in zip(ends, counts.tolist())]
        for i in np.flatnonzero((ids < 0).any(axis=1)).tolist():
            out[i] = self._spell(ids[i, n - counts[i] :].tolist())
        return out

    def _spell(self, ids: list[int]) -> bytes:
        """Ids as 32-bit integers, with unknown characters as their bytes."""
        parts = [[i] if i >= 0 else self._byte_ids[list(chr(-1 - i).encode("utf-8", "surrogatepass"))] for i in ids]
        return np.concatenate(parts).astype("<i4").tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids per text; a null text has none."""
        if len(self._known) > _MOST_KEPT_WORDS:
            self._known.clear()
        split = [self._word.findall(self._library.normalize(t)) if t else [] for t in texts]
        by_length: dict[int, list[str]] = {}
        for word in set().union(*split).difference(self._known):
            by_length.setdefault(len(word), []).append(word)
        for words in by_length.values():
            for at in range(0, len(words), _WORDS_AT_ONCE):
                part = words[at : at + _WORDS_AT_ONCE]
                self._known.update(zip(part, self._viterbi(part)))
        return [np.frombuffer(b"".join([self._known[w] for w in words]), "<i4") for words in split]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Texts of piece ids, without the space that encoding puts in front."""
        spelled = self._spelled.__getitem__
        return [b"".join(map(spelled, x.tolist())).decode("utf-8", "replace").removeprefix(" ") for x in ids]


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """One model per file and Python worker."""
    return PieceModel(path)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_pieces, piece_ids, restored) for every document of ``docs`` (doc_id, text).

    ``restored`` tells whether decoding the ids gives the text back; a null
    text counts as empty and has no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                texts = batch.column(1).to_pylist()
                ids = model.encode(texts)
                restored = [a == (b or "") for a, b in zip(model.decode(ids), texts)]
                sizes = np.array([len(x) for x in ids], np.int64)
                edges = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                lists = pa.ListArray.from_arrays(edges, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), lists, pa.array(restored)], ["doc_id", "n_pieces", "piece_ids", "restored"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_pieces long, piece_ids array<int>, restored boolean")


def sentence_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document of the source."""
    return encode_documents(read_table(spark, source_dir, "documents", "doc_id", "text"), tokenizer_path(MODEL_FILE))
