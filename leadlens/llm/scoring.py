"""Language-model scores of documents by stupid backoff over the corpus's own word pairs."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from leadlens.llm.staging import read_table, staged

BACKOFF = 0.4
#: Words of at least this share of all words are broadcast with their counts, so there are at most 1 / share.  The
#: counts of rarer words stay spread over the cluster, and no rare word is too frequent for one task.
WORD_SHARE = 1e-6
#: Pairs of words of at least this share each may be too frequent for one task; there are at most 1 / share ** 2.
HOT_SHARE = 1e-3
#: Documents that must share a pair for it to be in the model, so that no text vouches for itself.
LEAST_DOCUMENTS = 2
#: Word pairs that one bucket of the count table holds on average.
BUCKET_PAIRS = 3_000_000
_DOCUMENTS_AT_ONCE = 1000
_WORD_BITS = 30
_MIX = 0x9E3779B97F4A7C15

_BUCKETS = (
    "bucket int, block long, places array<int>, sizes array<int>, pairs array<long>, counts array<int>, before array<long>, after array<long>,"
    " docs array<long>, words array<long>, local array<double>"
)
_PARTS = "block long, docs array<long>, words array<long>, places array<int>, scores array<double>"


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z as a-z."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words by falling frequency, numbered from 1, with counts; count 0 is that of all rare words together."""

    words: list[bytes]
    counts: np.ndarray
    hot: int  # words 1 to ``hot`` have at least HOT_SHARE
    key: str

    @property
    def total(self) -> int:
        return int(self.counts.sum())


class _Numbers(dict):
    """Numbers of the frequent words; a rare word has a negative number, made of 63 bits of its hash."""

    def __missing__(self, word: bytes) -> int:
        return -1 - (xxh3_64_intdigest(word) >> 1)


@lru_cache(maxsize=1)
def _numbers(key: str, box: _Box) -> _Numbers:
    return _Numbers((w, i + 1) for i, w in enumerate(box.value.words))


class _Box:
    """A broadcast vocabulary that counts as equal for one run, so that a worker indexes it once."""

    def __init__(self, broadcast, key: str):
        self.broadcast, self.key = broadcast, key

    @property
    def value(self) -> Vocabulary:
        return self.broadcast.value

    def __hash__(self) -> int:
        return hash(self.key)

    def __eq__(self, other) -> bool:
        return self.key == other.key

    def encode(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(_numbers(self.key, self).__getitem__, words), np.int64, len(words))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[bytes] = Counter()

    def emit() -> pa.RecordBatch:
        columns = [pa.array(list(seen.keys()), pa.binary()), pa.array(list(seen.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            seen.update(words_of(text))
        if len(seen) > 500_000:
            yield emit()
            seen = Counter()
    yield emit()


def vocabulary(docs: DataFrame) -> Vocabulary:
    counts = staged(docs.select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    kept = counts.where(F.col("n") >= WORD_SHARE * total).orderBy(F.desc("n"), "word").toPandas()
    n = kept["n"].to_numpy(np.int64)
    rest = np.concatenate([[total - n.sum()], n]).astype(np.int64)
    return Vocabulary([bytes(w) for w in kept["word"]], rest, int((n >= HOT_SHARE * total).sum()), uuid.uuid4().hex)


def _pairs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of frequent words, with counts."""
    first, second = numbers[:-1], numbers[1:]
    frequent = (first > 0) & (second > 0)
    return np.unique((first[frequent] << _WORD_BITS) | second[frequent], return_counts=True)


def _is_hot(pairs: np.ndarray, hot: int) -> np.ndarray:
    """Both words are among the most frequent."""
    return ((pairs >> _WORD_BITS) <= hot) & ((pairs & ((1 << _WORD_BITS) - 1)) <= hot)


def log_scores(pairs: np.ndarray, totals: np.ndarray, documents: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    """Log score of the second word of each pair after the first."""
    first, second = pairs >> _WORD_BITS, pairs & ((1 << _WORD_BITS) - 1)
    seen = documents >= LEAST_DOCUMENTS
    near = np.log(np.where(seen, totals, 1) / vocab.counts[first])
    return np.where(seen, near, np.log(BACKOFF * vocab.counts[second] / vocab.total))


def _pair_counts(words: np.ndarray, others: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each row's pair occurs, and in how many documents; rows of a document lie together."""
    keys = words.astype(np.uint64) + others.astype(np.uint64) * np.uint64(_MIX)
    order = np.argsort(keys, kind="stable")
    new_pair = np.append(True, np.diff(keys[order]) != 0)
    at = np.empty(len(keys), np.int64)
    at[order] = group = np.cumsum(new_pair) - 1
    new_document = new_pair | np.append(True, np.diff(docs[order]) != 0)
    return np.bincount(group)[at], np.bincount(group, new_document)[at]


def rare_log_scores(words: np.ndarray, before: np.ndarray, after: np.ndarray, docs: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    """Log scores that need the count of a rare word, for every place of the rare words ``words``.

    ``before`` and ``after`` are the neighbours, 0 at the ends of a text.  Where
    both words of a pair are rare, the first one's place scores a pair that is
    seen and the second one's place a pair that isn't, since each knows its own count.
    """
    _, at, n = np.unique(words, return_inverse=True, return_counts=True)
    own = n[at]
    totals, documents = _pair_counts(words, after, docs)
    backed_off = np.where(after > 0, np.log(BACKOFF * vocab.counts[np.maximum(after, 0)].clip(1) / vocab.total), 0.0)
    follows = np.where(documents >= LEAST_DOCUMENTS, np.log(totals / own), backed_off)
    totals, documents = _pair_counts(words, before, docs)
    near = np.where(before > 0, np.log(totals / vocab.counts[np.maximum(before, 0)].clip(1)), 0.0)
    share = own / vocab.total
    leads = np.where(documents >= LEAST_DOCUMENTS, near, np.log(BACKOFF * share))
    return np.where(after == 0, 0.0, follows) + np.where(before == 0, np.log(share), leads)


def _count_hot(box: _Box):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot = box.value.hot
        for batch in batches:
            found = [_pairs(box.encode(t)) for t in batch.column(0).to_pylist()]
            if not found:
                continue
            pairs, counts = (np.concatenate(x) for x in zip(*found))
            keep = _is_hot(pairs, hot)
            each, at = np.unique(pairs[keep], return_inverse=True)
            n, docs = np.bincount(at, counts[keep], len(each)), np.bincount(at, minlength=len(each))
            yield pa.RecordBatch.from_arrays([pa.array(each), pa.array(n.astype(np.int64)), pa.array(docs.astype(np.int64))], ["pair", "n", "docs"])

    return run


def _deal(bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that has rows, with their places in order."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b, (x, y) in enumerate(zip(edges, edges[1:])):
        if x < y:
            yield b, order[x:y]


def _owners(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents that have rows, by their place in the block, with their numbers of rows."""
    return np.unique(owner, return_counts=True)


def _to_buckets(box: _Box, hot_table, buckets: int, rare_buckets: int):
    """Explode documents into pairs, score the hot ones at once and deal the others out by hash, a block at a time.

    Pairs of frequent words go to the first ``buckets``.  Rare words go with
    their neighbours to the ``rare_buckets`` after them, all places of a word to one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, (hot_pairs, hot_scores), block = box.value, hot_table.value, TaskContext.get().partitionId() << 32
        for whole in batches:
            for start in range(0, whole.num_rows, _DOCUMENTS_AT_ONCE):
                batch = whole.slice(start, _DOCUMENTS_AT_ONCE)
                docs, words, local, held, rare = batch.column(0).to_pylist(), [], [], [], []
                for i, text in enumerate(batch.column(1).to_pylist()):
                    numbers = box.encode(text)
                    pairs, counts = _pairs(numbers)
                    hot = _is_hot(pairs, vocab.hot)
                    score = hot_scores[np.searchsorted(hot_pairs, pairs[hot])] @ counts[hot] if hot.any() else 0.0
                    words.append(len(numbers))
                    known_start = len(numbers) and numbers[0] > 0
                    local.append(float(score + np.log(vocab.counts[numbers[0]] / vocab.total)) if known_start else float(score))
                    held.append((np.full((~hot).sum(), i), pairs[~hot], counts[~hot]))
                    places, framed = np.flatnonzero(numbers < 0), np.concatenate([[0], numbers, [0]])
                    rare.append((np.full(len(places), i), numbers[places], framed[places], framed[places + 2]))
                rows = [(-1 - block % buckets, block, [], [], [], [], [], [], docs, words, local)]
                owner, pairs, counts = (np.concatenate(x) for x in zip(*held))
                bucket = (pairs.astype(np.uint64) * np.uint64(_MIX) >> np.uint64(32)) % np.uint64(buckets)
                for b, at in _deal(bucket, buckets):
                    rows.append((b, block, *_owners(owner[at]), pairs[at], counts[at], [], [], [], [], []))
                owner, own, before, after = (np.concatenate(x) for x in zip(*rare))
                for b, at in _deal(own % rare_buckets, rare_buckets):
                    rows.append((buckets + b, block, *_owners(owner[at]), own[at], [], before[at], after[at], [], [], []))
                lists = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.float64())
                types = [pa.int32(), pa.int64(), *map(pa.list_, lists)]
                names = ["bucket", "block", "places", "sizes", "pairs", "counts", "before", "after", "docs", "words", "local"]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names)
                block += 1

    return run


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in table.column(name).chunks])


def _score_bucket(box: _Box, buckets: int):
    """Join the pairs or rare words of one bucket with its count table and sum their scores per document of each block."""

    def run(table: pa.Table) -> pa.Table:
        blocks = table.column("block")
        if table.column("bucket")[0].as_py() < 0:
            places = [list(range(len(x))) for x in table.column("docs").to_pylist()]
            columns = [blocks, table.column("docs"), table.column("words"), pa.array(places, pa.list_(pa.int32())), table.column("local")]
        else:
            sizes = _flat(table, "sizes")
            owner = np.repeat(np.arange(len(sizes)), sizes)
            if table.column("bucket")[0].as_py() < buckets:
                pairs, at = np.unique(_flat(table, "pairs"), return_inverse=True)
                counts = _flat(table, "counts")
                scores = log_scores(pairs, np.bincount(at, counts), np.bincount(at), box.value)[at] * counts
            else:
                scores = rare_log_scores(*(_flat(table, c) for c in ("pairs", "before", "after")), owner, box.value)
            sums = np.bincount(owner, scores, len(sizes))
            edges = np.cumsum([len(x) for x in table.column("sizes")])[:-1]
            none = pa.array([[]] * len(blocks), pa.list_(pa.int64()))
            columns = [blocks, none, none, table.column("places"), pa.array(np.split(sums, edges), pa.list_(pa.float64()))]
        return pa.table(columns, ["block", "docs", "words", "places", "scores"])

    return run


def _sum_block(table: pa.Table) -> pa.Table:
    """Add up what all buckets found for the documents of one block."""
    docs = pa.concat_arrays([c.flatten() for c in table.column("docs").chunks])
    scores = np.bincount(_flat(table, "places"), _flat(table, "scores"), len(docs))
    return pa.table([docs, _flat(table, "words"), scores], ["doc_id", "n_words", "score"])


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, score, mean_score) for every document of ``docs`` (doc_id, text).

    The model is all of ``docs``: a word scores count(pair) / count(first word),
    or BACKOFF times its own share where fewer than two documents hold the
    pair; the first word of a text scores its share.  ``score`` is the sum of
    logarithms.  A text without words has score 0 and no mean.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    vocab = vocabulary(rows)
    box = _Box(spark.sparkContext.broadcast(vocab), vocab.key)
    hot = rows.select("text").mapInArrow(_count_hot(box), "pair long, n long, docs long")
    table = hot.groupBy("pair").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).orderBy("pair").toPandas().astype(np.int64)
    pairs = table["pair"].to_numpy()
    hot_scores = log_scores(pairs, table["n"].to_numpy(), table["docs"].to_numpy(), vocab)
    buckets, rare_buckets = 1 + vocab.total // BUCKET_PAIRS, 1 + 2 * int(vocab.counts[0]) // BUCKET_PAIRS
    dealt = rows.mapInArrow(_to_buckets(box, spark.sparkContext.broadcast((pairs, hot_scores)), buckets, rare_buckets), _BUCKETS)
    parts = dealt.groupBy("bucket").applyInArrow(_score_bucket(box, buckets), _PARTS)
    whole = parts.groupBy("block").applyInArrow(_sum_block, "doc_id long, n_words long, score double")
    return whole.withColumn("mean_score", F.when(F.col("n_words") > 0, F.col("score") / F.col("n_words")))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document of the source against the whole corpus."""
    return score_documents(read_table(spark, source_dir, "documents", "doc_id", "text"))
