"""Phrases whose words keep together: routed suffixes, three-way quicksort, exact scores."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from leadlens.llm.staging import read_table, staged

LEAST_COUNT = 10
TOP = 2000
#: A phrase goes if a longer one has at least this percentage of its occurrences.
ABSORBED_PERCENT = 50
UNKNOWN = "und"
#: Words of at least this share of all words, and of at least so many occurrences, are routed together with the words
#: after them; there are at most 1 / share of them.
HOT_SHARE = 1e-6
HOT_COUNT = 100_000
#: Suffixes that one bucket holds on average.
BUCKET_SUFFIXES = 1_000_000
_WORDS_AT_ONCE = 500_000
_DISTINCT_AT_ONCE = 300_000
#: Keys of words that a task keeps per language.
_KEPT_KEYS = 60_000
#: Hash buckets in which the first phrases of a language are found before they are ranked together.
_RANK_BUCKETS = 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BREAK = b","
_MARKS = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + 10 * _BREAK)


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z as a-z, with a comma wherever a piece of text ends."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_MARKS).replace(_BREAK, b" , ").split()


class _Keys(dict):
    """63-bit keys of the words of one language; the break between pieces is 0."""

    def __init__(self, language: str):
        self[_BREAK], self._seed = 0, xxh3_64_intdigest(language.encode("utf-8", "surrogatepass"))

    def __missing__(self, word: bytes) -> int:
        key = xxh3_64_intdigest(word, self._seed) >> 1 or 1
        if len(self) < _KEPT_KEYS:
            self[word] = key
        return key


@lru_cache(maxsize=16)
def keys_of(language: str) -> _Keys:
    return _Keys(language)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, Counter[bytes]] = {}

    def emit() -> Iterator[pa.RecordBatch]:
        for language, words in seen.items():
            words.pop(_BREAK, None)
            keys = pa.array(map(keys_of(language).__getitem__, words), pa.int64())
            columns = [keys, pa.array([language] * len(words), pa.string()), pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "lang", "word", "n"])
        seen.clear()

    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen.setdefault(language, Counter()).update(words_of(text))
            if sum(map(len, seen.values())) > _DISTINCT_AT_ONCE:
                yield from emit()
    yield from emit()


def _mixed(*words: np.ndarray) -> np.ndarray:
    """A hash per row."""
    out = np.zeros(len(words[0]), np.uint64)
    for w in words:
        out = (out ^ w.astype(np.uint64)) * _MIX
        out ^= out >> np.uint64(29)
    return out * _MIX


def routed(keys: np.ndarray, hot: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Buckets with the suffixes, cut to three words, that start at each place of ``keys`` and go there.

    Suffixes go by their first word, or by the first two where the first is
    hot.  Where both are, the pair goes by itself, and the three words by all of
    them, with the first one negative: there the pair's count isn't whole.
    Equal suffixes are counted before they go.
    """
    first, second, third = keys[:-2], keys[1:-1], keys[2:]
    kept = (first != 0) & (second != 0)
    first, second, third = first[kept], second[kept], third[kept]
    is_hot = np.isin(first, hot)
    both = is_hot & np.isin(second, hot)
    wide = both & (third != 0)
    route = np.concatenate([np.where(is_hot, _mixed(first, second), _mixed(first)), _mixed(first[wide], second[wide], third[wide])])
    rows = np.array([np.append(first, ~first[wide]), np.append(second, second[wide]), np.append(np.where(both, 0, third), third[wide])])
    bucket = (route >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort((bucket << np.uint64(40)) | (_mixed(rows[0]) >> np.uint64(48) << np.uint64(24)) | (_mixed(*rows) >> np.uint64(40)))
    rows, bucket = rows[:, order], bucket[order]
    starts = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))[: len(order)])
    rows, bucket, counts = rows[:, starts], bucket[starts], np.diff(np.append(starts, len(order))).astype(np.int32)
    edges = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]), len(bucket))
    for a, b in zip(edges, edges[1:]):
        yield int(bucket[a]), rows[:, a:b].tobytes() + counts[a:b].tobytes()


def _route(hot: np.ndarray, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def emit() -> pa.RecordBatch:
            rows = list(routed(np.concatenate([*held, np.zeros(2, np.int64)]), hot, buckets))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["bucket", "suffixes"])

        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                held.append(np.fromiter(map(keys_of(language).__getitem__, words), np.int64, len(words)))
                held.append(np.zeros(1, np.int64))
                if sum(map(len, held[::2])) > _WORDS_AT_ONCE:
                    yield emit()
        yield emit()

    return run


def frequent_prefixes(words: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Word sequences that begin at least ``least`` of the suffixes in the columns of ``words``, as columns, and how many.

    Multikey quicksort: the pointers of a partition are split by the word of one
    of them into smaller, equal and larger; equal ones go on with their next
    word, and their number is a count.  All partitions split at once.  Those with
    fewer than ``least`` suffixes are abandoned, since nothing in them can reach it.
    """
    longest, n = words.shape
    pointers, sizes, depth = np.arange(n), np.array([n]), np.array([0])
    found, totals = [np.zeros((longest, 0), np.int64)], [np.zeros(0, np.int64)]
    while len(pointers):
        part = np.repeat(np.arange(len(sizes)), sizes)
        word = words[depth[part], pointers]
        pivot = word[np.cumsum(sizes) - sizes // 2 - 1][part]
        side = 3 * part + (word >= pivot) + (word > pivot)
        weight = np.bincount(side, counts[pointers], 3 * len(sizes)).astype(np.int64)
        member = np.zeros(3 * len(sizes), np.int64)
        member[side] = pointers
        depth = np.repeat(depth, 3)
        depth[1::3] += 1
        # An equal partition ends a word, unless it holds suffixes that were over before.
        equal = np.arange(len(depth)) % 3 == 1
        over = equal & (words[depth - 1, member] == 0)
        frequent = (weight >= least) & ~over
        ended = np.flatnonzero(frequent & equal)
        found.append(np.where(np.arange(longest)[:, None] < depth[ended], words[:, member[ended]], 0))
        totals.append(weight[ended])
        stay = frequent & (depth < longest)
        kept = stay[side]
        pointers, side = pointers[kept], side[kept]
        pointers = pointers[np.argsort(side, kind="stable")]
        sizes, depth = np.bincount(side, minlength=len(stay))[stay], depth[stay]
    return np.concatenate(found, axis=1), np.concatenate(totals)


def _count_phrases(least: int):
    def run(table: pa.Table) -> pa.Table:
        rows, counts = [], []
        for payload in table.column("suffixes").to_pylist():
            n = len(payload) // 28
            rows.append(np.frombuffer(payload, np.int64, 3 * n).reshape(3, n))
            counts.append(np.frombuffer(payload, np.int32, n, 24 * n))
        words, n = frequent_prefixes(np.concatenate(rows, axis=1), np.concatenate(counts), least)
        # Single words are counted elsewhere; a pair's count is whole only where its first word isn't negative.
        whole = (words[1] != 0) & ((words[2] != 0) | (words[0] > 0))
        words, n = words[:, whole], n[whole]
        return pa.table([np.where(words[0] < 0, ~words[0], words[0]), words[1], words[2], n], ["first", "second", "third", "a"])

    return run


def _score(left: str, right: str) -> F.Column:
    """a * a / (left * right) in millionths, rounded down, in decimals of 38 digits."""
    whole = "CAST({} AS DECIMAL(19, 0))".format
    return F.expr(f"({whole('a')} * {whole('a')} * 1000000) div ({whole(left)} * {whole(right)})")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, hot_count: int = HOT_COUNT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two or three words per language of ``docs`` (text, lang).

    ``a`` counts a phrase within pieces of text between punctuation marks and
    line ends, ``l`` and ``r`` its two parts where it is cut, ``n`` all words of
    the language.  The score is a * a / (l * r) in millionths at the cut where
    it is lowest.  Phrases with fewer than ``least`` occurrences don't count, nor
    do those that mostly occur inside a longer one.  A null text is empty, a null
    language ``und``.  Ties go by ``a``, then by the phrase's bytes.  Words are
    compared by 63-bit hashes.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string").alias("text"))
    counted = rows.mapInArrow(_count_words, "key long, lang string, word binary, n long").groupBy("key", "lang", "word")
    words = staged(counted.agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 0
    hot = words.where(F.col("n") >= max(hot_count, HOT_SHARE * total)).select("key").toPandas()["key"].to_numpy(np.int64)
    suffixes = rows.mapInArrow(_route(np.sort(hot), 1 + total // BUCKET_SUFFIXES), "bucket long, suffixes binary")
    phrases = staged(suffixes.groupBy("bucket").applyInArrow(_count_phrases(least), "first long, second long, third long, a long"), "phrases")

    known = words.where(F.col("n") >= least).select("key", "lang", F.col("word").cast("string").alias("word"), "n")
    first = known.toDF("first", "lang", "first_word", "l")
    second = known.drop("lang").toDF("second", "second_word", "r")
    pairs = staged(phrases.where("third = 0").drop("third").join(first, "first").join(second, "second"), "pairs")
    before = pairs.select("first", "second", "lang", F.concat_ws(" ", "first_word", "second_word").alias("start"), F.col("l").alias("l1"), F.col("a").alias("l2"))
    after = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("second_word").alias("end"), F.col("a").alias("r1"), F.col("r").alias("r2"))
    triples = phrases.where("third <> 0").join(before, ["first", "second"]).join(after, ["second", "third"])
    triples = staged(triples.withColumn("s1", _score("l1", "r1")).withColumn("s2", _score("l2", "r2")), "triples")
    ends = [triples.select("first", "second", "a"), triples.select("second", "third", "a")]
    longer = ends[0].union(ends[1]).groupBy("first", "second").agg(F.max("a").alias("longer"))

    early = F.col("s1") <= F.col("s2")
    candidates = (
        pairs.join(longer, ["first", "second"], "left")
        .where(f"longer IS NULL OR 100 * longer < {ABSORBED_PERCENT} * a")
        .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", "l", "r", _score("l", "r").alias("score"))
        .union(
            triples.select(
                "lang",
                F.concat_ws(" ", "start", "end").alias("phrase"),
                "a",
                F.when(early, F.col("l1")).otherwise(F.col("l2")),
                F.when(early, F.col("r1")).otherwise(F.col("r2")),
                F.least("s1", "s2"),
            )
        )
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    place = F.pmod(F.xxhash64("phrase"), F.lit(_RANK_BUCKETS))
    best = candidates.withColumn("place", place).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "place").orderBy(*order)))
    ranked = best.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words keep together most, over every document of the source."""
    return collocations(read_table(spark, source_dir, "documents", "text", "lang"))
