"""Language of texts by compression: the language whose dictionary shortens a text most."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.staging import read_table

#: A language is learned from so many excerpts of so many characters, each from another text.
EXCERPTS = 320
EXCERPT_CHARS = 400
#: Texts are compressed in parts, so that what a long text repeats doesn't outweigh the dictionary.
PART_CHARS = 4000
LEVEL = 6
#: A language is accepted if the next best one needs at least this share more bytes.
LEAST_MARGIN = 0.02
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def learn_languages(labelled: DataFrame, excerpts: int = EXCERPTS) -> dict[str, bytes]:
    """Dictionaries of the languages of ``labelled`` (text, lang), most frequent language first.

    At most ``excerpts`` texts per language are used, those with the smallest
    hashes, so repeated texts count once.  Null labels and texts are passed over.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("hash")
    )
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"), F.count("*").alias("n"))
    # Twice as many as needed pass, whatever the size of the table.
    passes = F.pmod("hash", F.lit(1 << 32)) < F.lit(2.0 * excerpts * (1 << 32)) / F.col("texts")
    at = F.pmod(F.xxhash64("hash"), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1) + 1
    found = (
        rows.join(F.broadcast(sizes), "lang")
        .where(passes)
        .select("lang", "n", "hash", F.substring("text", at, EXCERPT_CHARS).alias("excerpt"))
        .dropDuplicates(["lang", "hash"])
    )
    kept: dict[str, list[str]] = defaultdict(list)
    for row in found.orderBy(F.desc("n"), "lang", F.pmod("hash", F.lit(1 << 32)), "hash").toLocalIterator():
        if len(kept[row["lang"]]) < excerpts:
            kept[row["lang"]].append(row["excerpt"].lower())
    return {lang: "\n".join(texts).encode("utf-8", "replace") for lang, texts in kept.items()}


class Classifier:
    """Compressed sizes of texts with one dictionary per language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self._compressors = []
        for content in dictionaries.values():
            # Content of under eight bytes is no dictionary.
            dictionary = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self._compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False))
        self._languages = list(dictionaries)

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest size and its margin, the share by which the next one is larger (0 to 1)."""
        if not text or not self._languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        parts = [text[at : at + PART_CHARS].lower().encode("utf-8", "replace") for at in range(0, len(text), PART_CHARS)]
        sizes = [sum(len(c.compress(part)) for part in parts) for c in self._compressors]
        best, *others = sorted(sizes)
        return self._languages[sizes.index(best)], 1.0 - best / others[0] if others else 1.0


def _classify(dictionaries):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries.value)
        for batch in batches:
            found = [classifier.classify(text) for text in batch.column(1).to_pylist()]
            languages, margins = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), languages, margins], ["doc_id", "language", "margin"])

    return run


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """(doc_id, language, margin, accepted) for every row of ``docs`` (doc_id, text).

    Whole texts are compressed.  A null text or one without a letter is
    ``und`` with margin 0; on equal sizes the language learned from more texts
    wins.  ``accepted`` is false where the margin is narrow: callers that need
    to be sure should treat such texts as unknown.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = rows.mapInArrow(_classify(shared), "doc_id long, language string, margin double")
    return found.withColumn("accepted", (F.col("language") != UNKNOWN) & (F.col("margin") >= LEAST_MARGIN))


def language_identification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document of the source, learned from two thirds of those with a label.

    The third that is held out for measuring accuracy is chosen by a checksum of
    the id; rows without an id belong to it.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    docs = read_table(spark, source_dir, "documents", "doc_id", "text", "lang")
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("margin").alias("score"), "accepted")
