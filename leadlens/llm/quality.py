"""Quality rules: a threshold table compiled into one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.staging import read_table

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Frequent function words of English, French, German and Spanish, and the codes of these languages.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on", "with", "as", "be", "this", "by",
    "are", "at", "from", "or", "an", "not", "have", "de", "la", "le", "et", "les", "des", "en", "un", "une", "du",
    "que", "est", "pour", "qui", "dans", "au", "par", "sur", "pas", "avec", "der", "die", "und", "den", "zu", "von",
    "das", "sich", "mit", "im", "auf", "ist", "nicht", "ein", "dem", "eine", "als", "el", "y", "los", "se", "del",
    "las", "por", "con", "una", "no", "su", "para", "es", "al", "lo",
)


@dataclass(frozen=True)
class Rule:
    """A measure must lie within [low, high]; short texts, under ``from_words`` words, and null measures are excused."""

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbol_ratio", high=0.25),
    Rule("shout_ratio", high=0.25),
    Rule("stop_word_ratio", low=0.04, from_words=50),
    Rule("repeated_line_ratio", high=0.5),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs at least twice in the text."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(
            ordered,
            lambda all_: F.filter(
                all_,
                lambda e, k: F.coalesce(F.get(all_, k - 1)["h"] == e["h"], F.lit(False))
                | F.coalesce(F.get(all_, k + 1)["h"] == e["h"], F.lit(False)),
            ),
        )
        # Windows in text order: each adds the words that the one before it didn't reach.
        return F.aggregate(
            F.array_sort(F.transform(repeated, lambda e: e["i"])),
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
            lambda acc, i: F.struct(
                (acc["n"] + i + WINDOW_WORDS - F.greatest(acc["end"], i)).alias("n"), (i + WINDOW_WORDS).alias("end")
            ),
            lambda acc: acc["n"],
        )

    counted = _let(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long"))
    )
    return F.when(F.size(words) > WINDOW_WORDS, counted).otherwise(F.lit(0).cast("long"))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _has_stop_words(docs: DataFrame) -> Column:
    """Whether a document is in a language whose stop words are known; without a column ``lang`` none is."""
    if "lang" not in docs.columns:
        return F.lit(False)
    return F.lower(F.col("lang").cast("string")).substr(1, 2).isin(*STOP_WORD_LANGUAGES)


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression for a threshold table: true when every rule holds."""
    verdict = F.lit(True)
    for rule in rules:
        value, holds = F.col(rule.measure), F.lit(True)
        if rule.low is not None:
            holds = holds & (value >= rule.low)
        if rule.high is not None:
            holds = holds & (value <= rule.high)
        verdict = verdict & ((F.col("n_words") < rule.from_words) | F.coalesce(holds, F.lit(True)))
    return verdict


def measure(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add counts, ratios, ``base_failed`` and ``kept`` to ``docs`` (needs ``text``), one row in, one row out.

    Words are runs of anything but ASCII white space.  A null or empty text has
    no words, so it fails the base test (under ten words, or over 20% of words
    in repeated five-word windows).  ``stop_word_ratio`` is null, and its rule holds,
    where ``lang`` names no language with known stop words.  Columns of ``docs`` that bear the name of
    a measure are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Always true, but not deterministic: a filter on a result isn't pushed below it, where words would be split anew
    # for every use.
    once = F.monotonically_increasing_id() >= 0
    counted = (
        docs.withColumn("_words", F.when(once, F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]")))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_words(F.col("_words")),
                "n_shouts": F.regexp_count(text, F.lit("!!")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
            }
        )
        .drop("_words", "_lines")
    )
    n = F.col("n_words")
    ratios = counted.withColumns(
        {
            "mean_word_length": _ratio(F.col("word_chars"), n),
            "symbol_ratio": _ratio(F.col("n_symbols"), n),
            "shout_ratio": _ratio(F.col("n_shouts"), n),
            "stop_word_ratio": F.when(_has_stop_words(docs), _ratio(F.col("n_stop_words"), n)),
            "repeated_line_ratio": _ratio(F.col("n_dup_lines"), F.col("n_lines")),
            "base_failed": (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n),
        }
    )
    return ratios.withColumn("kept", ~F.col("base_failed") & compile_rules(rules) & once)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with their own columns only."""
    marked = measure(docs.withColumn("_row", F.struct(*docs.columns)), rules)
    return marked.where("kept").select("_row.*")


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, ratios and verdict for every document of the source."""
    return measure(read_table(spark, source_dir, "documents", "doc_id", "text", "lang")).drop("text", "lang")
