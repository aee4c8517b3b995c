"""Quality rules for texts: a table of thresholds compiled into one projection.

Every rule names a measure and the range that a good text keeps to. The
measures are lengths and ratios of symbols, stop words and lines, all built-in
column expressions, so a corpus is judged while it is read: no shuffle, no
join, no user function.

Two checks come before the table and always apply: texts under ``MIN_WORDS``
words, and texts in which repeated five-word passages hold more than
``REPEATED_PERCENT`` percent of the words.

Defined results: a null text counts as empty and fails; repeated rows are
judged alike, one by one; an empty table gives an empty result; a text of any
length is read whole; other columns, whatever their names, don't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.sources.tables import read_table

MIN_WORDS = 10
REPEATED_PERCENT = 20
PASSAGE = 5  # words in a passage that counts as repeated

# (measure, lowest, highest value of a good text); None leaves a side open.
RULES = [
    ("mean_word_chars", 2.0, 14.0),
    ("symbols_per_word", None, 0.1),
    ("capital_share", None, 0.4),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.5),
]

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "on", "with", "as", "was", "are", "be", "this", "by",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ein", "eine", "ist", "im", "für", "nicht", "auf", "dem",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "que", "est", "pour", "dans", "qui", "par",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "para", "su", "al",
]

SPACE = r"[\x20\x09-\x0D]+"


def _length_of(text: Column, others: str) -> Column:
    """Characters of ``text`` outside the class ``others``; removing runs of the rest is the fastest built-in way."""
    return F.length(F.regexp_replace(text, others, ""))


def _repeated(rows: Column, field: str) -> Column:
    """Those of the sorted ``rows`` whose ``field`` another row has too, thus a neighbour."""
    def same(x: Column, k: Column) -> Column:
        return F.coalesce(F.get(rows, k)[field] == x[field], F.lit(False))

    return F.filter(rows, lambda x, k: same(x, k - 1) | same(x, k + 1))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(passages: Column, hashes: Column) -> Column:
    """Words inside passages that occur more than once.

    Equal passages have equal hashes, so the hashes are compared first, and
    the words themselves only where hashes are equal.
    """
    def covered(rows: Column) -> Column:
        places = F.sort_array(F.transform(_repeated(rows, "words"), lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            places, start,
            lambda seen, at: F.struct((at + PASSAGE).alias("end"),
                                      (seen["n"] + F.least(F.lit(PASSAGE), at + PASSAGE - seen["end"])).alias("n")),
            lambda seen: seen["n"])

    def alike(rows: Column) -> Column:
        return F.transform(_repeated(rows, "hash"), lambda x: F.struct(F.get(passages, x["at"]).alias("words"), x["at"].alias("at")))

    placed = F.transform(hashes, lambda x, at: F.struct(x.alias("hash"), at.alias("at")))
    words = _named(F.sort_array(placed), lambda rows: _named(F.sort_array(alike(rows)), covered))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), words).otherwise(0)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as the column ``row``, with the counts of its text beside it."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.struct("*").alias("row"), text.alias("text")).select(
        "row", "text", F.trim(F.regexp_replace("text", SPACE, " ")).alias("plain"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    words = split.withColumn("words", F.array_remove(F.split("plain", " "), ""))
    # The words, and the words from the second, third, ... on, side by side.
    n_passages = F.greatest(F.size("words") - (PASSAGE - 1), F.lit(0))
    parts = words.withColumn("passages", F.arrays_zip(
        *[F.slice("words", k + 1, n_passages).alias(f"word_{k}") for k in range(PASSAGE)])).withColumn(
        "hashes", F.transform("passages", lambda words: F.xxhash64(words)))
    counts = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.replace("plain", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        _length_of(F.col("plain"), r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        _length_of(F.col("plain"), "[^A-Z]+").cast("long").alias("n_capitals"),
        # One more than found, so that a short text without any still passes.
        (F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))) + 1).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("passages"), F.col("hashes")).cast("long").alias("n_repeat_words"),
    )
    # Spark would move a filter on the counts below them and count again for it.
    # It never moves one below generated columns.
    return parts.select("row", F.inline(F.array(counts)))


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


MEASURES = {
    "words": ("n_words", None),
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def failed_rules(rules: Sequence[tuple[str, float | None, float | None]]) -> Column:
    """The measures that leave their range, as one array expression over the counts."""
    def broken(measure: str, low: float | None, high: float | None) -> Column:
        part, whole = MEASURES[measure]
        value = _ratio(part, whole) if whole else F.col(part)
        sides = ([value < low] if low is not None else []) + ([value > high] if high is not None else [])
        return F.when(reduce(Column.__or__, sides, F.lit(False)), F.lit(measure))

    return F.array_compact(F.array(*[broken(*rule) for rule in rules])).cast("array<string>")


def judged(docs: DataFrame, text_col: str = "text",
           rules: Sequence[tuple[str, float | None, float | None]] = RULES) -> DataFrame:
    """``docs`` as the column ``row`` with its counts, ``base_failed``, ``failed`` (rules) and ``kept``."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return (measured(docs, text_col)
            .select("*", base_failed.alias("base_failed"), failed_rules(rules).alias("failed"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0)))


def good_documents(docs: DataFrame, text_col: str = "text",
                   rules: Sequence[tuple[str, float | None, float | None]] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their own columns only."""
    return judged(docs, text_col, rules).filter("kept").select("row.*")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judged(read_table(spark, base, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
