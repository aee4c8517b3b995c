"""Repeated lines, removed by an exact set-similarity join.

Lines are compared as sets of words. A set's words are ordered from rare to
frequent, by counts over the whole corpus. Two sets with a Jaccard similarity
of at least ``SIMILAR`` must share a word among the first few, so only these
prefixes are joined. Filters on length, on position and on a 128-bit parity
sketch of the set drop pairs that can't be similar; what remains is compared in
full. Only prefixes and sketches are written, and the words of the few lines
to compare are taken from the text again.

The join runs in two steps, so that many variants of one line don't form all
their pairs: first each set is compared with the earliest one that shares its
smallest or largest hash or its rarest word, then those that are left are
joined with each other. After that no two kept lines are similar, and each
removed line had a similar one before it, by document id and line number.
One similar line is enough to remove a line, so the join gives only the most
promising one for each. Where that one fails and there are others, a longer
sketch sorts them out before they are compared in full.

Words stand between white space of any kind. Text written without spaces, as in
Chinese, is one word, so such lines are found when they are equal.

Defined results: lines of fewer than ``MIN_WORDS`` words and ``MIN_BYTES`` bytes
repeat by chance and are kept; a document whose lines are all removed is dropped by
``without_repeated_lines``; null and empty texts stay as they are; rows with
the same id and text count as one document; documents whose id is null or stands
for several texts come last, in the order of a hash.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.sizing import broadcast_if_small
from verdant.session import run_folder
from verdant.sources.tables import read_table

SIMILAR = 0.8
MIN_WORDS = 5
MIN_BYTES = 40  # in UTF-8, where a Chinese character, which says more than a letter, counts three
SPACE = r"[\s\p{Z}]+"
RANK_SLOTS = 1 << 18  # words are counted in so many hash slots
HASH_BITS = 40
LINES_PER_TEXT = 1 << 31
ROUNDING = 1e-9
LONG_SKETCH = 32  # a long sketch has so many times 64 bits


def _is_short(line: Column) -> Column:
    few = F.size(_words(line)) < MIN_WORDS
    return (F.octet_length(line) < MIN_BYTES) & few | ~line.rlike(r"[^\s\p{Z}]")


def _words(text: Column) -> Column:
    # Splitting at a single character is several times faster than at a pattern.
    plain = F.octet_length(text) == F.length(text)
    for space in "\t\r\v\f":
        plain = plain & ~F.contains(text, F.lit(space))
    at_spaces = F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")
    return F.array_remove(F.when(plain, at_spaces).otherwise(F.split(text, SPACE)), "")


def word_ranks(texts: DataFrame) -> bytes:
    """For each hash slot, how frequent its words are, in quarters of a power of two."""
    words = texts.select(F.explode(_words(F.col("text"))).alias("word"))
    counts = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(RANK_SLOTS)).alias("slot")).count()
    ranks = bytearray(RANK_SLOTS)
    for slot, count in counts.collect():  # RANK_SLOTS rows at most
        ranks[slot] = min(127, int(4 * math.log2(count + 1)))
    return bytes(ranks)


def _lines(texts: DataFrame) -> DataFrame:
    """The lines that are long enough: ``at``, their place in the corpus, and ``line``."""
    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("number", "line")).filter(~_is_short(F.col("line")))
    place = (F.col("id") * F.lit(LINES_PER_TEXT).cast("decimal(11,0)")
             + F.col("number")).cast("decimal(38,0)")
    return lines.select(place.alias("at"), "line")


def _hashes(line: str) -> Column:
    """A line's distinct words, hashed."""
    return F.array_distinct(F.transform(_words(F.col(line)), lambda w: F.xxhash64(w)))


def line_sets(texts: DataFrame) -> DataFrame:
    """Distinct word sets of all lines: ``at`` (the first line with it), ``n`` (words), ``prefix`` (its rarest
    words, rare ones first), ``marks`` (keys that similar sets mostly share) and ``even`` and ``odd`` (its sketch)."""
    ranks = F.lit(word_ranks(texts))
    rank = lambda h: F.ascii(F.substring(ranks, (h.bitwiseAND(F.lit(RANK_SLOTS - 1)) + 1).cast("int"), 1).cast("string"))
    code = lambda h: F.shiftleft(rank(h).cast("long"), HASH_BITS) + h.bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    hashed = _lines(texts).select("at", _hashes("line").alias("hashes"))
    coded = hashed.select("at", F.array_min("hashes").alias("low"), F.array_max("hashes").alias("high"),
                          F.sort_array(F.transform("hashes", code)).alias("codes"), F.size("hashes").alias("n"))
    # Each word flips one of 128 bits, so two sketches differ in no more bits than the sets do in words.
    sketch = "aggregate(codes, 0L, (bits, x) -> if(x & 64L = {}L, bits ^ shiftleft(1L, cast(x & 63L as int)), bits))"
    sets = coded.select(
        "at", "n", F.expr(f"slice(codes, 1, n - cast(ceil({SIMILAR} * n) as int) + 1)").alias("prefix"),
        F.array("low", "high", F.get("codes", F.lit(0))).alias("marks"), F.xxhash64("codes").alias("whole"),
        F.expr(sketch.format(0)).alias("even"), F.expr(sketch.format(64)).alias("odd"))
    return sets.groupBy("whole", "n", "prefix", "marks", "even", "odd").agg(F.min("at").alias("at")).drop("whole")


def _differ() -> Column:
    """The number of words in which two sets differ at least."""
    return sum(F.bit_count(F.col(f"x.{k}").bitwiseXOR(F.col(f"y.{k}"))) for k in ("even", "odd"))


def _may_differ() -> Column:
    """The number of words in which two similar sets differ at most."""
    return (1 - SIMILAR) / (1 + SIMILAR) * (F.col("x.n") + F.col("y.n")) + ROUNDING


def _may_match() -> Column:
    """Whether x comes after y and the sizes and sketches of both allow that they are similar."""
    n, m = F.col("x.n"), F.col("y.n")
    return (F.col("x.at") > F.col("y.at")) & (n >= SIMILAR * m) & (m >= SIMILAR * n) & (_differ() <= _may_differ())


def _may_reach() -> Column:
    """Positional filter: what two sets can still share from the places i of a common word on."""
    n, i, m, j = map(F.col, ("x.n", "x.i", "y.n", "y.i"))
    return F.least(n - i, m - j) + F.least(i, j) >= SIMILAR / (1 + SIMILAR) * (n + m) - ROUNDING


def _candidates(x: DataFrame, y: DataFrame) -> DataFrame:
    """Pairs of lines that share a rare word and may be similar, once for each such word."""
    pairs = x.alias("x").join(y.alias("y"), F.col("x.word") == F.col("y.word"))
    return pairs.filter(_may_match() & _may_reach())


def _word_sets(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """The hashed words of some lines: ``at`` and ``words``."""
    found = _lines(texts).join(broadcast_if_small(lines), "at", "left_semi")
    return found.select("at", _hashes("line").alias("words")).dropDuplicates(["at"]).checkpoint()


def _similar(pairs: DataFrame, texts: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """The later lines of the pairs (``at``, ``other``) whose full similarity is high enough."""
    pairs = pairs.distinct().checkpoint()
    if words is None:
        words = _word_sets(pairs.select("at").union(pairs.select("other")).distinct(), texts)
    shared = F.size(F.array_intersect("words", "others"))
    checked = pairs.join(words, "at").join(words.toDF("other", "others"), "other")
    return checked.filter(shared >= SIMILAR * (F.size("words") + F.size("others") - shared)).select("at").distinct().checkpoint()


def _similar_to_any(lines: DataFrame, postings: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of a few ``lines`` that are similar to any earlier one: ``at``."""
    own = postings.join(broadcast_if_small(lines), "at", "left_semi")
    near = postings.join(broadcast_if_small(own.select("word").distinct()), "word", "left_semi")
    others = _candidates(own, near).select("y.at").distinct()
    words = _word_sets(lines.union(others).distinct(), texts)
    sketch = ("transform(sequence(0, {0} - 1), k -> aggregate(filter(words, w -> pmod(w, {0}L) = k), 0L, "
              "(bits, w) -> bits ^ shiftleft(1L, cast(pmod(shiftright(w, 16), 64L) as int))))")
    long = words.select("at", F.expr(sketch.format(LONG_SKETCH)).alias("long")).checkpoint()
    differ = F.aggregate(F.zip_with("x.long", "y.long", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    pairs = _candidates(own.join(long, "at"), near.join(long, "at")).filter(differ <= _may_differ())
    return _similar(pairs.select("x.at", F.col("y.at").alias("other")), texts, words)


def kept_lines(texts: DataFrame) -> DataFrame:
    """The lines that stay, among those long enough: ``at``."""
    spark = texts.sparkSession
    path = run_folder(spark, "line_sets")
    line_sets(texts).write.parquet(path)
    sets = spark.read.parquet(path)

    # The first set of each mark is found where the join needs the sets, so they are shuffled once.
    marked = sets.select("at", "n", "even", "odd", F.explode("marks").alias("mark")).repartition("mark")
    first = marked.groupBy("mark").agg(F.min("at").alias("at"), *(F.min_by(c, "at").alias(c) for c in ("n", "even", "odd")),
                                       F.count("*").alias("sets"))
    pairs = marked.alias("x").join(first.filter("sets > 1").alias("y"), "mark").filter(_may_match())
    left = sets.join(broadcast_if_small(_similar(pairs.select("x.at", F.col("y.at").alias("other")), texts)), "at", "left_anti")

    # Both sides are the same table, so it is shuffled once.
    postings = left.select("at", "n", "even", "odd", F.posexplode("prefix").alias("i", "word"))
    best = _candidates(postings, postings).groupBy("x.at").agg(
        F.min_by("y.at", _differ() / _may_differ()).alias("other"), (F.min("y.at") < F.max("y.at")).alias("more")).checkpoint()
    similar = _similar(best.select("at", "other"), texts)
    unsure = best.filter("more").join(similar, "at", "left_anti").select("at").checkpoint()
    kept = left.select("at").join(broadcast_if_small(similar), "at", "left_anti")
    if unsure.isEmpty():
        return kept
    return kept.join(broadcast_if_small(_similar_to_any(unsure, postings, texts)), "at", "left_anti")


def _numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_key``, a number for each document: its id, or beyond all ids a hash of id and text
    where the id is null or stands for several texts."""
    number = F.col(id_col).cast("long")
    beyond = F.xxhash64(number, text_col).cast("decimal(20,0)") + F.lit(Decimal(1 << 64))
    texts = docs.select(number.alias("_id"), F.xxhash64(text_col).alias("hash")).filter("_id IS NOT NULL")
    several = texts.groupBy("_id").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).filter("low < high")
    several = several.select("_id", F.lit(True).alias("_several")).checkpoint()
    own = number.isNotNull()
    if not several.isEmpty():
        docs = docs.join(broadcast_if_small(several), number == several["_id"], "left").drop("_id")
        own = own & F.col("_several").isNull()
    return docs.withColumn("_key", F.when(own, number.cast("decimal(20,0)")).otherwise(beyond).cast("decimal(20,0)")).drop("_several")


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated lines taken out of the text, and ``n_removed``, the number of them."""
    numbered = _numbered(docs, id_col, text_col)
    texts = numbered.select(F.col("_key").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    per_text = F.lit(LINES_PER_TEXT).cast("decimal(11,0)")
    kept = kept_lines(texts).select(F.floor(F.col("at") / per_text).cast("decimal(20,0)").alias("_key"),
                                    F.pmod("at", per_text).cast("int").alias("line"))
    kept = kept.groupBy("_key").agg(F.collect_list("line").alias("_kept")).checkpoint()
    joined = numbered.withColumn("_lines", F.split(F.col(text_col), "\n")).join(broadcast_if_small(kept), "_key", "left")
    short = F.filter(F.transform("_lines", lambda line, k: F.when(_is_short(line), k)), lambda k: k.isNotNull())
    stays = F.sort_array(F.array_union(F.coalesce("_kept", F.array().cast("array<int>")), short))
    joined = joined.withColumn("_stays", stays)
    text = F.array_join(F.transform("_stays", lambda k: F.get("_lines", k)), "\n")
    return joined.select(*(text.alias(c) if c == text_col else F.col(c) for c in docs.columns),
                         F.coalesce(F.size("_lines") - F.size("_stays"), F.lit(0)).cast("long").alias("n_removed"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` after the removal, without the documents of which nothing is left; columns unchanged."""
    clean = deduplicate_lines(docs, id_col, text_col)
    return clean.filter((F.col("n_removed") == 0) | (F.trim(text_col) != "")).select(*docs.columns)


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """All ``documents`` without repeated lines: id, number of removed lines and the remaining text."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return deduplicate_lines(docs).select("doc_id", "n_removed", "text")
