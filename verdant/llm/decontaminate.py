"""Benchmark decontamination with a hash set of normalised test n-grams.

The windows of ten consecutive words of every benchmark item form a hash set
that is broadcast after a check of its size. Each document is read once: the
hash of every window of its words is looked up, and a hit counts only when the
words themselves are equal. Items shorter than ten words are one window.

Words are runs of digits, ASCII letters (A-Z lower-cased) and characters
beyond ASCII. Defined results: null and empty texts have no words and are
clean; items without words match nothing; repeated rows are reported once per
row; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.sizing import broadcast_if_small
from verdant.sources.tables import read_table

WINDOW = 10
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAKS), "")


def _hash(array: str, start: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *(F.get(F.col(array), start + k) for k in range(size)))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of all items: ``hash``, ``size``, ``gram`` (its words), ``items`` (their ids as text)."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w"))
    items = items.filter(F.size("w") > 0).withColumn("size", F.least(F.size("w"), F.lit(WINDOW)))
    grams = items.select("item", "size", F.explode(F.expr("sequence(0, size(w) - size)")).alias("at"), "w")
    grams = grams.select("item", "size", F.expr("slice(w, at + 1, size)").alias("gram"))
    hashed = reduce(lambda other, n: F.when(F.col("size") == n, _hash("gram", F.lit(0), n)).otherwise(other),
                    range(1, WINDOW + 1), F.lit(None).cast("long"))
    return grams.groupBy("size", "gram").agg(F.collect_set("item").alias("items")).withColumn("hash", hashed)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``,
    ``contaminated`` and ``hits`` (positions of the words inside any window, from 0)."""
    return _marked(docs, benchmark, id_col, text_col).drop("key")


def _marked(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``contamination`` with ``key``, the hash of each row's text."""
    grams = benchmark_windows(benchmark)
    sizes = sorted(r[0] for r in grams.select("size").distinct().collect())  # ten values at most
    grams = broadcast_if_small(grams)

    read = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), words(F.col(text_col)).alias("w"))
    # A last position beyond the text keeps documents without a hit in the result.
    places = read.select("id", "key", "w", F.size("w").alias("n"), F.explode(F.expr("sequence(0, size(w))")).alias("at"))
    hashes = F.array(*(F.when(F.col("at") + n <= F.col("n"), _hash("w", F.col("at"), n)) for n in sizes),
                     F.when(F.col("at") == F.col("n"), F.lit(0).cast("long")))
    places = places.select("id", "key", "w", "n", "at", F.explode(hashes).alias("look")).filter("look IS NOT NULL")
    same = (F.col("look") == F.col("hash")) & (F.expr("slice(w, at + 1, size)") == F.col("gram")) & (F.col("at") < F.col("n"))
    found = places.join(grams, same, "left").filter("gram IS NOT NULL OR at = n")

    # Rows with the same id and text have the same result: counted here, repeated at the end.
    found = found.select("id", "key", "n", "at", "size", "items", (F.col("at") == F.col("n")).cast("long").alias("row"))
    result = found.groupBy("id", "key", "n").agg(
        F.sum("row").alias("rows"),
        F.collect_set(F.when(F.col("size").isNotNull(), F.struct("at", "size"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    hits = F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["size"] - 1)))))
    return (result.withColumn("hits", hits)
            .withColumn("again", F.explode(F.expr("sequence(1L, rows)")))
            .select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_words"),
                    F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                    (F.size("hits") > 0).alias("contaminated"), "hits", "key"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; columns unchanged."""
    marked = _marked(docs, benchmark, id_col, text_col).filter("contaminated")
    marked = marked.select(F.col(id_col).alias("_leaked"), F.col("key").alias("_key")).distinct()
    # An id may be null or stand for several texts, so the text counts too.
    same = docs[id_col].eqNullSafe(marked["_leaked"]) & (F.xxhash64(docs[text_col]) == marked["_key"])
    return docs.join(marked, same, "left_anti")


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in all ``documents``."""
    return contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark")).drop("hits")
