"""How filters interact: what each removes, in every order in which they could run.

A row is removed by the first filter that it fails, so the order decides which
filter gets the credit. The filters run so far are a state; running one more is
an edge to the next state. Rows removed on an edge are counted once and serve
all orders through it: the step counts of each order are read from the edges
along its path, and a filter's Shapley value weights its edges with the number
of orders that take them, the paths that reach an edge times those that leave it.

Defined results: a null part counts as the empty string; rows without labels
count as neither good nor toxic; every part has all orders and steps, zeros
included; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def lattice_edges(filters: str) -> list[tuple[int, str, int]]:
    """All edges (state before, filter, number of orders that take it); a state is a sum of filter bits."""
    full = (1 << len(filters)) - 1
    reach, leave = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reach[state] = sum(reach[state & ~(1 << k)] for k in range(len(filters)) if state >> k & 1)
    for state in range(full - 1, -1, -1):
        leave[state] = sum(leave[state | 1 << k] for k in range(len(filters)) if not state >> k & 1)
    return [(state, letter, reach[state] * leave[state | 1 << k])
            for state in range(full + 1) for k, letter in enumerate(filters) if not state >> k & 1]


def order_steps(filters: str) -> list[tuple[str, int, int, str]]:
    """Every order's steps (order, step, state before, filter)."""
    return [("".join(order), step + 1, sum(1 << filters.index(x) for x in order[:step]), letter)
            for order in permutations(filters) for step, letter in enumerate(order)]


def audit(failures: DataFrame, filters: str) -> DataFrame:
    """Counts per part, order and step.

    ``failures`` has rows of ``part``, ``fails`` (the sum of bits ``1 << k`` of
    the filters failed, in the order of ``filters``), ``n``, ``good`` and
    ``toxic``. The result has one row per order, so it suits a handful of filters.
    """
    spark = failures.sparkSession
    # At most 2 ** len(filters) rows a part go on from here.
    counted = failures.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    edges = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(letter).alias("filter"), F.lit(1 << filters.index(letter)).alias("bit"),
                               F.lit(orders).alias("orders")) for state, letter, orders in lattice_edges(filters)])
    before, fails = F.col("fails").bitwiseAND(F.col("edge.state")) != 0, F.col("fails").bitwiseAND(F.col("edge.bit")) != 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    steps = (counted.select("*", F.explode(edges).alias("edge")).groupBy("part", "edge").agg(
        total(~before & ~fails).alias("kept"), total(~before & fails).alias("removed"), total(before & fails).alias("redundant"),
        total(F.col("fails") == F.col("edge.bit")).alias("unique_fails"),
        total(~before & fails, "good").alias("good_lost"), total(~before & fails, "toxic").alias("toxic_lost"))
        .select("part", "edge.state", "edge.filter", "edge.orders", *COUNTS))
    credit = steps.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    orders = spark.createDataFrame(order_steps(filters), "filter_order string, step int, state int, filter string")
    return (steps.join(credit, ["part", "filter"]).join(F.broadcast(orders), ["state", "filter"])
            .select("part", "filter_order", "step", *COUNTS, "shapley"))


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What ``docs`` fail, counted by text, part and labels, as ``audit`` reads it.

    A: under 100 words. B: under 80 % distinct words. C: over 10 % capitals.
    D: one of ``#$%&*|``. E: a row with a smaller id has the same text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, SPACE), "").alias("words"))
    size, length = F.size("words"), F.length("text")
    checks = [size < 100, 100 * F.size(F.array_distinct("words")) < 80 * size,
              100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 10 * length, F.col("text").rlike("[#$%&*|]")]
    fails = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(checks)), F.lit(0))
    judged = words.select("doc_id", "part", F.sha2("text", 256).alias("sha"), fails.alias("fails"))

    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["part", "fails", "good", "toxic"]
    rows = (judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
            .groupBy("sha", "doc_id", *kind).agg(F.count("*").alias("n")))
    # A text has few kinds of rows, however often it occurs; only those with its smallest id pass E.
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "n")
    texts = rows.groupBy("sha", *kind).agg(F.sum("n").alias("n"), F.min(first).alias("first"))
    smallest = F.min(F.struct("first.none", "first.doc_id")).over(Window.partitionBy("sha"))
    passing = F.when(F.struct("first.none", "first.doc_id").eqNullSafe(F.col("smallest")), F.col("first.n")).otherwise(0)
    split = F.array(F.struct(F.col("fails").alias("fails"), passing.alias("n")),
                    F.struct((F.col("fails") + (1 << len(checks))).alias("fails"), (F.col("n") - passing).alias("n")))
    return (texts.withColumn("smallest", smallest).select("part", "good", "toxic", F.explode(split).alias("split"))
            .select("part", "split.fails", "split.n", (F.col("good") * F.col("split.n")).alias("good"),
                    (F.col("toxic") * F.col("split.n")).alias("toxic")))


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """All orders of the five text filters over ``documents``, per language."""
    return audit(text_failures(read_table(spark, base, "documents"), read_table(spark, base, "labels")), "ABCDE")
