"""Near-duplicate documents by Order MinHash and banded alignment.

A document is its sequence of five-word shingles, labelled by occurrence. Each
of several hash functions picks the ``KEPT`` smallest of them and keeps their
text order, so that documents share a sketch when they are close in edits, not
only in content. Documents that share a sketch form a bucket. Two documents are
compared by an alignment of their shingle sequences within a band around the
diagonal; they are similar when the aligned part is at least ``SIMILAR`` of both
together. Linked documents form a class.

The comparisons run in two steps. First each bucket's hub, the member that shares
most sketches with others, is compared with the other members; this joins a large
group of copies with as many comparisons as it has members. Then, in buckets that
still hold several classes, members of different classes are compared. So any two
documents of a bucket are compared or known to be of one class.

Each document carries a parity sketch: every shingle flips one of its bits, so two
sketches differ in no more bits than the documents do in shingles. Pairs that
differ in too many can't be similar, and their texts are never moved.

Defined results: texts of fewer than five words are one shingle; texts without
words (null, empty) are one class; the smallest id names the class and its
document stays (of several texts under that id, one); null ids come last; rows
with the same id and text stay or go together.
Nodes are 64-bit hashes: with 30 billion texts some 25 pairs would be mixed up.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.sizing import broadcast_if_small
from verdant.sources.tables import read_table

SIMILAR = 0.8
SHINGLE = 5
FUNCTIONS = 24
KEPT = 6  # so many equal picks are rare below the limit, and 24 tries find 99.9 % of the pairs at 0.8
PARITY = [f"p{k}" for k in range(16)]  # columns of 64 bits each
BLOCK = 4096  # members of a bucket that one task compares with the others
ROUNDING = 1e-9
_ODD = np.random.default_rng(7).integers(1, 1 << 63, FUNCTIONS + SHINGLE + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """The hashes of a text's shingles in order. Repeats get different hashes.

    Uses ``hash``, which gives the same values on all of Spark's Python workers.
    """
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    size = min(SHINGLE, len(words))
    count = len(words) - size + 1
    out = _mix(sum(hashes[k:k + count] * _ODD[k] for k in range(size)))
    order = np.argsort(out, kind="stable")
    same = np.flatnonzero(out[order][1:] == out[order][:-1]) + 1
    if len(same):
        place = np.arange(count)
        starts = np.ones(count, bool)
        starts[same] = False
        nth = place - np.maximum.accumulate(np.where(starts, place, 0))
        again = nth > 0  # a shingle's first occurrence keeps its hash, as in a text that has it once
        out[order[again]] = _mix(out[order[again]] + nth[again].astype(np.uint64) * _ODD[-1])
    return out


def sketches(hashes: np.ndarray) -> np.ndarray:
    """One key for each hash function: its smallest shingles, in text order."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    size = min(KEPT, len(hashes))
    picked = np.empty((FUNCTIONS, size), np.int64)
    for k in range(FUNCTIONS):
        values = _mix(hashes * _ODD[SHINGLE + k])
        picked[k] = np.argpartition(values, size - 1)[:size]
    picked.sort(axis=1)
    keys = np.arange(FUNCTIONS, dtype=np.uint64)
    for column in hashes[picked].T:
        keys = _mix(keys * _ODD[0] + column)
    return keys.astype(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILAR) -> float:
    """Share of two shingle sequences that aligns in order; 0 where it can't reach ``least``."""
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not total:
        return 0.0
    band = total - 2 * least / (1 + least) * total  # more shingles can't be out of line
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    aligned = len(j)
    if aligned / (total - aligned) < least:
        return 0.0
    if (np.diff(j) < 0).any():  # the longest increasing run of matches
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        aligned = len(tails)
    return aligned / (total - aligned)


def parity(hashes: np.ndarray) -> np.ndarray:
    """One bit for each slot: whether an odd number of the shingles falls into it."""
    slots = np.bincount((hashes >> np.uint64(20)).astype(np.int64) % (64 * len(PARITY)), minlength=64 * len(PARITY))
    return np.packbits((slots & 1).astype(np.uint8)).view(np.int64)


def _sketched(docs: DataFrame) -> DataFrame:
    """``node``, ``id``, ``n`` (shingles), ``keys`` and the parity sketch of each row of (node, id, text)."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            rows = [shingles(x.as_py()) for x in batch.column("text")]
            bits = np.array([parity(x) for x in rows], np.int64).reshape(len(rows), len(PARITY))
            yield pa.record_batch([
                batch.column("node"), batch.column("id"), pa.array([len(x) for x in rows], pa.int64()),
                pa.array([sketches(x) for x in rows], pa.list_(pa.int64())), *(pa.array(x) for x in bits.T),
            ], names=["node", "id", "n", "keys", *PARITY])

    return docs.mapInArrow(run, "node long, id long, n long, keys array<long>, " + ", ".join(f"{p} long" for p in PARITY))


def _verified(pairs: DataFrame, least: float) -> DataFrame:
    """The classes (a, b) of the pairs whose texts ``text`` and ``other`` are similar."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            good, last, kept = [], None, None
            for one, two in zip(batch.column("text"), batch.column("other"), strict=True):
                other = two.as_py()
                if other != last or kept is None:  # a hub's pairs come together
                    last, kept = other, shingles(other)
                good.append(similarity(shingles(one.as_py()), kept, least) >= least)
            yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.select("a", "b", "text", "other").mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node linked to it, for all nodes of the links (a, b)."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ends = both.toDF("node", "b").distinct().checkpoint()
    roots = ends.groupBy("node").agg(F.least(F.min("b"), F.col("node")).alias("root")).checkpoint()
    while True:
        # Every node takes the smallest root around it, and then what that one has taken.
        near = (ends.join(roots.toDF("b", "near"), "b").select("node", "near")
                .union(roots.select("node", "root")).groupBy("node").agg(F.min("near").alias("next")))
        ahead = near.select(F.col("node").alias("next"), F.col("next").alias("far"))
        step = near.join(ahead, "next").select("node", F.least("next", "far").alias("new"))
        step = step.join(roots, "node").select("node", "new", "root").checkpoint()
        roots = step.select("node", F.col("new").alias("root"))
        if step.filter("new != root").isEmpty():
            return roots


def _may_match(least: float) -> Column:
    """Whether the lengths and parity sketches of ``x`` and ``y`` allow them to be similar."""
    n, m = F.col("x.n"), F.col("y.n")
    differ = sum(F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in PARITY)
    return (n >= least * m) & (m >= least * n) & (differ <= (1 - least) / (1 + least) * (n + m) + ROUNDING)


def _links(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    """The classes (a, b) that the similar ones among the pairs (one, two, a, b) link."""
    pairs = pairs.distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("one", "two")).alias("node")).distinct().join(nodes.select("node", "id"), "node")
    texts = rows.join(broadcast_if_small(wanted), ["node", "id"], "left_semi").select("node", "text")
    with_texts = pairs.join(texts.toDF("one", "text"), "one").join(texts.toDF("two", "other"), "two")
    return _verified(with_texts, least).distinct().checkpoint()


def _hub_pairs(members: DataFrame, least: float) -> DataFrame:
    """Each member of a bucket with the bucket's hub."""
    hubs = members.groupBy("key").agg(F.max(F.struct("degree", "node", "n", *PARITY)).alias("hub"))
    hubs = hubs.select("key", "hub.*")
    pairs = members.alias("x").join(hubs.alias("y"), "key").filter((F.col("x.node") != F.col("y.node")) & _may_match(least))
    # The one with more neighbours comes second, so that a hub's pairs meet in one place.
    ends = [F.struct(f"{side}.degree", f"{side}.node") for side in "xy"]
    pairs = pairs.select(F.least(*ends)["node"].alias("one"), F.greatest(*ends)["node"].alias("two"))
    return pairs.select("one", "two", F.col("one").alias("a"), F.col("two").alias("b"))


def _class_pairs(members: DataFrame, least: float) -> DataFrame:
    """The members of different classes that share a bucket.

    Those outside a bucket's largest class are compared with all others, so a
    large class costs nothing by itself. A large bucket is split into blocks.
    """
    sizes = members.groupBy("key", "root").agg(F.count("*").alias("rows"))
    mixed = sizes.groupBy("key").agg(F.max(F.struct("rows", "root"))["root"].alias("top"), F.sum("rows").alias("rows"),
                                     F.count("*").alias("classes")).filter("classes > 1")
    mixed = mixed.select("key", "top", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks"))
    members = members.join(mixed, "key").drop("degree").checkpoint()
    some = members.filter("root != top").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = members.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    once = (F.col("y.root") == F.col("y.top")) | (F.col("x.node") < F.col("y.node"))
    pairs = some.alias("x").join(every.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.block") == F.col("y.block"))
                                 & (F.col("x.root") != F.col("y.root")) & once & _may_match(least))
    ends = [F.struct(f"{side}.node", f"{side}.root") for side in "xy"]
    pairs = pairs.select(F.least(*ends).alias("x"), F.greatest(*ends).alias("y"))
    return pairs.select(F.col("x.node").alias("one"), F.col("y.node").alias("two"),
                        F.col("x.root").alias("a"), F.col("y.root").alias("b"))


def _linked(members: DataFrame, nodes: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    """``nodes`` with the ``root`` of their class, from the buckets' ``members``."""
    for candidates in (_hub_pairs, _class_pairs):
        links = _links(candidates(members, least), nodes, rows, least)
        if not links.isEmpty():
            moved = components(links).toDF("root", "to")
            members, nodes = (x.join(moved, "root", "left").withColumn("root", F.coalesce("to", "root")).drop("to").checkpoint()
                              for x in (members, nodes))
    return nodes


def _node(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def near_duplicates(docs: DataFrame, least: float = SIMILAR, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``class_id`` (its smallest id), ``class_size`` (rows) and ``kept``."""
    return _classified(docs, least, id_col, text_col).drop("node")


def _classified(docs: DataFrame, least: float, id_col: str, text_col: str) -> DataFrame:
    """``near_duplicates`` with the ``node`` of each row's text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(_node(text_col).alias("node"), F.col(id_col).cast("long").alias("id"), text.alias("text"))
    sketched = _sketched(rows).checkpoint()
    # One node for all copies of a text; its smallest id stands for it.
    same = F.any_value(F.struct("n", "keys", *PARITY)).alias("same")
    nodes = sketched.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("rows"), same)
    nodes = nodes.select("node", "id", "rows", "same.*").checkpoint()
    keys = nodes.select("node", F.explode("keys").alias("key"))

    shared = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    keys = keys.join(shared, "key").checkpoint()
    degree = keys.groupBy("node").agg(F.sum("members").alias("degree"))
    described = nodes.select("node", F.col("node").alias("root"), "n", *PARITY).join(degree, "node")
    keys = keys.select("key", "node").join(described, "node").checkpoint()
    members = _linked(keys, nodes.select("node", "id", "rows", F.col("node").alias("root")), rows, least)
    classes = members.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("first"),
                                          F.sum("rows").alias("class_size"))
    found = members.select("node", "root").join(classes, "root").drop("root")
    kept = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("node") == F.col("first.node"))
    return sketched.select("node", "id").join(found, "node").select(
        F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "class_size", kept.alias("kept"), "node")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class; columns unchanged."""
    gone = _classified(docs, SIMILAR, id_col, text_col).filter(~F.col("kept"))
    gone = gone.select(F.col(id_col).alias("_gone"), F.col("node").alias("_node")).distinct()
    # An id may be null or stand for several texts, so the text counts too.
    same = docs[id_col].cast("long").eqNullSafe(gone["_gone"]) & (_node(text_col) == gone["_node"])
    return docs.join(gone, same, "left_anti")


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Classes of near-duplicates among all ``documents``."""
    return near_duplicates(read_table(spark, base, "documents"))
