"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a source, in ascending id order, are joined
in runs of ``FANOUT`` into one digest each, level by level, until one is left;
the sources' digests are joined likewise into the root. Whoever holds the root
can check any row with the siblings on its way up.

All levels are stored as rows that name their parent. A recursive query climbs
from the leaves to the root: each step joins the parent, appends the siblings
and folds each leaf's digest into theirs. The leaves of one run have the same
siblings from their second step on, so a run climbs as one row.

A node near the root lies above many leaves. It is joined in slices, one for
each ``SLICE`` leaves below it, so no task meets more of them at once.

Defined results: a null has a digest of its own, apart from that of an empty
text; null sources and ids come first; rows with the same source and id are
ordered by their digest; an empty table gives an empty result; texts of any
length are hashed whole; columns that aren't hashed don't matter.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.session import run_folder
from verdant.sources.tables import read_table

FANOUT = 16
SLICE = FANOUT ** 4
DIGEST = 64  # characters of a digest
TOP = "*"  # the tree above the sources; theirs are named "=source", or "" for null

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*values: Column) -> Column:
    """SHA-256 of all values, each after its length in bytes, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _numbered(rows: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """``rows`` with ``at``, their place from 0 in their ``tree``, and ``width``, the rows of that tree.

    Ranges of the sorted rows are numbered apart and shifted by the rows before
    them, so a tree of any size is spread over tasks. The bounds of the ranges
    come from a sample; writing the ranges fixes which rows they hold.
    """
    ranged = _stored(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), path)
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("range", "tree").count().select(
        "range", "tree", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"), F.sum("count").over(tree).alias("width"))
    within = F.row_number().over(Window.partitionBy("range", "tree").orderBy(*order))
    return (ranged.withColumn("within", within).join(parts, ["range", "tree"])
            .withColumn("at", F.col("start") + F.col("within") - 1).drop("range", "within", "start"))


def _levels(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Join ``nodes`` run by run until every tree has one; returns each level with its parents' names."""
    levels: list[DataFrame] = []
    run = Window.partitionBy("tree", "run")
    while True:
        up = F.concat_ws("/", F.lit(str(len(levels) + 1)), "run", "tree")
        linked = (nodes.withColumn("run", F.floor(F.col("at") / FANOUT))
                  .withColumn("place", (F.col("at") % FANOUT).cast("int"))
                  .withColumn("up", F.when(F.col("width") > 1, up))
                  .withColumn("up_leaves", F.sum("leaves").over(run)))
        levels.append(_stored(linked, f"{path}/level-{len(levels)}"))
        below = levels[-1].filter("width > 1")
        if below.isEmpty():
            return levels
        children = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
        nodes = (below.groupBy("tree", "run", "up")
                 .agg(F.array_join(children, "").alias("children"), F.sum("leaves").alias("leaves"), F.max("width").alias("width"))
                 .select("tree", F.col("run").alias("at"), F.ceil(F.col("width") / FANOUT).alias("width"), "leaves",
                         F.col("up").alias("node"), F.sha2("children", 256).alias("digest"), "children"))


def build(rows: DataFrame, path: str) -> DataFrame:
    """Store the manifest of ``rows`` (``id``, ``source``, ``digest``) under ``path`` and return its nodes.

    Every node has its name (``node``), its parent's (``up``, null for the
    root), its ``place`` among the parent's children, the digests of its own
    ``children`` one after another (null for a leaf) and the number of
    ``leaves`` below. Leaves keep all columns of ``rows``. ``source_top`` marks
    the last node of a source.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = _numbered(_stored(rows.withColumn("tree", tree), f"{path}/rows"), ["id", "digest"], f"{path}/ranges")
    leaves = leaves.select("*", F.lit(1).cast("long").alias("leaves"), F.lit(None).cast("string").alias("children"),
                           F.concat_ws("/", F.lit("0"), "at", "tree").alias("node"))
    levels = _levels(leaves, f"{path}/sources")

    def stacked(frames: Sequence[DataFrame]) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

    links = ["at", "width", "run", "place", "up", "up_leaves"]
    tops = stacked([level.filter("width = 1") for level in levels]).drop(*links)
    tops = _numbered(tops.withColumn("of", F.col("tree")).withColumn("tree", F.lit(TOP)), ["of"], f"{path}/tops").drop("of")
    above = _levels(tops, f"{path}/root")
    inner = [level.filter("width > 1") for level in levels]
    return stacked([level.withColumn("source_top", F.lit(False)) for level in inner]
                   + [level.withColumn("source_top", F.lit(k == 0)) for k, level in enumerate(above)])


CLIMB = """
WITH RECURSIVE climb AS (
    SELECT up, up_slices, salt, CAST(NULL AS INT) AS place, CAST(NULL AS STRING) AS run, '' AS siblings,
           CAST(NULL AS STRING) AS subroot, CAST(NULL AS STRING) AS root, leaves
    FROM {runs}
    UNION ALL
    SELECT n.up, n.up_slices, c.salt, n.place,
           coalesce(c.run, n.children),
           CASE WHEN c.run IS NULL THEN '' ELSE
               concat(c.siblings, left(n.children, {digest} * c.place), substr(n.children, {digest} * c.place + {digest} + 1)) END,
           CASE WHEN n.source_top THEN n.digest ELSE c.subroot END,
           n.digest,
           transform(c.leaves, x -> named_struct('id', x.id, 'place', x.place, 'digest', x.digest, 'folded', sha2(concat(
               left(n.children, {digest} * coalesce(c.place, x.place)), x.folded,
               substr(n.children, {digest} * coalesce(c.place, x.place) + {digest} + 1)), 256)))
    FROM climb c JOIN {nodes} n ON c.up = n.node AND pmod(c.salt, c.up_slices) = n.slice
)
SELECT run, siblings, subroot, root, explode(leaves) AS leaf FROM (SELECT * FROM climb LIMIT ALL) WHERE up IS NULL
"""


def proofs(nodes: DataFrame, claimed: str = "digest") -> DataFrame:
    """Climb from every leaf of ``nodes`` to the root, starting from the digest in column ``claimed``.

    Per leaf: ``id``, ``leaf``, ``subroot``, ``root``, ``siblings`` (their
    digests one after another, from the leaf's run up) and ``folded_root``,
    which equals ``root`` only if the claimed digest is the stored one.
    """
    def slices(leaves: str) -> Column:
        return F.ceil(F.col(leaves) / SLICE)

    linked = nodes.withColumn("up_slices", slices("up_leaves"))
    members = F.struct("id", "place", "digest", F.col(claimed).alias("folded"))
    runs = (linked.filter("children IS NULL").groupBy("up", "up_slices").agg(F.collect_list(members).alias("leaves"))
            .withColumn("salt", F.xxhash64("up")))
    inner = (linked.filter("children IS NOT NULL")
             .select("node", "up", "up_slices", "place", "children", "digest", "source_top",
                     F.explode(F.sequence(F.lit(0).cast("long"), slices("leaves") - 1)).alias("slice")))
    climbed = nodes.sparkSession.sql(CLIMB, runs=runs, nodes=inner, digest=DIGEST)
    at = F.col("leaf.place") * DIGEST
    own = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + DIGEST + 1, F.length("run")))
    return climbed.select(
        "leaf.id", F.col("leaf.digest").alias("leaf"),
        F.coalesce("subroot", "leaf.digest").alias("subroot"),
        F.coalesce("root", "leaf.digest").alias("root"),
        F.concat(F.coalesce(own, F.lit("")), "siblings").alias("siblings"),
        F.col("leaf.folded").alias("folded_root"))


def document_proofs(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of ``documents`` and a drill: a fifth of the texts is changed to lower case and must be found out."""
    docs = read_table(spark, base, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select(F.col("doc_id").alias("id"), "source", row_digest(*others, F.col("text")).alias("digest"),
                       row_digest(*others, changed).alias("claimed"))
    nodes = build(rows, run_folder(spark, "merkle_manifest"))
    return proofs(nodes, "claimed").select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
