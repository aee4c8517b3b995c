"""Compressed storage of token ids with random access, by Re-Pair grammars.

Documents are written in id order. Each block of about a million ids is
compressed on its own: frequent neighbouring pairs are replaced by new symbols
again and again. A block keeps its rules, the number of ids that each symbol
stands for, the remaining symbols and the length of each document, so one
document can be decoded without the rest of its block.

The file format is a Parquet data set with one row per block, written by
Spark, so a lost executor's blocks are simply written again.

Defined results: null and empty texts hold the end id alone; null ids come
first; repeated rows are stored once each, in a stable order; an empty table
gives an empty store.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.tokens import chunks, encoder, tokenizer_path
from verdant.session import run_folder
from verdant.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 20
ROUNDS = 5  # passes over a block; each replaces all pairs that are frequent at that time
LEAST = 16  # occurrences that make a rule worth its space
SLOT_BITS = 20
BLOCKS = ("shard int, block int, doc_ids array<bigint>, lengths array<bigint>, n_ids long, first_symbol long, "
          "rules binary, symbol_lengths binary, symbols binary")


def compress(ids: np.ndarray, first_symbol: int, rounds: int = ROUNDS, least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: the rules (a left and a right symbol each, numbered from ``first_symbol``) and what remains of ``ids``.

    Pairs are counted in hash slots; a slot stands for one of its pairs, and only that one is replaced.
    """
    rules = [np.zeros((0, 2), np.uint32)]
    seq = ids.astype(np.uint32)
    for _ in range(rounds):
        if len(seq) < 2:
            break
        left, right = seq[:-1], seq[1:]
        slot = ((left * np.uint32(0x9E3779B1)) ^ (right * np.uint32(0x85EBCA77))) >> np.uint32(32 - SLOT_BITS)
        frequent = np.bincount(slot, minlength=1 << SLOT_BITS) >= least
        at = np.flatnonzero(frequent[slot])
        pair_of = np.zeros((1 << SLOT_BITS, 2), np.uint32)
        pair_of[slot[at], 0], pair_of[slot[at], 1] = left[at], right[at]
        at = at[(pair_of[slot[at], 0] == left[at]) & (pair_of[slot[at], 1] == right[at])]
        # In a run of overlapping pairs every second one is replaced.
        new_run = np.ones(len(at), bool)
        new_run[1:] = np.diff(at) > 1
        place = np.arange(len(at))
        at = at[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
        worth = np.bincount(slot[at], minlength=1 << SLOT_BITS) >= least
        at = at[worth[slot[at]]]
        if not len(at):
            break
        number = np.cumsum(worth) - 1 + first_symbol + sum(map(len, rules))
        rules.append(pair_of[worth])
        seq[at] = number[slot[at]]
        seq = np.delete(seq, at + 1)
    return np.concatenate(rules), seq


def symbol_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The number of ids that each rule's symbol stands for."""
    lengths = np.zeros(len(rules), np.uint32)
    todo = np.arange(len(rules))
    while len(todo):  # a rule only uses earlier ones, so each pass settles the next level
        sides = rules[todo].astype(np.int64) - first_symbol
        known = np.where(sides < 0, 1, lengths[np.maximum(sides, 0)])
        ready = (known > 0).all(axis=1)
        lengths[todo[ready]] = known[ready].sum(axis=1)
        todo = todo[~ready]
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    while (rule := symbols >= first_symbol).any():
        begin = np.cumsum(1 + rule) - (1 + rule)
        out = np.empty(len(symbols) + int(rule.sum()), np.uint32)
        out[begin] = symbols
        pairs = rules[symbols[rule] - first_symbol]
        out[begin[rule]], out[begin[rule] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def decode_range(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block; only the symbols that cover them are expanded."""
    first = block["first_symbol"]
    rules = np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
    symbols = np.frombuffer(block["symbols"], "<u4")
    each = np.ones(len(symbols), np.int64)
    rule = symbols >= first
    each[rule] = np.frombuffer(block["symbol_lengths"], "<u4")[symbols[rule] - first]
    ends = np.cumsum(each)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], rules, first)[start - skipped:stop - skipped]


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, first_symbol: int = 1 << 16,
                id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the blocks to ``path`` in ascending id order."""
    end = end_id.to_bytes(4, "little")

    def blocks(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encode, shard = encoder(tokenizer).encode, TaskContext.get().partitionId()
        doc_ids, packed, size, number = [], [], 0, 0

        def block():
            ids = np.frombuffer(b"".join(packed), "<u4")
            rules, symbols = compress(ids, first_symbol)
            values = [shard, number, doc_ids, [len(x) // 4 for x in packed], len(ids), first_symbol,
                      rules.astype("<u4").tobytes(), symbol_lengths(rules, first_symbol).astype("<u4").tobytes(),
                      symbols.astype("<u4").tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(),
                     pa.binary(), pa.binary(), pa.binary()]
            names = [x.split()[0] for x in BLOCKS.split(", ")]
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)

        for batch in batches:
            ids, at = batch.column(0).to_pylist(), 0
            for texts in chunks(x.as_py() for x in batch.column(1)):
                for x in encode(texts):
                    doc_ids.append(ids[at])
                    packed.append(x + end)
                    size += len(packed[-1]) // 4
                    at += 1
                    if size >= BLOCK_IDS:
                        yield block()
                        doc_ids, packed, size, number = [], [], 0, number + 1
        if packed:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    rows.select("doc_id", "text").mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per block first, then per shard, so the single-task window sees as many rows as there were tasks.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.select("shard", "block", "n_ids")
              .withColumn("block_start", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
              .join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("begin")))

    def documents(batches):
        import pyarrow as pa

        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                ids = decode_range(row, 0, row["n_ids"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.record_batch([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["begin"], pa.int64()),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    joined = blocks.join(starts, ["shard", "block"])
    return joined.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def stored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write all ``documents`` to a new store and read them back with a checksum of their ids."""
    path = run_folder(spark, "token_store")
    write_store(read_table(spark, base, "documents"), path, tokenizer_path(TOKENIZER))
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
