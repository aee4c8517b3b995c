"""Packing documents into fixed-length sequences by reciprocal-capacity classes.

A piece belongs to class k when k of them fit in one sequence and k + 1 don't.
Every sequence of class k takes exactly k pieces, so each worker fills its
sequences on its own and holds one open sequence per class. Documents are cut
so that nearly all tokens lie in pieces of exactly ``capacity // k``, which
leaves less than k tokens of padding in a sequence. What is in open sequences
when a worker ends is cut to full sequences and then to powers of two, which
need no padding.

Defined results: a null or empty text is one piece with the end id alone; an
empty table gives no pieces; repeated rows are packed once each.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.tokens import chunks, encoder, tokenizer_path
from verdant.sources.tables import read_table

CAPACITY = 2048
WHOLE = 64  # pieces up to this length aren't cut any further
END_ID = 1
TOKENIZER = "byte_bpe_50k.json"
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def cut(length: int, capacity: int = CAPACITY, whole: int = WHOLE) -> list[int]:
    """Lengths of a document's pieces: the largest ``capacity // k`` that fits, again and again."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest > whole:
        size = capacity // -(-capacity // rest)
        pieces.append(size)
        rest -= size
    return pieces + [rest] * (rest > 0)


class Packer:
    """One worker's open sequences. A piece is (doc_id, start, doc_tokens, ids)."""

    def __init__(self, worker: int, capacity: int = CAPACITY):
        self.capacity, self.next_id = capacity, worker << 40
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, total, ids in pieces:
            yield doc, start, len(ids) // 4, total, self.next_id, offset, ids
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc: int | None, ids: bytes) -> Iterator[tuple]:
        """Place a document; yields the pieces of the sequences that it fills."""
        start, total = 0, len(ids) // 4
        for size in cut(total, self.capacity):
            k = self.capacity // size
            held = self.open.setdefault(k, [])
            held.append((doc, start, total, ids[4 * start:4 * (start + size)]))
            start += size
            if len(held) == k:
                yield from self._close(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Pieces of the sequences that are still open, joined and cut anew."""
        rest = [piece for k in sorted(self.open) for piece in self.open[k]]
        left = sum(len(piece[3]) // 4 for piece in rest)
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            taken = []
            while room:
                doc, start, total, ids = rest.pop(0)
                size = min(room, len(ids) // 4)
                taken.append((doc, start, total, ids[:4 * size]))
                if 4 * size < len(ids):
                    rest.insert(0, (doc, start + size, total, ids[4 * size:]))
                room -= size
            yield from self._close(taken)
        self.open = {}


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document, place in the document, sequence, place there and ids
    (little-endian unsigned 32-bit integers)."""
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encode, packer = encoder(tokenizer).encode, Packer(TaskContext.get().partitionId(), capacity)

        def table(rows):
            columns = list(zip(*rows, strict=True)) or [()] * 7
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())],
                                   names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            ids, at = batch.column(0).to_pylist(), 0
            for texts in chunks(x.as_py() for x in batch.column(1)):
                rows = []
                for packed in encode(texts):
                    rows += packer.add(ids[at], packed + end)
                    at += 1
                yield table(rows)
        yield table(list(packer.finish()))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, PIECES)


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces with a checksum of their ids in place of the ids."""
    pieces = pack_documents(docs, tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2048 tokens."""
    return packed_pieces(read_table(spark, base, "documents"), tokenizer_path(TOKENIZER))
