"""Token counts by section from one encoding of the whole document.

Every document is encoded once, with the character span of each token. The
spans are joined to the intervals of the document's sections, here its lines
with their line end. A token that crosses section boundaries counts for the
section that holds most of its characters, the earlier one when equal, so the
counts of a document's sections add up to its tokens.

Defined results: a null or empty text is one section without tokens; repeated
rows are counted once each; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.tokens import chunks, encoder, tokenizer_path
from verdant.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def line_starts(text: str) -> np.ndarray:
    """The starts of a text's lines; the last line end starts no new section."""
    starts = np.cumsum([0] + [len(x) + 1 for x in text.split("\n")][:-1])
    return starts[:-1] if len(starts) > 1 and starts[-1] == len(text) else starts


def attribute(starts: np.ndarray, length: int, spans: np.ndarray) -> np.ndarray:
    """Tokens of each section, by the rule above. ``spans``: a row of start and end for each token."""
    ends = np.append(starts[1:], length)
    first = np.searchsorted(starts, spans[:, 0], "right") - 1
    last = np.maximum(first, np.searchsorted(starts, spans[:, 1], "left") - 1)
    section = first.copy()
    for k in np.flatnonzero(last > first):  # the few that cross a boundary
        own = np.arange(first[k], last[k] + 1)
        section[k] = own[np.argmax(np.minimum(ends[own], spans[k, 1]) - np.maximum(starts[own], spans[k, 0]))]
    return np.bincount(section, minlength=len(starts))


def section_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens`` and ``sections``, each with its start, length and tokens."""

    def count(batches):
        import pyarrow as pa

        encode = encoder(tokenizer, spans=True).encode
        for batch in batches:
            ids, at = batch.column(0), 0
            for texts in chunks(x.as_py() for x in batch.column(1)):
                rows = []
                for text, packed in zip(texts, encode(texts), strict=True):
                    spans = np.frombuffer(packed, "<u4").reshape(-1, 2).astype(np.int64)
                    starts = line_starts(text)
                    tokens = attribute(starts, len(text), spans)
                    rows.append((len(spans), starts, np.diff(np.append(starts, len(text))), tokens))
                kinds = [pa.int64()] + [pa.list_(pa.int64())] * 3
                yield pa.record_batch([ids.slice(at, len(rows))] + [
                    pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)
                ], names=["doc_id", "n_tokens", "starts", "lengths", "tokens"])
                at += len(rows)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(count, "doc_id long, n_tokens long, starts array<long>, lengths array<long>, tokens array<long>")
    return counted.select("doc_id", "n_tokens", F.arrays_zip("starts", "lengths", "tokens").alias("sections"))


def document_line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each line of all ``documents``: one row per line."""
    counted = section_tokens(read_table(spark, base, "documents"), tokenizer_path(TOKENIZER))
    return counted.select("doc_id", F.posexplode("sections").alias("section", "s")).select(
        "doc_id", "section", F.col("s.starts").alias("start"), F.col("s.lengths").alias("length"),
        F.col("s.tokens").alias("n_tokens"))
