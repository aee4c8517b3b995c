"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base)``: the documents that the stage before
it kept, and the folder with the tables ``labels`` and ``benchmark``. Every
stage is written as Parquet and read back before the next one starts, so a
lost executor never costs more than the current stage.

Run it with ``python corpus_pipeline.py FOLDER``; it prints where the
sequences are.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import decontaminate, line_dedup, near_dedup, packing, toxicity
from verdant.llm.tokens import tokenizer_path
from verdant.session import local_session, run_folder
from verdant.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    # The classifier learns from the labelled documents of the whole table.
    model = toxicity.train_on_tables(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    return toxicity.scored(docs, model, to="_score").filter(F.col("_score") < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without lines that an earlier document has, up to small changes."""
    return _measured(docs, line_dedup.without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.without_benchmark(docs, read_table(spark, base, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048."""
    return packing.pack_documents(docs, tokenizer_path(packing.TOKENIZER))


def _measured(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``n_chars`` again after a change of the text, where the table has it."""
    if "n_chars" not in docs.columns:
        return changed
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", length).select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, f"corpus/{name}")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = local_session(app="corpus")
    print(run(session, sys.argv[1]).inputFiles()[0].rpartition("/")[0])
