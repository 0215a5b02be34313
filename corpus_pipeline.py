"""Corpus preparation from raw documents to packed training sequences.

Each stage takes (spark, docs, tables) and returns a DataFrame. `run` writes every stage's result
as Parquet under the session's checkpoint folder and reads it again for the next, so a lost
executor never causes more than the running stage to be repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.catalog import read, run_folder
from postlake.llm import decontamination, line_dedup, ngram_join, packing, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score stays below the cut."""
    labels = read(spark, tables, "labels").filter(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.filter(F.col("score") < toxicity.CUT).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without lines that several documents repeat; n_chars follows the text."""
    cleaned = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs)).select("document.*", "kept", "n_dropped")
    changed = F.col("n_dropped") > 0
    return (cleaned.withColumn("text", F.when(changed, F.col("kept")).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("kept").cast(docs.schema["n_chars"].dataType))
                        .otherwise(F.col("n_chars")))
            .select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near copies."""
    copies = ngram_join.similarity_components(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.benchmark_matches(docs, read(spark, tables, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of all remaining documents, packed into training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table in the folder `tables`; returns the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
