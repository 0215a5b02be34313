"""Line de-duplication across documents that can take documents in and out again.

A line's key is the line without outer white space, A-Z folded to a-z. The index knows exactly
which documents hold which key, and so each key's reference count. Keys held by enough documents
are repeated; per shard of the key space a cuckoo filter holds them. Adding or removing documents
changes the references, and moves a key into or out of its filter when its count passes the limit.

To clean documents, the distinct keys of each block of documents pass the filters, which drops
nearly all keys that are not repeated; the rest are looked up in the exact counts. A key costs one
row per block however many documents hold it, so a very common line is no burden for one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.catalog import read, work_root
from postlake.llm.cuckoo import CuckooFilter, FilterFull
from postlake.llm.words import SPACES

MIN_LENGTH = 20
MIN_DOCS = 3
SHARD_DOCS = 5_000
BLOCK_DOCS = 1_000


def line_keys(text: str | None, min_length: int) -> list[bytes | None]:
    """Per line of the text its 16-byte key, or None where the key has fewer than `min_length` code points."""
    keys = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        line = line.strip(SPACES).lower()
        long = len(line) >= min_length and (line.isascii() or len(line.decode("utf-8", "surrogatepass")) >= min_length)
        keys.append(hashlib.blake2b(line, digest_size=16).digest() if long else None)
    return keys


@dataclass(frozen=True)
class LineIndex:
    """references: doc_id, key, check (the two halves of a line's key). filters: shard, filter.

    Both are ordinary DataFrames; write them as tables to keep the index between runs.
    """

    references: DataFrame
    filters: DataFrame
    shards: int
    min_length: int = MIN_LENGTH
    min_docs: int = MIN_DOCS

    def counts(self) -> DataFrame:
        """key, check, docs (how many hold the line) and last_doc (the largest doc_id among them)."""
        return self.references.groupBy("key", "check").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))

    def repeated(self) -> DataFrame:
        return self.counts().filter(F.col("docs") >= self.min_docs)


def references(docs: DataFrame, min_length: int) -> DataFrame:
    """doc_id, key and check of each distinct line of each document; rows without a doc_id have none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = set(line_keys(text.as_py(), min_length)) - {None}
                ids.append(np.full(len(found), doc_id, dtype=np.int64))
                keys.extend(found)
            halves = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int64)),
                 pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], names=["doc_id", "key", "check"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .filter("doc_id is not null").mapInArrow(find, "doc_id long, key long, check long"))


def _unsigned(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _built_filters(keys: DataFrame, shards: int) -> DataFrame:
    def build(shard: tuple, table: pa.Table) -> pa.Table:
        made = CuckooFilter.of(np.unique(_unsigned(table["key"])))
        return pa.table({"shard": pa.array([shard[0].as_py()], pa.int64()),
                         "filter": pa.array([made.to_bytes()], pa.binary())})

    return (keys.select(F.pmod("key", F.lit(shards)).alias("shard"), "key")
            .groupBy("shard").applyInArrow(build, "shard long, filter binary"))


def build_index(docs: DataFrame, min_length: int = MIN_LENGTH, min_docs: int = MIN_DOCS) -> LineIndex:
    """Index the lines of `docs` (doc_id, text). The number of shards follows the number of documents."""
    shards = docs.count() // SHARD_DOCS + 1
    empty = docs.sparkSession.createDataFrame([], "shard long, filter binary")
    index = LineIndex(references(docs, min_length), empty, shards, min_length, min_docs)
    return replace(index, filters=_built_filters(index.repeated(), shards))


def _changed(before: LineIndex, after: DataFrame) -> LineIndex:
    """The index with other references: keys whose count passed the limit enter or leave the filters."""
    index = replace(before, references=after)
    limit = F.lit(before.min_docs)
    was, now = before.counts(), index.counts()
    passed = (was.select("key", "check", F.col("docs").alias("was"))
              .join(now.select("key", "check", F.col("docs").alias("now")), ["key", "check"], "full")
              .select(F.pmod("key", F.lit(before.shards)).alias("shard"), "key",
                      (F.coalesce("was", F.lit(0)) >= limit).alias("was"), (F.coalesce("now", F.lit(0)) >= limit).alias("now"))
              .filter("was <> now"))

    def update(filters: pa.Table, keys: pa.Table) -> pa.Table:
        if not keys.num_rows:
            return filters
        shard = keys["shard"][0].as_py()
        entering = keys["now"].to_numpy()
        data = None
        if filters.num_rows:
            held = CuckooFilter.from_bytes(filters["filter"][0].as_py())
            held.remove(_unsigned(keys["key"])[~entering])
            try:
                held.add(_unsigned(keys["key"])[entering])
                data = held.to_bytes()
            except FilterFull:
                data = None
        return pa.table({"shard": pa.array([shard], pa.int64()), "filter": pa.array([data], pa.binary())})

    updated = (before.filters.groupBy("shard").cogroup(passed.groupBy("shard"))
               .applyInArrow(update, "shard long, filter binary").checkpoint())
    full = updated.filter("filter is null").select("shard")
    rebuilt = (index.repeated().withColumn("shard", F.pmod("key", F.lit(before.shards)))
               .join(full, "shard", "left_semi"))
    return replace(index, filters=updated.filter("filter is not null").union(_built_filters(rebuilt, before.shards)))


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with further documents."""
    return _changed(index, index.references.union(references(docs, index.min_length)))


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents with these ids had never been added."""
    return _changed(index, index.references.join(doc_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(),
                                                 "doc_id", "left_anti"))


def _repeated_by_block(index: LineIndex, blocks: int) -> DataFrame:
    """block, key, check and last_doc of each repeated line that some document of the block holds."""

    def screen(filters: pa.Table, keys: pa.Table) -> pa.Table:
        if not (filters.num_rows and keys.num_rows):
            return keys.slice(0, 0).select(["block", "key", "check"])
        held = CuckooFilter.from_bytes(filters["filter"][0].as_py())
        return keys.filter(pa.array(held.contains(_unsigned(keys["key"])))).select(["block", "key", "check"])

    held = (index.references.select(F.pmod("key", F.lit(index.shards)).alias("shard"),
                                    F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "key", "check").distinct())
    candidates = (index.filters.groupBy("shard").cogroup(held.groupBy("shard"))
                  .applyInArrow(screen, "block long, key long, check long"))
    return candidates.join(index.repeated().select("key", "check", "last_doc"), ["key", "check"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Remove repeated lines from `docs`, except from the indexed document with the largest doc_id holding them.

    Returns a row per row of `docs`: `document` (all its columns as a struct), `kept` (the lines left,
    joined by newlines), `n_lines` (before) and `n_dropped`. A null or empty text is one empty line.
    Short lines stay, and so do all lines of rows without a doc_id. Rows that repeat a doc_id count
    as separate holders of their lines, but are treated alike.
    """
    work_root(docs.sparkSession)
    blocks = docs.count() // BLOCK_DOCS + 1
    min_length = index.min_length
    rows = docs.select(F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(blocks)).alias("block"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))

    def clean(block: pa.Table, repeated: pa.Table) -> pa.Table:
        halves = np.stack([repeated["key"].to_numpy(), repeated["check"].to_numpy()], axis=1)
        halves = np.ascontiguousarray(halves).tobytes()
        last = dict(zip((halves[i:i + 16] for i in range(0, len(halves), 16)), repeated["last_doc"].to_pylist()))
        kept, lines, dropped = [], [], []
        for doc_id, text in zip(block["doc_id"].to_pylist(), block["text"]):
            text = text.as_py() or ""
            lines.append(text.count("\n") + 1)
            if doc_id is not None and last:
                stays = [last.get(key, doc_id) == doc_id for key in line_keys(text, min_length)]
                if not all(stays):
                    text = "\n".join(line for line, stay in zip(text.split("\n"), stays) if stay)
                dropped.append(len(stays) - sum(stays))
            else:
                dropped.append(0)
            kept.append(text)
        return pa.table({"document": block["document"], "text": block["text"], "kept": pa.array(kept, pa.string()),
                         "n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})

    schema = T.StructType([rows.schema["document"], T.StructField("text", T.StringType()),
                           T.StructField("kept", T.StringType()), T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    cleaned = (rows.groupBy("block").cogroup(_repeated_by_block(index, blocks).groupBy("block"))
               .applyInArrow(clean, schema))
    columns = [(F.col("text") if c == "text" else F.col("document").getField(c)).alias(c) for c in docs.columns]
    return cleaned.select(F.struct(*columns).alias("document"), "kept", "n_lines", "n_dropped")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document how many lines it has and loses, and a digest of the text that is left."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    return (drop_repeated_lines(docs, build_index(docs))
            .select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")))
