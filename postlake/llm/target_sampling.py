"""Draws documents so that the sample resembles a target collection in the words it uses.

Features (words, or runs of several) are hashed into buckets. A bucket's gain says how much more
often the target uses it than all documents do, and a document weighs the sum of the gains of its
features, looked up in one array. Adding random Gumbel noise to the weights and taking the highest
scores draws without replacement, each document in proportion to its importance.

The lowest score that is drawn is found without sorting all documents. Each partition sends the
median of its remaining keys; the median of these, weighted by how many keys remain in each
partition, has at least a quarter of all keys on either side, and one side is discarded. That
repeats until the exact key is met. Only the documents drawn are then sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.catalog import read, work_root

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
CACHED_FEATURES = 1 << 20
#: Lower-cases A-Z and turns every ASCII character that is neither letter nor digit into a space.
_FOLD = bytes(code if code >= 128 or chr(code).isalnum() else 32 for code in bytes(range(256)).lower())


class FeatureBuckets(dict):
    """The bucket of each feature, remembered for the features met last."""

    def __init__(self, buckets: int) -> None:
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= CACHED_FEATURES:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket

    def of(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """The number of words, and the buckets of all runs of 1 to `longest` words."""
        words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
        features = list(words)
        for width in range(2, longest + 1):
            features += [b" ".join(words[k:k + width]) for k in range(len(words) - width + 1)]
        return len(words), np.fromiter(map(self.__getitem__, features), dtype=np.int64, count=len(features))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = FeatureBuckets(buckets), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount(known.of(text.as_py(), longest)[1], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", "n"])

    found = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n")).collect())
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in found:
        total[bucket] = n
    return total


def bucket_gains(have: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Per bucket a thousand times the logarithm of its share in the target over its share in the documents, rounded down."""
    buckets, have_total, wanted_total = len(have), int(have.sum()), int(wanted.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (have_total + buckets) / ((s + 1) * (wanted_total + buckets))))
                     for s, t in zip(have.tolist(), wanted.tolist())], dtype=np.int64)


def noise(doc_id: int, seed: int = SEED) -> int:
    """A thousand times a standard Gumbel number that depends on the seed and the id alone, rounded down."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of each row; the score is null without a doc_id."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FeatureBuckets(len(shared.value))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                n_words, found = known.of(text.as_py(), longest)
                weight = int(shared.value[found].sum())
                rows.append((doc_id, n_words, len(found), weight, None if doc_id is None else weight + noise(doc_id, seed)))
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] if rows else
                                             [pa.array([], pa.int64())] * 5,
                                             names=["doc_id", "n_words", "n_features", "weight", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long"))


def _key(place, doc_id) -> Column:
    """Keys compare like the drawing order: the highest score first, then the smallest doc_id."""
    return F.struct(F.lit(place).cast("long").alias("place"), F.lit(doc_id).cast("long").alias("doc_id"))


def _medians(keys: DataFrame, pivot: tuple[int, int] | None) -> dict[int, list[tuple[tuple[int, int], int]]]:
    """Per side of the pivot (-1 before, 0 equal, 1 after) each partition's median key and number of keys."""

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([batch.column(c).to_numpy() for c in ("place", "doc_id")], axis=1) for batch in batches]
        rows = np.concatenate(parts) if parts else np.zeros((0, 2), np.int64)
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        side = np.ones(len(rows), dtype=np.int64)
        if pivot is not None:
            place, doc_id = rows.T
            side = np.where(place == pivot[0], np.sign(doc_id - pivot[1]), np.sign(place - pivot[0]))
        found = [(s, len(own), *own[len(own) // 2].tolist()) for s in (-1, 0, 1) if len(own := rows[side == s])]
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], pa.int64()) for k in range(4)],
                                         names=["side", "n", "place", "doc_id"])

    sides: dict[int, list[tuple[tuple[int, int], int]]] = {-1: [], 0: [], 1: []}
    for side, n, place, doc_id in keys.mapInArrow(halve, "side long, n long, place long, doc_id long").collect():
        sides[side].append(((place, doc_id), n))
    return sides


def key_at(keys: DataFrame, rank: int) -> tuple[int, int]:
    """The key at position `rank`, from 1, among all rows (place, doc_id), which must be checkpointed.

    The driver receives at most three rows per partition and round.
    """
    stored = left = None
    sides = _medians(keys, None)
    medians = sides[1]
    while True:
        left = sum(n for _, n in medians)
        stored = stored or left
        if 8 * left < stored:
            keys, stored = keys.checkpoint(), left
        seen = 0
        for pivot, n in sorted(medians):
            seen += n
            if 2 * seen >= left:
                break
        sides = _medians(keys, pivot)
        before, equal = (sum(n for _, n in sides[side]) for side in (-1, 0))
        if before < rank <= before + equal:
            return pivot
        after = rank > before
        rank -= (before + equal) * after
        medians = sides[1 if after else -1]
        keys = keys.filter(_key(F.col("place"), F.col("doc_id")) > _key(*pivot) if after
                           else _key(F.col("place"), F.col("doc_id")) < _key(*pivot))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, longest: int = 1,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw `percent` per cent of the documents with at least `min_words` words, to resemble the texts of `target`.

    Reads `doc_id` and `text` of `docs` and `text` of `target`; other columns are ignored. Words are runs of letters
    and digits, and of all characters beyond ASCII; A-Z are lower-cased. Returns a row per row of `docs`: doc_id,
    n_features (runs of 1 to `longest` words), weight, score and rank, which is 1, 2, 3... by falling score, then
    rising doc_id, and null for documents not drawn. A null text has no words and weight 0. Rows without a doc_id have
    no score and are never drawn. Rows that repeat a doc_id count as documents of their own.
    """
    work_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = score_documents(docs, gains, longest, seed).checkpoint()
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    keys = scored.filter(eligible).select((-F.col("score")).alias("place"), "doc_id")
    drawn = percent * keys.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    wins = eligible & (_key(-F.col("score"), F.col("doc_id")) <= _key(*key_at(keys, drawn)))
    # The sort leaves each task a range of the scores, in which the generated ids number the rows.
    winners = (scored.filter(wins).select(*columns).orderBy(F.desc("score"), "doc_id")
               .withColumn("at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("at", 33).alias("part")
    starts = (winners.groupBy(part).agg(F.count("*").alias("n"))
              .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start")))
    rank = F.col("start") + F.col("at") % F.lit(1 << 33) + 1
    ranked = (winners.withColumn("part", part).join(starts, "part")
              .select(*columns, F.when(rank <= drawn, rank).alias("rank")))
    return ranked.union(scored.filter(~F.coalesce(wins, F.lit(False))).select(*columns, F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, with ranks for the tenth that is drawn to resemble the benchmark texts."""
    return resample(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
