"""Toxicity scores from the nearest labelled examples.

Terms that labelled toxic texts use far more often than others form the vocabulary. Texts and
examples are TF-IDF vectors over it, with document frequencies from the whole corpus. An inverted
index finds the exact nearest examples by cosine: examples lie in blocks, and each term knows its
greatest weight in each block, so blocks that cannot hold a nearer example are skipped. The
neighbours vote, weighted by their similarity, and the votes of the examples on each other turn
the result into a calibrated score. The neighbours are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.catalog import read, work_root
from postlake.llm.slots import rows_with_ids
from postlake.llm.words import words_in_pieces

MAX_EXAMPLES = 20_000
MAX_TERMS = 2_000
MIN_TOXIC_TEXTS = 3
MIN_TOXIC_SHARE = 0.01
MIN_RATIO = 4.0
NEIGHBOURS = 15
BLOCK = 64
CUT = 0.7

Vector = tuple[tuple[int, ...], tuple[int, ...]]


class TermCounter:
    """Counts of vocabulary terms, given by sorted word hashes, in texts."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms

    def __call__(self, texts: pa.Array) -> Iterator[Vector]:
        """Per text the numbers of its terms and how often it has them."""
        for _, words in words_in_pieces(texts, split_marks=True):
            at = np.minimum(np.searchsorted(self.terms, words.hashes), max(0, len(self.terms) - 1))
            hits = np.flatnonzero(self.terms[at] == words.hashes) if len(self.terms) else at[:0]
            bounds = np.searchsorted(hits, words.bounds).tolist()
            for start, end in zip(bounds, bounds[1:]):
                if start == end:
                    yield (), ()
                else:
                    terms, counts = np.unique(at[hits[start:end]], return_counts=True)
                    yield tuple(terms.tolist()), tuple(counts.tolist())


class ExampleIndex:
    """Block-max inverted index over the labelled examples. Examples without any term are left out."""

    def __init__(self, idf: np.ndarray, vectors: list[Vector], toxic: np.ndarray, ids: np.ndarray):
        self.idf = idf
        weighted = [(*self.weigh(vector), k) for k, vector in enumerate(vectors) if vector[0]]
        # Examples with the same leading term lie together, which keeps the greatest weights of other blocks low.
        weighted.sort(key=lambda e: (int(e[0][np.argmax(e[1])]), -float(e[1].max()), e[2]))
        order = np.array([k for _, _, k in weighted], dtype=np.int64)
        self.toxic, self.ids = toxic[order], ids[order]
        blocks = -(-len(order) // BLOCK)
        terms = np.concatenate([t for t, _, _ in weighted]) if weighted else np.zeros(0, np.int64)
        weights = np.concatenate([w for _, w, _ in weighted]) if weighted else np.zeros(0)
        owner = np.repeat(np.arange(len(order)), [len(t) for t, _, _ in weighted])
        by_term = np.lexsort((owner, terms))
        self.owner, self.weights = owner[by_term], weights[by_term]
        self.greatest = np.zeros((len(idf), blocks))
        np.maximum.at(self.greatest, (terms, owner // BLOCK), weights)
        place = terms[by_term] * blocks + self.owner // BLOCK
        self.first = np.searchsorted(place, np.arange(len(idf) * blocks + 1))
        self.blocks = blocks

    def weigh(self, vector: Vector) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array(vector[0], dtype=np.int64)
        weights = (1 + np.log(np.array(vector[1], dtype=float))) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def nearest(self, vector: Vector, count: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the `count` nearest examples, nearest first."""
        terms, weights = self.weigh(vector)
        bound = weights @ self.greatest[terms]
        at, cosine = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(at) == count and bound[block] <= cosine[-1] + 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip((terms * self.blocks + block).tolist(), weights.tolist()):
                start, end = self.first[term], self.first[term + 1]
                scores[self.owner[start:end] - block * BLOCK] += weight * self.weights[start:end]
            found = np.flatnonzero(scores)
            found = found[self.ids[found + block * BLOCK] != without] if without is not None else found
            at, cosine = np.append(at, found + block * BLOCK), np.append(cosine, scores[found])
            best = np.argsort(-cosine, kind="stable")[:count]
            at, cosine = at[best], cosine[best]
        return at, cosine


class ToxicityModel:
    """Scores term vectors; picklable, and of a size bounded by MAX_EXAMPLES and MAX_TERMS."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray, vectors: list[Vector], toxic: np.ndarray, ids: np.ndarray):
        self.count = TermCounter(terms)
        self.index = ExampleIndex(idf, vectors, toxic, ids)
        bare = np.array([not vector[0] for vector in vectors], dtype=bool)
        self.prior = float((toxic.sum() + 1) / (len(toxic) + 2))
        self.without_terms = float((toxic[bare].sum() + self.prior) / (bare.sum() + 1))
        self._calibrate([self._vote(*self.index.nearest(vector, NEIGHBOURS, without=int(own)))
                         for vector, own, none in zip(vectors, ids, bare) if not none], toxic[~bare])

    def _vote(self, at: np.ndarray, cosine: np.ndarray) -> float:
        return float((cosine @ self.index.toxic[at] + self.prior) / (cosine.sum() + 1))

    def _calibrate(self, votes: list[float], toxic: np.ndarray) -> None:
        """Pool neighbouring votes until the share of toxic examples only rises with the vote."""
        order = np.argsort(votes, kind="stable")
        pools: list[list[float]] = []
        for vote, label in zip(np.array(votes)[order].tolist(), toxic[order].tolist()):
            pools.append([label, 1, vote, vote])
            while len(pools) > 1 and (pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1] or pools[-2][3] == pools[-1][2]):
                hits, size, _, high = pools.pop()
                pools[-1] = [pools[-1][0] + hits, pools[-1][1] + size, pools[-1][2], high]
        self.votes = np.array([x for p in pools for x in (p[2], p[3])] or [0.0, 1.0])
        self.shares = np.array([(p[0] + self.prior) / (p[1] + 1) for p in pools for _ in (0, 1)] or [0.0, 1.0])

    def score(self, vector: Vector) -> tuple[float, list[tuple[int, int, float]]]:
        """The score, and the neighbours as (doc_id, toxic, cosine)."""
        if not vector[0]:
            return self.without_terms, []
        at, cosine = self.index.nearest(vector, NEIGHBOURS)
        score = float(np.interp(self._vote(at, cosine), self.votes, self.shares))
        return score, list(zip(self.index.ids[at].tolist(), self.index.toxic[at].tolist(), cosine.tolist()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic 0 or 1) and the texts of `docs` (doc_id, text).

    At most about `max_examples` labelled documents are examples, chosen by a hash of their id.
    Term frequencies for the weights come from all of `docs`. Labels that are null are ignored, a
    repeated doc_id counts once; without any labelled text every score is one half.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
             .filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, max_examples / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # One example per text, or the words of a much copied text would look typical of its label.
    examples = (rows_with_ids(docs, chosen).withColumn("digest", F.sha2("text", 256))
                .groupBy("digest").agg(F.min(F.struct("doc_id", "toxic", "text")).alias("first"))
                .select("first.*").dropDuplicates(["doc_id"]).checkpoint())

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in words_in_pieces(batch.column("text"), split_marks=True):
                own = [np.unique(words.hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]
                labels = batch.column("toxic").slice(first, len(own)).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(own).view(np.int64)), pa.array(np.repeat(labels, [len(o) for o in own]))],
                    names=["term", "toxic"])

    totals = examples.agg(F.count("*").alias("texts"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    ratio = (F.col("bad") / max(1, totals.toxic)) / ((F.col("texts") - F.col("bad") + 1) / (totals.texts - totals.toxic + 1))
    chosen_terms = (examples.mapInArrow(terms_of, "term long, toxic int").groupBy("term")
                    .agg(F.count("*").alias("texts"), F.sum("toxic").alias("bad"))
                    .filter((F.col("bad") >= max(MIN_TOXIC_TEXTS, MIN_TOXIC_SHARE * totals.toxic)) & (ratio >= MIN_RATIO))
                    .orderBy(F.desc(F.col("bad") * F.log(ratio)), "term").limit(MAX_TERMS))
    terms = np.sort(np.array([row.term for row in chosen_terms.collect()], dtype=np.int64).view(np.uint64))
    counter = TermCounter(terms)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(counter(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([f[0] for f in found], pa.list_(pa.int64())),
                 pa.array([f[1] for f in found], pa.list_(pa.int64()))], names=["doc_id", "toxic", "terms", "counts"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for own, _ in counter(batch.column("text")):
                held[list(own)] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(terms))), pa.array(held)], names=["term", "texts"])

    rows = examples.mapInArrow(vectors, "doc_id long, toxic int, terms array<long>, counts array<long>").collect()
    rows.sort(key=lambda row: row.doc_id)
    held = np.zeros(len(terms))
    for row in docs.mapInArrow(frequencies, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts")).collect():
        held[row.term] = row.texts
    idf = np.log((1 + docs.count()) / (1 + held)) + 1e-6
    return ToxicityModel(terms, idf, [(tuple(r.terms), tuple(r.counts)) for r in rows],
                         np.array([r.toxic for r in rows], dtype=np.int64), np.array([r.doc_id for r in rows], dtype=np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """A row per row of `docs`: `document` (all its columns as a struct), `score` and `evidence`.

    The score lies between 0 and 1 and depends on `text` alone; null reads as empty. The evidence
    lists the nearest labelled examples with their label and cosine, none if the text has no known term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scored = lru_cache(maxsize=4_000)(shared.value.score)
        for batch in batches:
            found = [scored(vector) for vector in shared.value.count(batch.column("text"))]
            near = [neighbour for _, own in found for neighbour in own]
            fields = [pa.array([n[k] for n in near], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))]
            ends = np.cumsum([0] + [len(own) for _, own in found])
            evidence = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "cosine"]))
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array([s for s, _ in found], pa.float64()), evidence],
                                             names=["document", "score", "evidence"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                       F.col("text").cast("string").alias("text"))
    near = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("toxic", T.LongType()),
                         T.StructField("cosine", T.DoubleType())])
    return rows.mapInArrow(score, T.StructType([rows.schema["document"], T.StructField("score", T.DoubleType()),
                                                T.StructField("evidence", T.ArrayType(near))]))


def held_out(doc_id: Column) -> Column:
    """Every third document by a checksum of its id, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with their toxicity score, learned from the labels of two thirds of them."""
    work_root(spark)
    docs = read(spark, tables, "documents").select("doc_id", "text")
    labels = read(spark, tables, "labels").select("doc_id", "toxic").filter(~held_out(F.col("doc_id")))
    return (score_toxicity(docs, fit_toxicity(docs, labels))
            .select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
                    (F.col("score") >= CUT).cast("int").alias("predicted"), F.col("evidence.doc_id").alias("nearest")))
