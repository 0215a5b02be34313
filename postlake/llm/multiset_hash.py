"""Fingerprints of texts as sums over their paragraphs, so that they can be added and subtracted.

Each paragraph (a line of the text) is hashed to a wide vector, and a fingerprint is the sum of the
vectors of all paragraphs, each number modulo a power of two:

* 16 numbers modulo 2**64 come from a cryptographic hash of the paragraph. They tell different
  multisets of paragraphs apart.
* 256 numbers modulo 2**16 count the paragraph's word triples, each with a random sign and place.
  They show how much two texts have in common.

The order of paragraphs does not matter. The fingerprint of two texts one after the other is the sum
of theirs, so paragraphs can be put in or taken out without the rest of the text, and whole sources
can be compared by the sums over their documents.
"""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.llm.words import Words, mixed, words_in_pieces

TRIPLE_FACTORS = (np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0xABC98388FB8FAC03))
#: A fingerprint in memory.
VECTOR = np.dtype([("exact", "<u8", 16), ("common", "<u2", 256)])


def encoded(vectors: np.ndarray) -> list[str]:
    return [base64.b64encode(vector.tobytes()).decode() for vector in vectors]


def decoded(fingerprints) -> np.ndarray:
    return np.frombuffer(b"".join(map(base64.b64decode, fingerprints)), dtype=VECTOR)


def _word_triples(words: Words) -> np.ndarray:
    """A hash per word of the word and the two after it, as far as they stand in the same paragraph."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    paragraph = np.cumsum(words.data == ord("\n"))[words.starts] + text
    triples = words.hashes.copy()
    for ahead, factor in enumerate(TRIPLE_FACTORS, 1):
        same = paragraph[ahead:] == paragraph[:-ahead]
        triples[:-ahead][same] += words.hashes[ahead:][same] * factor
    return mixed(triples)


def fingerprint_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    """The fingerprints of the texts in order, some at a time; null reads as empty."""
    lanes = VECTOR["common"].shape[0]
    for _, words in words_in_pieces(texts, fold_case=False):
        vectors = np.zeros(len(words.bounds) - 1, dtype=VECTOR)
        triples = _word_triples(words)
        text = np.repeat(np.arange(len(vectors)), np.diff(words.bounds))
        places = text * lanes + (triples % np.uint64(lanes)).view(np.int64)
        signs = 1.0 - 2.0 * (triples >> np.uint64(63))
        counts = np.bincount(places, weights=signs, minlength=len(vectors) * lanes)
        vectors["common"] = counts.astype(np.int64).reshape(-1, lanes).astype(np.uint16)
        data = words.data.tobytes()
        for vector, start, end in zip(vectors["exact"], words.offsets, words.offsets[1:]):
            for paragraph, copies in Counter(data[start:end].split(b"\n")).items():
                vector += np.frombuffer(hashlib.shake_128(paragraph).digest(128), dtype="<u8") * np.uint64(copies)
        yield vectors


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """`docs` with each text column that `columns` names replaced by its fingerprint, under the name given there.

    A null text has the fingerprint of an empty one. All other columns and all rows are kept.
    """
    others = [field for field in docs.schema if field.name not in columns]
    schema = T.StructType([*others, *(T.StructField(name, T.StringType()) for name in columns.values())])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([f for part in fingerprint_texts(batch.column(text)) for f in encoded(part)], pa.string())
                    for text in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(field.name) for field in others), *made], names=schema.names)

    return docs.mapInArrow(replace, schema)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """About the share of word triples that two texts have in common, from 0 to 1; 1 for equal fingerprints.

    The cosine of the signed counts. For texts with nothing in common it lies within 0.13 in 95 of 100 cases.
    """
    a, b = (side["common"].view(np.int16).astype(np.float64) for side in (left, right))
    sizes = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = np.divide((a * b).sum(axis=1), sizes, out=np.zeros(len(a)), where=sizes > 0)
    return np.where(left == right, 1.0, np.clip(cosine, 0.0, 1.0))


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """`likeness` of two fingerprint columns; null where one is null."""
    known = (left.notna() & right.notna()).to_numpy()
    found = np.full(len(left), np.nan)
    found[known] = likeness(decoded(left[known]), decoded(right[known]))
    return pd.Series(found).astype("Float64").mask(~known)


def summed_fingerprints(rows: DataFrame, key: str, fingerprint: str = "fingerprint", sign: str | None = None) -> DataFrame:
    """One row per value of `key` with the sum of its fingerprints; null is a value of its own.

    Where the integer column `sign` is given, a row counts that many times: 1 puts its paragraphs in, -1 takes them
    out. Rows with a null fingerprint or sign add nothing. Sums are formed before rows are shuffled, so one key may
    hold most of them.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(fingerprint).alias("fingerprint"),
                       (F.lit(1) if sign is None else F.coalesce(F.col(sign), F.lit(0))).cast("long").alias("sign"))
    schema = T.StructType([rows.schema["key"], T.StructField("fingerprint", T.StringType())])
    nothing = encoded(np.zeros(1, dtype=VECTOR))[0]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").dictionary_encode(null_encoding="encode")
            owner = keys.indices.to_numpy()
            vectors = decoded(f or nothing for f in batch.column("fingerprint").to_pylist())
            times = batch.column("sign").to_numpy()[:, None]
            total = np.zeros(len(keys.dictionary), dtype=VECTOR)
            np.add.at(total["exact"], owner, vectors["exact"] * times.astype(np.uint64))
            np.add.at(total["common"], owner, vectors["common"] * times.astype(np.uint16))
            yield pa.RecordBatch.from_arrays([keys.dictionary, pa.array(encoded(total), pa.string())], names=schema.names)

    def join(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, name = np.zeros(1, dtype=VECTOR), None
        for batch in batches:
            vectors = decoded(batch.column("fingerprint").to_pylist())
            for part in VECTOR.names:
                total[part] += vectors[part].sum(axis=0, dtype=total[part].dtype)
            name = batch.column("key").slice(0, 1)
        yield pa.RecordBatch.from_arrays([name, pa.array(encoded(total), pa.string())], names=schema.names)

    return rows.mapInArrow(add, schema).groupBy("key").applyInArrow(join, schema).withColumnsRenamed(
        {"key": key, "fingerprint": fingerprint})
