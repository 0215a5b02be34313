"""Text quality by how a public vocabulary breaks a text up.

Ordinary prose needs few tokens for its characters, hardly any tokens that hold only a part of a
character, and uses its tokens about as unevenly as other texts of its language and length. Per
language the middle half of all documents sets a band for each measure, and texts far outside a band
are rejected. Texts that are too short or mostly repeat themselves fail a plain rule before that.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.catalog import read, work_root
from postlake.llm.tokens import encoder
from postlake.llm.words import SPACES, windows, words_in_pieces

VOCABULARY = "byte_bpe_multi_50k"
MEASURES = ("chars_per_token", "fallback_share", "evenness")
#: How many quartile distances a band reaches to both sides of the median.
BAND_WIDTH = {"chars_per_token": 6.0, "fallback_share": 6.0, "evenness": 4.0}
#: The least width of half a band, so that a language whose texts are all alike keeps its texts.
LEAST_WIDTH = {"chars_per_token": 0.25, "fallback_share": 0.05, "evenness": 0.03}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _incomplete(token: bytes) -> bool:
    try:
        token.decode("utf-8")
        return False
    except UnicodeDecodeError:
        return True


def repeated_words(hashes: np.ndarray, width: int = 3) -> int:
    """How many words lie in a window of `width` words that occurs at least twice."""
    found = windows(hashes, width)
    if len(found) < 2:
        return 0
    _, group, counts = np.unique(found, return_inverse=True, return_counts=True)
    again = counts[group] > 1
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(width):
        covered[k:k + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES.decode())]
    return len(lines) - len(set(lines))


def measure_texts(docs: DataFrame, tokenizers: str, vocabulary: str = VOCABULARY) -> DataFrame:
    """Counts and token measures of each row's text; `docs` has doc_id, lang and text, and null reads as empty.

    evenness is the entropy of the token distribution over its greatest possible value. The three
    token measures are null for a text without tokens.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizers, vocabulary)
        partial = np.zeros(max(encode.ranks.values()) + 2, dtype=bool)
        partial[[rank for token, rank in encode.ranks.items() if _incomplete(token)]] = True
        for batch in batches:
            for first, words in words_in_pieces(batch.column("text"), fold_case=False):
                count = len(words.bounds) - 1
                lead = np.zeros(len(words.data) + 1, dtype=np.int64)
                np.cumsum((words.data & 0xC0) != 0x80, out=lead[1:])
                in_words = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.cumsum(lead[words.ends] - lead[words.starts], out=in_words[1:])
                marks = np.zeros(len(words.data) + 1, dtype=np.int64)
                np.cumsum(_SYMBOL[words.data], out=marks[1:])
                again, lines, sizes, rates = [], [], [], np.full((3, count), np.nan)
                for k, text in enumerate(batch.column("text").slice(first, count)):
                    text = text.as_py() or ""
                    again.append(repeated_words(words.hashes[words.bounds[k]:words.bounds[k + 1]]))
                    lines.append(repeated_lines(text))
                    ids = encode(text)
                    sizes.append(len(ids))
                    if len(ids):
                        uses = np.bincount(np.unique(ids, return_inverse=True)[1])
                        share = uses / len(ids)
                        most = np.log(len(ids)) if len(ids) > 1 else 1.0
                        rates[:, k] = len(text) / len(ids), partial[ids].mean(), -(share * np.log(share)).sum() / most
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, count), batch.column("lang").slice(first, count),
                     pa.array(np.diff(words.bounds)), pa.array(np.diff(in_words[words.bounds])),
                     pa.array(np.diff(marks[words.offsets])), pa.array(lines, pa.int64()), pa.array(again, pa.int64()),
                     pa.array(sizes, pa.int64()),
                     *(pa.array(r, from_pandas=True) for r in rates)],
                    names=["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "n_tokens", *MEASURES])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                        F.col("text").cast("string").alias("text"))
            .mapInArrow(measure, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, "
                                 "n_dup_lines long, n_repeat_words long, n_tokens long, "
                                 + ", ".join(f"{m} double" for m in MEASURES)))


def _judged(measure: str) -> Column:
    """What a band is set for: the measure, or for evenness its distance from what is usual at the text's length."""
    if measure != "evenness":
        return F.col(measure)
    return F.sqrt("evenness") - F.col("evenness_start") - F.col("evenness_slope") * F.log("n_tokens")


def evenness_trends(measured: DataFrame) -> DataFrame:
    """Per language the line that evenness follows as texts grow, from all its texts that pass the plain rule.

    Longer texts repeat more of their tokens: the root of evenness falls in proportion to the logarithm of the length.
    """
    root, size = F.sqrt("evenness"), F.log("n_tokens")
    return (measured.filter("not base_failed").groupBy(F.col("lang").alias("trend_lang"))
            .agg(F.coalesce(F.regr_slope(root, size), F.lit(0.0)).alias("evenness_slope"), F.avg(root).alias("root"), F.avg(size).alias("size"))
            .select("trend_lang", "evenness_slope", (F.col("root") - F.col("evenness_slope") * F.col("size")).alias("evenness_start")))


def language_bands(measured: DataFrame, width: dict[str, float] = BAND_WIDTH) -> DataFrame:
    """Per language the lowest and highest accepted value of each measure, from all its texts that pass the plain rule.

    `measured` has the trend of its language in each row. A band reaches `width` times the distance
    between the quartiles to both sides of the median.
    """
    quartiles = [F.percentile_approx(_judged(m), [0.25, 0.5, 0.75], 10_000).alias(m) for m in MEASURES]
    found = measured.filter("not base_failed").groupBy("lang").agg(*quartiles)
    reach = {m: F.greatest(F.lit(width[m]) * (F.col(m)[2] - F.col(m)[0]), F.lit(LEAST_WIDTH[m])) for m in MEASURES}
    return found.select(F.col("lang").alias("band_lang"), *[(F.col(m)[1] - reach[m]).alias(f"{m}_low") for m in MEASURES],
                        *[(F.col(m)[1] + reach[m]).alias(f"{m}_high") for m in MEASURES])


def judge_texts(docs: DataFrame, tokenizers: str, vocabulary: str = VOCABULARY,
                width: dict[str, float] = BAND_WIDTH) -> DataFrame:
    """A row per row of `docs` (doc_id, lang, text) with its counts, measures, base_failed and kept.

    base_failed: fewer than 50 words, or more than half of the words in repeated three-word windows.
    kept: not base_failed, and every measure lies within the band of the language. Documents with a
    null language form a language of their own. Other columns of `docs` are ignored.
    """
    work_root(docs.sparkSession)
    measured = measure_texts(docs, tokenizers, vocabulary).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).checkpoint()
    trended = measured.join(evenness_trends(measured), F.col("lang").eqNullSafe(F.col("trend_lang")), "left")
    within = F.lit(True)
    for m in MEASURES:
        within &= F.coalesce(_judged(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(True))
    return (trended.join(language_bands(trended, width), F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select(*measured.columns, (~F.col("base_failed") & within).alias("kept")))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with the verdict on their quality.

    The vocabulary is read from the folder that the environment variable TOKENIZER_DIR names.
    """
    return (judge_texts(read(spark, tables, "documents"), os.environ["TOKENIZER_DIR"])
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    *MEASURES))
