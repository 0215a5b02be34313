"""Finds benchmark questions in documents, also when their numbers, names or units were changed.

Texts are canonicalised into templates: numbers, names and units of measure become typed
placeholders, all other words stay. Documents that share enough template windows with a benchmark
item, in the same order, hold its question. Names are told by their capital letters, so a second form
of the template keeps them as words: it finds copies in capitals or small letters. Both forms compare
words without regard to case. For a question with other values to count, the values
must have been exchanged consistently: one value of the item always stands for one value in the
document. Items too short for a template, or made mostly of values, have to occur word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.catalog import read, work_root
from postlake.llm.slots import mark_slots, marked
from postlake.llm.words import Words, find_words, text_bytes, windows, words_in_pieces

WINDOW = 8
MIN_PLAIN_WORDS = 4
MIN_SHARE = 0.5
MIN_WINDOWS = 8
SALTS = 16
LITERAL_WINDOW = 5

#: Units of measure, currencies and units of time that stand for each other in re-parameterised questions.
UNITS = """
mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds
ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks
month months year years cent cents dollar dollars euro euros percent degree degrees meter meters metre metres
""".split()

NUMBER, NAME, UNIT = (np.uint64(n) for n in (1, 2, 3))
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[list(b".!?:\n")] = True


def _unit_hashes() -> np.ndarray:
    return np.sort(find_words(*text_bytes(pa.array(UNITS)), split_marks=True).hashes)


def _capital(words: Words) -> np.ndarray:
    """Whether each word starts with a capital letter: Latin, Greek or Cyrillic."""
    data = np.append(words.data, np.uint8(0))
    first, second = data[words.starts], data[words.starts + 1]
    return (((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
            | ((first == 0xCE) & (second >= 0x86) & (second <= 0xAB))
            | ((first == 0xD0) & (second >= 0x80) & (second <= 0xAF)))


def _folded_hashes(texts: pa.Array) -> np.ndarray:
    """The hashes of all words, equal for words that differ only in case in any script."""
    folded = pa.array([(text.as_py() or "").casefold() for text in texts], pa.large_string())
    return find_words(*text_bytes(folded), split_marks=True).hashes


def template(words: Words, hashes: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its template token, and whether it is a number or unit and whether it is a name.

    A capitalised word is a name unless it starts a text or follows the end of a sentence. Names keep
    their `hashes` as tokens, numbers and units become placeholders.
    """
    tokens = hashes.copy()
    if not len(tokens):
        return tokens, np.zeros(0, dtype=bool), np.zeros(0, dtype=bool)
    before = np.maximum(words.starts - 1, 0)
    for _ in range(2):
        before = np.where((words.data[before] == 32) & (before > 0), before - 1, before)
    opening = _ENDS_SENTENCE[words.data[before]]
    opening[words.bounds[:-1][words.bounds[:-1] < words.bounds[1:]]] = True
    unit = units[np.minimum(np.searchsorted(units, tokens), len(units) - 1)] == tokens
    number = _DIGIT[words.data[words.starts]]
    tokens[unit], tokens[number] = UNIT, NUMBER
    return tokens, unit | number, _capital(words) & ~opening & ~number & ~unit


def _in_window(flags: np.ndarray) -> np.ndarray:
    """How many of the WINDOW words from each position on are flagged."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[WINDOW:] - total[:-WINDOW]


def literal_windows(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of LITERAL_WINDOW words start, and their hashes. A shorter text has one window, all its words."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(owner[:1 - LITERAL_WINDOW] == owner[LITERAL_WINDOW - 1:])
    short = np.flatnonzero((sizes > 0) & (sizes < LITERAL_WINDOW))
    whole = [windows(hashes[bounds[k]:bounds[k + 1]], int(sizes[k])) for k in short.tolist()]
    return np.append(at, bounds[:-1][short]), np.concatenate([windows(hashes, LITERAL_WINDOW)[at], *whole])


def template_windows(texts: DataFrame, key: str, flags=None) -> DataFrame:
    """key, position, window hash and the values in the window, for each template window of the texts.

    A window with names comes in two forms, with the names as placeholders and as words; `renamed` and
    `spelled` tell to which form a window belongs, and one without names belongs to both.
    Windows with fewer than MIN_PLAIN_WORDS words outside placeholders say too little and are left out.
    `flags`, a broadcast table of marked slots, keeps only windows that may occur elsewhere. Literal windows
    belong to neither form. Without `flags`, only texts that have no other window get them.
    """
    units = _unit_hashes()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in words_in_pieces(batch.column("text"), split_marks=True):
                hashes = _folded_hashes(batch.column("text").slice(first, len(words.bounds) - 1))
                spelled, value, name = template(words, hashes, units)
                owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
                bare = np.ones(len(words.bounds) - 1, dtype=bool)
                whole = owner[:1 - WINDOW] == owner[WINDOW - 1:]
                named = _in_window(name) > 0
                for tokens, held, own in () if len(spelled) < WINDOW else ((np.where(name, NAME, spelled), value | name, whole), (spelled, value, whole & named)):
                    found = windows(tokens, WINDOW)
                    keep = own & (WINDOW - _in_window(held) >= MIN_PLAIN_WORDS)
                    if flags is not None:
                        keep &= marked(flags.value, found)
                    at = np.flatnonzero(keep)
                    bare[owner[at]] = False
                    inside = np.where(held, hashes, np.uint64(0))[at[:, None] + np.arange(WINDOW)].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(key).take(pa.array(first + owner[at])), pa.array(at - words.bounds[owner[at]]),
                         pa.array(found[at].view(np.int64)),
                         pa.ListArray.from_arrays(pa.array(np.arange(0, WINDOW * len(at) + 1, WINDOW), pa.int32()),
                                                  pa.array(inside.reshape(-1))),
                         pa.array(np.full(len(at), own is whole)), pa.array(~named[at] | (own is not whole))],
                        names=[key, "position", "window", "vals", "renamed", "spelled"])
                at, found = literal_windows(hashes, words.bounds)
                keep = bare[owner[at]] if flags is None else marked(flags.value, found)
                at, found = at[keep], found[keep]
                no = pa.array(np.zeros(len(at), dtype=bool))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(pa.array(first + owner[at])), pa.array(at - words.bounds[owner[at]]),
                     pa.array(found.view(np.int64)), pa.array([[0]] * len(at), pa.list_(pa.int64())), no, no],
                    names=[key, "position", "window", "vals", "renamed", "spelled"])

    return (texts.select(F.col(key).cast("long").alias(key), F.col("text").cast("string").alias("text"))
            .filter(F.col(key).isNotNull())
            .mapInArrow(find, f"{key} long, position long, window long, vals array<long>, renamed boolean, spelled boolean"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE,
                      min_windows: int = MIN_WINDOWS) -> DataFrame:
    """The documents (doc_id, text) that hold items of `benchmark` (item_id, text), one row per pair.

    A pair needs `min_windows` matching windows of one form, with names as placeholders or as words, or
    `min_share` of the item's in that form where these are fewer.
    Returns doc_id, item_id, n_windows (matching), share (of the item's windows) and changed (whether
    any value differs from the item's). An item without template windows matches where all its words occur
    in a row; one of fewer than LITERAL_WINDOW words, which may occur by chance, only a text that says nothing
    else. Null texts, texts without words and rows without an id match nothing. Rows that repeat an id count
    as one text. Other columns are ignored.
    """
    work_root(docs.sparkSession)
    wanted = template_windows(benchmark, "item_id").distinct().checkpoint()
    bits = min(27, max(16, (64 * wanted.count()).bit_length()))
    flags = docs.sparkSession.sparkContext.broadcast(mark_slots(wanted.select("window"), bits))
    found = template_windows(docs, "doc_id", flags).drop("renamed", "spelled")
    # A much copied passage gives its windows many rows, which are spread over several keys.
    spread = (wanted.select("item_id", F.col("position").alias("item_position"), "window", F.col("vals").alias("item_vals"),
                            "renamed", "spelled")
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    hits = (found.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
            .join(spread, ["window", "salt"])
            .withColumn("shift", F.col("position") - F.col("item_position")))
    pair = ["doc_id", "item_id", "shift"]
    exchanged = (hits.select(*pair, F.struct("item_position", "renamed", "spelled").alias("place"), F.explode(F.arrays_zip("item_vals", "vals")).alias("v"))
                 .groupBy(*pair, F.col("v.item_vals").alias("value"))
                 .agg(F.min("v.vals").alias("low"), F.max("v.vals").alias("high"),
                      F.collect_set("place").alias("places"))
                 .groupBy(*pair).agg(F.bool_and(F.col("low") == F.col("high")).alias("consistent"),
                                     F.bool_or((F.col("low") != F.col("value")) | (F.col("high") != F.col("value"))).alias("changed"),
                                     F.flatten(F.collect_list("places")).alias("places"))
                 .filter("consistent")
                 .withColumn("n_literal", F.size(F.array_distinct(F.filter("places", lambda p: ~p.renamed & ~p.spelled)))))
    forms = {"n_windows": F.lit(True), "n_renamed": F.col("place.renamed"), "n_spelled": F.col("place.spelled")}
    sizes = (wanted.withColumn("place", F.struct("position", "renamed", "spelled")).groupBy("item_id")
             .agg(*[F.countDistinct(F.when(form, F.col("position"))).alias(f"all_{n}") for n, form in forms.items()],
                  F.countDistinct(F.when(~F.col("place.renamed") & ~F.col("place.spelled"), F.col("position"))).alias("all_literal")))
    enough = (F.col("all_literal") > 0) & (F.col("n_literal") == F.col("all_literal"))
    for n in ("n_renamed", "n_spelled"):
        enough |= (F.col(n) > 0) & (F.col(n) >= F.least(F.lit(min_windows), F.ceil(F.col(f"all_{n}") * min_share)))
    return (exchanged.select("doc_id", "item_id", "changed", "n_literal", F.explode("places").alias("place"))
            .groupBy("doc_id", "item_id")
            .agg(*[F.size(F.collect_set(F.when(form, F.col("place.item_position")))).cast("long").alias(n)
                   for n, form in forms.items()], F.bool_or("changed").alias("changed"), F.max("n_literal").alias("n_literal"))
            .join(sizes, "item_id").filter(enough)
            .select("doc_id", "item_id", "n_windows", (F.col("n_windows") / F.col("all_n_windows")).alias("share"), "changed"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents that hold benchmark items, with the items."""
    return benchmark_matches(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
