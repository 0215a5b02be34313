"""Stretches of a text that repeat a few words over and over, found exactly and cut to one copy.

A run is a longest stretch of words in which words `period` apart are equal, with the smallest such
period, at least REPEATS periods and at least MIN_WORDS words. Comparing a text with itself at every
distance would take quadratic time, so periods are proposed scale by scale from a string
synchronising set:

1. Periods below SHORT are found by comparing the words at these distances directly.
2. At scale t (8, 16, 32, ...) a position is chosen if the hash of its t words is the lowest within
   t / 2 positions to both sides. The choice depends on the words around a position alone, so inside
   a run it repeats with the run. Two neighbouring positions with the same 2 * t words around them
   propose their distance as a period, if it is from t to 2 * t. A run of such a period always holds
   such a pair.
3. Positions whose t words have a period of at most t / 4 are left out of the set, or it would grow
   dense there. They lie in runs that smaller scales have found already.

Each proposed period is then checked on the words themselves. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.words import mixed, words_in_pieces

MIN_WORDS = 6
REPEATS = 4
SHORT = 8
_NOT_CHOSEN = np.uint64(2**64 - 1)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _lowest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of the `width` values from each position on."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, _NOT_CHOSEN)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onwards[:count], up_to[width - 1:width - 1 + count])


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` positions lie in one of the stretches from `starts` up to `ends`."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def _proposed_periods(names: np.ndarray, contexts: np.ndarray, left_out: np.ndarray, scale: int) -> np.ndarray:
    """Distances from `scale` to twice that between neighbouring chosen positions with equal contexts."""
    half = scale // 2
    ranks = np.where(left_out, _NOT_CHOSEN, names)
    lowest = _lowest_within(ranks, scale + 1)
    at = np.flatnonzero((ranks[half:half + len(lowest)] == lowest) & (lowest != _NOT_CHOSEN))
    order = np.argsort(contexts[at], kind="stable")
    at, context = at[order], contexts[at][order]
    distance = np.diff(at)[context[1:] == context[:-1]]
    return np.unique(distance[(distance >= scale) & (distance < 2 * scale)])


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, length, period) in a sequence of word hashes, sorted by start, then period.

    Several texts can be searched at once, with a value of its own between each two; `longest` is
    the number of words of the longest of them.
    """
    found: dict[tuple[int, int], int] = {}

    def check(period: int) -> None:
        same = np.zeros(max(len(words) - period, 0) + 2, dtype=np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same))
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        long = lengths >= max(MIN_WORDS, REPEATS * period)
        # A stretch that is known already has a smaller period.
        for stretch in zip(starts[long].tolist(), lengths[long].tolist()):
            found.setdefault(stretch, period)

    for period in range(1, min(SHORT - 1, longest // REPEATS) + 1):
        check(period)
    names, scale = mixed(words), 1
    while REPEATS * scale <= longest:
        doubled = mixed(names[:-scale] * np.uint64(0x9E3779B97F4A7C15) + names[scale:])
        if scale >= SHORT:
            known = np.array([(s, s + n - scale + 1) for (s, n), p in found.items() if 4 * p <= scale <= n],
                             dtype=np.int64).reshape(-1, 2)
            for period in _proposed_periods(names, doubled, _covered(len(names), *known.T), scale).tolist():
                check(period)
        names, scale = doubled, 2 * scale
    runs = np.array([(*stretch, period) for stretch, period in found.items()], dtype=np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text, and the text with one period left of each.

    Reads `doc_id` and `text` of `docs`; other columns are ignored. Words are separated by spaces,
    tabs, newlines, vertical tabs, form feeds and carriage returns. Returns a row per row of `docs`:
    doc_id, n_words, runs (array of start, length and period in words, by start, then period) and
    collapsed, the words that no run holds after its first period, joined by single spaces. A null
    or empty text has no words, no runs and an empty `collapsed`. Repeated and null ids are kept.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in words_in_pieces(batch.column("text"), fold_case=False):
                count = len(words.bounds) - 1
                # Between each two texts stands a value that occurs once.
                sequence = np.insert(words.hashes, words.bounds[1:], mixed(np.arange(1, count + 1, dtype=np.uint64)))
                starts = words.bounds + np.arange(count + 1)
                runs = find_runs(sequence, int(np.diff(words.bounds).max()))
                dropped = _covered(len(sequence), runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1])
                data, collapsed = words.data.tobytes(), []
                for k in range(count):
                    own = data[words.offsets[k]:words.offsets[k + 1]].split()
                    gone = dropped[starts[k]:starts[k] + len(own)]
                    if gone.any():
                        own = [word for word, drop in zip(own, gone.tolist()) if not drop]
                    collapsed.append(b" ".join(own))
                owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
                fields = [runs[:, 0] - starts[owner], runs[:, 1], runs[:, 2]]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(count + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], fields=list(_RUN)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, count), pa.array(np.diff(words.bounds), pa.int64()), lists,
                     pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, "
                                "collapsed string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"),
                                                                 (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
                    F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
