"""Packing of tokenized documents into training sequences of several lengths.

Window lengths form tiers, each a power of two. A document fills windows of the longest tier for
as long as it can; what is left goes to the shortest tier that holds it. Tiers are packed from the
longest to the shortest: a window takes the longest piece of its tier, then the longest pieces of
any shorter tier that still fit, and a last gap is filled by cutting a piece. Windows are therefore
full, except for the last tokens of each input partition, which are cut into powers of two.

Windows of one tier are also dealt into training steps so that the steps cost about the same in
attention, which grows with the squares of the piece lengths.

Each input partition is packed by itself and in blocks of bounded size, so packing needs no shuffle.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.catalog import read
from postlake.llm.tokens import encoder

TIERS = (256, 512, 1024)
END_OF_DOCUMENT = 0
BLOCK_TOKENS = 1 << 21
STEP_WINDOWS = 8
VOCABULARY = "byte_bpe_50k"

Piece = tuple[int, int, int]


def pack_pieces(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Windows (tier, pieces) that are all full, and the pieces left over, fewer tokens than the smallest tier.

    A piece is (length, document, start); pieces may be cut.
    """
    tiers = tuple(sorted(tiers))
    longest = tiers[-1]
    windows, waiting = [], {tier: [] for tier in tiers}
    for length, document, start in pieces:
        while length >= longest:
            windows.append((longest, [(longest, document, start)]))
            length, start = length - longest, start + longest
        if length:
            waiting[next(tier for tier in tiers if length <= tier)].append((length, document, start))
    for queue in waiting.values():
        queue.sort()
    for place in range(len(tiers) - 1, -1, -1):
        tier = tiers[place]
        while waiting[tier]:
            window = [waiting[tier].pop()]
            gap = tier - window[0][0]
            while gap:
                for shorter in reversed(tiers[:place + 1]):
                    at = bisect_right(waiting[shorter], (gap, float("inf"), 0))
                    if at:
                        window.append(waiting[shorter].pop(at - 1))
                        gap -= window[-1][0]
                        break
                else:
                    source = next((waiting[t] for t in tiers[:place + 1] if waiting[t]), None)
                    if source is None:
                        break
                    length, document, start = source.pop()
                    window.append((gap, document, start))
                    length, start, gap = length - gap, start + gap, 0
                    insort(waiting[next(t for t in tiers if length <= t)], (length, document, start))
            if gap == 0:
                windows.append((tier, window))
            elif place:
                # Nothing is left to fill this window with: its pieces go on to the shorter tier.
                for length, document, start in window:
                    while length > tiers[place - 1]:
                        windows.append((tiers[place - 1], [(tiers[place - 1], document, start)]))
                        length, start = length - tiers[place - 1], start + tiers[place - 1]
                    insort(waiting[next(t for t in tiers if length <= t)], (length, document, start))
            else:
                return windows, window
    return windows, []


def power_of_two_windows(pieces: list[Piece]) -> list[tuple[int, list[Piece]]]:
    """The pieces cut into full windows whose lengths are powers of two, longest first."""
    left, windows = sum(length for length, _, _ in pieces), []
    pieces = list(reversed(pieces))
    while left:
        size = gap = 1 << (left.bit_length() - 1)
        window = []
        while gap:
            length, document, start = pieces.pop()
            taken = min(gap, length)
            window.append((taken, document, start))
            if taken < length:
                pieces.append((length - taken, document, start + taken))
            gap -= taken
        windows.append((size, window))
        left -= size
    return windows


def balanced_steps(windows: list[tuple[int, list[Piece]]], size: int) -> list[int]:
    """A step number per window: steps hold up to `size` windows of one tier and cost about the same."""
    steps, first = [0] * len(windows), 0
    by_tier: dict[int, list[tuple[int, int]]] = {}
    for at, (tier, pieces) in enumerate(windows):
        by_tier.setdefault(tier, []).append((sum(length * length for length, _, _ in pieces), at))
    for tier in sorted(by_tier):
        costly_first = sorted(by_tier[tier], reverse=True)
        count = -(-len(costly_first) // size)
        for rank, (_, at) in enumerate(costly_first):
            turn, place = divmod(rank, count)
            steps[at] = first + (place if turn % 2 == 0 else count - 1 - place)
        first += count
    return steps


def pack_documents(docs: DataFrame, tokenizers: str, vocabulary: str = VOCABULARY, tiers: tuple[int, ...] = TIERS,
                   end_id: int = END_OF_DOCUMENT, step_windows: int = STEP_WINDOWS) -> DataFrame:
    """Tokenize `docs` (doc_id, text) and pack all their tokens; other columns are ignored.

    `tokenizers` is a folder, present on every executor, with the vocabulary files. Each document
    ends with `end_id`, so a null or empty text is that one token. Returns one row per piece: doc_id
    (null where it was null), start, length, doc_tokens, ids (32-bit little-endian integers),
    sequence_id, offset, window (the sequence's length) and step. A row that repeats a doc_id is a
    document of its own. The same input partition always gives the same rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizers, vocabulary)
        partition = TaskContext.get().partitionId() << 33
        tokens: dict[int, np.ndarray] = {}
        names: dict[int, int | None] = {}
        left: list[Piece] = []
        sequence = step = 0

        def rows(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
            nonlocal sequence, step
            steps = balanced_steps(windows, step_windows)
            out: list[tuple] = []
            for (size, pieces), own_step in zip(windows, steps):
                offset = 0
                for length, document, start in pieces:
                    ids = tokens[document]
                    out.append((names[document], start, length, len(ids), ids[start:start + length].tobytes(),
                                partition + sequence, offset, size, partition + step + own_step))
                    offset += length
                sequence += 1
            step += max(steps, default=-1) + 1
            kinds = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(list(zip(*out)) or [[]] * 9, kinds)],
                names=["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset", "window", "step"])

        number = total = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                tokens[number], names[number] = ids, doc_id
                left.append((len(ids), number, 0))
                total += len(ids)
                number += 1
                if total >= BLOCK_TOKENS:
                    windows, left = pack_pieces(left, tiers)
                    yield rows(windows)
                    held = {document for _, document, _ in left}
                    tokens, names = ({k: d[k] for k in held} for d in (tokens, names))
                    total = 0
        windows, left = pack_pieces(left, tiers)
        yield rows(windows + power_of_two_windows(left))

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(pack, "doc_id long, start long, length long, doc_tokens long, ids binary, "
                              "sequence_id long, offset long, window long, step long"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of at most 1,024 tokens, with a checksum of each piece's ids.

    The vocabulary files are read from the folder that the environment variable TOKENIZER_DIR names.
    """
    return (pack_documents(read(spark, tables, "documents"), os.environ["TOKENIZER_DIR"])
            .withColumn("ids_crc32", F.crc32("ids"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step"))
