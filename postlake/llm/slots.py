"""Fixed-size count tables over hashes, built by the executors.

The table counts hashes by their leading bits. Its size is set by `bits` alone, whatever the
input, so it can be sent to every task. A count is never below the true number of hashes equal
to a given one (each task's share saturates at 65,535), hence an empty slot proves that a hash
does not occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16


def slot_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def count_slots(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int) -> np.ndarray:
    """How many of the hashes that `hashes_of` finds in `rows` fall into each of 2**bits slots.

    Each task sends one table; the tables are added up in executors, a part of the slots at a
    time, and the driver receives their sum.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, dtype=np.int64)
        for batch in batches:
            for hashes in hashes_of(batch):
                total += np.bincount(slot_of(hashes, bits), minlength=1 << bits)
        if total.any():
            parts = np.minimum(total, 65_535).astype(np.uint16).reshape(PARTS, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(PARTS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                values = np.frombuffer(counts.as_buffer(), dtype=np.uint16)
                if part in sums:
                    sums[part] += values
                else:
                    sums[part] = values.astype(np.uint32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            names=["part", "counts"])

    schema = "part int, counts binary"
    merged = rows.mapInArrow(count, schema).repartition(PARTS, "part").mapInArrow(add, schema)
    table = np.zeros((PARTS, (1 << bits) // PARTS), dtype=np.uint32)
    for part, counts in merged.collect():
        table[part] = np.frombuffer(counts, dtype=np.uint32)
    return table.reshape(-1)


def mark_slots(hashes: DataFrame, bits: int) -> np.ndarray:
    """2**bits flags (packed, eight to a byte): which slots the values of the one long column `hashes` fall into."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            slots = slot_of(batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64), bits)
            for part in np.unique(slots >> (bits - 4)).tolist():
                flags = parts.setdefault(part, np.zeros((1 << bits) // PARTS, dtype=bool))
                flags[slots[slots >> (bits - 4) == part] & (len(flags) - 1)] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.int32()), pa.array([np.packbits(f).tobytes() for f in parts.values()], pa.binary())],
            names=["part", "flags"])

    column = hashes.columns[0]
    routed = hashes.select(F.shiftrightunsigned(column, 60).alias("part"), column).repartition(PARTS, "part")
    table = np.zeros((PARTS, (1 << bits) // PARTS // 8), dtype=np.uint8)
    for part, flags in routed.mapInArrow(mark, "part int, flags binary").collect():
        table[part] |= np.frombuffer(flags, dtype=np.uint8)
    return table.reshape(-1)


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash falls into a marked slot: false proves that it was not among the marked values."""
    slots = slot_of(hashes, int(len(table) * 8).bit_length() - 1)
    return (table[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1


def rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id, text and the columns of `ids` for the rows of `docs` whose doc_id occurs in `ids`, which holds it once.

    Marked slots drop most other rows where they are read, so that few texts are shuffled for the join.
    """
    bits = min(27, max(16, (16 * ids.count()).bit_length()))
    flags = docs.sparkSession.sparkContext.broadcast(mark_slots(ids.select(F.xxhash64("doc_id")), bits))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.select(["doc_id", "text"]).filter(pa.array(marked(flags.value, slots)))

    return (docs.select("doc_id", "text", F.xxhash64("doc_id").alias("slot"))
            .mapInArrow(keep, "doc_id long, text string").join(ids, "doc_id"))
