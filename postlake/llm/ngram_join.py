"""Similarity join of documents on their word shingles, with an exact Jaccard threshold.

Documents with equal shingle sets form one class, and the join works on classes. Two sets that
are similar enough share a shingle among their rarest ones (as many as may be missing, plus
one), so each class is filed under these. That leaves few candidates:

1. Each class is compared with the class that it shares most of its filed shingles with, which
   joins most near copies into groups without comparing all members of a group.
2. Classes that still share a filed shingle, but not a group, go through signature trees,
   which drop all pairs whose greatest possible overlap is too small. Classes left with a
   possible partner meet again with their full sets, and each task returns only the links that
   join two groups it has not joined yet: fewer than it has classes, however many are alike.

Every link is checked on the full shingle sets, and no link between two groups is missed.
Shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.catalog import read, work_root
from postlake.llm.signature_tree import BITMAP_WORDS, bitmap, folded, greatest_overlap, possible_pairs
from postlake.llm.slots import count_slots, mark_slots, marked, rows_with_ids, slot_of
from postlake.llm.words import mixed, shingle_sets, windows, words_in_pieces
from postlake.operators.components import connected_components

FREQUENCY_BITS = 20
BUCKET_ROWS = 4_096
TREE_ROWS = 50_000
COPY_SALTS = 16
PIVOT_ROWS = 128


def _set_hash(shingles: np.ndarray) -> int:
    """One hash for a whole sorted set."""
    position = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mixed(np.array([mixed(shingles ^ mixed(position)).sum(dtype=np.uint64)]))[0].view(np.int64))


def shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur in all texts, as a table of fixed size; only the order of shingles depends on it."""
    return count_slots(texts, lambda batch: (windows(words.hashes, width)
                                             for _, words in words_in_pieces(batch.column("text"))), FREQUENCY_BITS)


def shingle_classes(docs: DataFrame, width: int) -> DataFrame:
    """Per document its number of shingles, its class (a hash of the set) and the bitmap of the set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in words_in_pieces(batch.column("text")):
                rows = [(len(s), _set_hash(s), bitmap(s).tobytes()) if len(s) else (0, None, None)
                        for s in shingle_sets(words, width)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(rows)),
                     *(pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary())))],
                    names=["doc_id", "n_shingles", "class", "bits"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, class long, bits binary")


def filed_shingles(docs: DataFrame, width: int, percent: int, frequencies, wanted=None) -> DataFrame:
    """(shingle, class) for the rarest shingles of each document, as many as its similar sets cannot all lack.

    `frequencies` is a broadcast table of `shingle_frequencies`. `wanted`, a broadcast table of marked
    slots, leaves out shingles in other slots.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in words_in_pieces(batch.column("text")):
                filed, owner, counts = [], [], []
                for shingles in shingle_sets(words, width):
                    if size := len(shingles):
                        rank = np.lexsort((shingles, frequencies.value[slot_of(shingles, FREQUENCY_BITS)]))
                        own = shingles[rank[:size - -(-percent * size // 100) + 1]]
                        own = own if wanted is None else own[marked(wanted.value, own)]
                        filed.append(own)
                        owner.append(_set_hash(shingles))
                        counts.append(len(own))
                if filed:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(filed).view(np.int64)),
                                                      pa.array(np.repeat(np.array(owner, np.int64), counts))],
                                                     names=["shingle", "class"])

    return docs.mapInArrow(file, "shingle long, class long")


def _class_sets(wanted: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(class, shingles) for the distinct classes in `wanted`, each read from one of its documents."""
    readers = classes.join(wanted, "class").groupBy("class").agg(F.min("doc_id").alias("doc_id")).checkpoint()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in words_in_pieces(batch.column("text")):
                found = list(shingle_sets(words, width))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("class").slice(first, len(found)), pa.array([s.tobytes() for s in found], pa.binary())],
                    names=["class", "shingles"])

    texts = rows_with_ids(docs, readers).dropDuplicates(["class"])
    return texts.select("class", "text").mapInArrow(sets, "class long, shingles binary").checkpoint()


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least `percent`."""
    if len(left) > len(right):
        left, right = right, left
    both = int((right[np.minimum(np.searchsorted(right, left), len(right) - 1)] == left).sum())
    return 100 * both >= percent * (len(left) + len(right) - both)


def _similar(pairs: DataFrame, classes: DataFrame, percent: int, full_sets: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs (a, b) of classes whose shingle sets have a Jaccard similarity of at least `percent`.

    `full_sets` gives the sets of a frame of classes.

    Bitmaps rule out most other pairs before any text is read again. Many classes may have the same
    partner b, whose row is then repeated so that its pairs are spread over several tasks.
    """
    known = classes.join(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "class")
    known = known.groupBy("class").agg(F.first("n_shingles").alias("size"), F.first("bits").alias("bits"))
    busy = (pairs.groupBy("b").count().filter(F.col("count") > PIVOT_ROWS)
            .select("b", F.ceil(F.col("count") / PIVOT_ROWS).alias("shares")).checkpoint())
    pairs = (pairs.join(busy, "b", "left")
             .select("a", "b", F.pmod(F.xxhash64("a"), F.coalesce("shares", F.lit(1))).alias("share")))

    def shared_out(rows: DataFrame) -> DataFrame:
        return (rows.join(busy, "b", "left").withColumn("share", F.explode(
            F.sequence(F.lit(0).cast("long"), F.coalesce("shares", F.lit(1)) - 1))).drop("shares"))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = zip(batch.column("size_a").to_pylist(), batch.column("size_b").to_pylist())
            bits = ([np.frombuffer(b.as_buffer(), dtype=np.uint64) for b in pair]
                    for pair in zip(batch.column("bits_a"), batch.column("bits_b")))
            keep = [(100 + percent) * greatest_overlap(a, bits_a, b, bits_b) >= percent * (a + b)
                    for (a, b), (bits_a, bits_b) in zip(sizes, bits)]
            yield batch.select(["a", "b", "share"]).filter(pa.array(keep, pa.bool_()))

    pairs = (pairs.join(known.toDF("a", "size_a", "bits_a"), "a")
             .join(shared_out(known.toDF("b", "size_b", "bits_b")), ["b", "share"])
             .mapInArrow(possible, "a long, b long, share long").checkpoint())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [alike(*(np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in pair), percent)
                    for pair in zip(batch.column("left"), batch.column("right"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct())
    return (pairs.join(full.toDF("a", "left"), "a").join(shared_out(full.toDF("b", "right")), ["b", "share"])
            .mapInArrow(compare, "a long, b long"))


def _groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(class, group) of all classes in the links; the group is its smallest class."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.struct("a", "b").alias("via"))
    return connected_components(spark, ends).toDF("class", "group")


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of batches sorted by bucket, about TREE_ROWS at a time, with all rows of a bucket together."""
    waiting, count = [], 0
    for batch in batches:
        bucket = batch.column("bucket").to_numpy()
        cuts = np.flatnonzero(bucket[1:] != bucket[:-1]) + 1
        if waiting and batch.num_rows and bucket[0] != waiting[-1].column("bucket")[-1].as_py():
            cuts = np.concatenate([[0], cuts])
        start = 0
        for cut in cuts.tolist():
            if count + cut - start >= TREE_ROWS:
                yield pa.Table.from_batches([*waiting, batch.slice(start, cut - start)])
                waiting, count, start = [], 0, cut
        if batch.num_rows > start:
            waiting.append(batch.slice(start))
            count += batch.num_rows - start
    if count:
        yield pa.Table.from_batches(waiting)


def _meetings(table: pa.Table, bits: list[np.ndarray], percent: int, settled: Callable[[int, int], bool]) -> Iterator[tuple[int, int]]:
    """Rows of one bucket, but of different groups, that may be similar enough by their whole bitmaps.

    Pairs that are `settled` by then are passed over.
    """
    bucket, size, group = (table[c].to_numpy() for c in ("bucket", "n_shingles", "group"))
    short = np.stack([folded(b, BITMAP_WORDS) for b in bits])
    for rows, others in possible_pairs(bucket, size, group, short, percent):
        for x, y in zip(rows.tolist(), others.tolist()):
            if not settled(x, y) and (100 + percent) * greatest_overlap(int(size[x]), bits[x], int(size[y]), bits[y]) \
                    >= percent * int(size[x] + size[y]):
                yield x, y


def _distinct_buckets(rows: DataFrame, bucket: str) -> DataFrame:
    """One bucket for each set of classes that shares one, with its number of rows, if it holds several groups."""
    return (rows.groupBy(bucket).agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("rows"),
                                     F.bit_xor("class").alias("members"), F.sum(F.hash("class")).alias("check"))
            .filter("low <> high").groupBy("rows", "members", "check").agg(F.min(bucket).alias(bucket)))


def tree_links(filed: DataFrame, groups: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between similar classes of different groups, enough to join all groups that any such link joins."""
    known = (classes.select("class", "n_shingles", "bits").join(filed.select("class").distinct(), "class")
             .dropDuplicates(["class"]).join(groups, "class", "left")
             .withColumn("group", F.coalesce("group", "class")))
    placed = filed.join(known.select("class", "group"), "class")
    # A passage puts the same classes under each of its shingles.
    mixed_buckets = _distinct_buckets(placed, "shingle").select("shingle", F.ceil(F.col("rows") / BUCKET_ROWS).alias("blocks"))
    # A bucket too large for one tree is cut into blocks, and each two blocks meet in a tree of their own.
    block, other = F.pmod(F.xxhash64("class"), F.col("blocks")), F.col("other")
    rows = (placed.join(mixed_buckets, "shingle")
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select(F.xxhash64("shingle", F.least(block, other), F.greatest(block, other)).alias("bucket"), "class")
            .join(known, "class"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            bits = [np.frombuffer(b.as_buffer(), dtype=np.uint64) for b in table["bits"]]
            met = [False] * table.num_rows
            for x, y in _meetings(table, bits, percent, lambda x, y: met[x] and met[y]):
                met[x] = met[y] = True
            yield from table.drop_columns(["bits"]).filter(pa.array(met)).to_batches()

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [np.sort(np.frombuffer(s.as_buffer(), dtype=np.uint64).astype(np.uint32)).tobytes() for s in batch.column("shingles")]
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(short, pa.binary())], names=["class", "shingles"])

    def link(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            sets = [np.frombuffer(s.as_buffer(), dtype=kind) for s in table["shingles"]]
            group, label = table["group"].to_pylist(), table["class"].to_pylist()
            joined: dict[int, int] = {}

            def root(name: int) -> int:
                while (above := joined.get(name, name)) != name:
                    joined[name] = joined.get(above, above)
                    name = above
                return name

            links = []
            for x, y in _meetings(table, [bitmap(s.astype(np.uint64)) for s in sets], percent, lambda x, y: root(group[x]) == root(group[y])):
                if alike(sets[x], sets[y], percent):
                    joined[root(group[x])] = root(group[y])
                    links.append((label[y], label[x]))
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    order = ["bucket", "n_shingles"]
    met = (rows.repartition("bucket").sortWithinPartitions(*order).select(*order, "group", "class", "bits")
           .mapInArrow(search, "bucket long, n_shingles long, group long, class long").checkpoint())
    # Without the others, the classes left in many buckets are the same, and full sets are large.
    met = met.join(_distinct_buckets(met, "bucket").select("bucket"), "bucket").checkpoint()
    full = _class_sets(met.select("class").distinct(), classes, docs, width)

    def links(rows: DataFrame, sets: DataFrame, kind: type) -> DataFrame:
        return (rows.join(sets, "class").repartition("bucket").sortWithinPartitions(*order)
                .select(*order, "group", "class", "shingles")
                .mapInArrow(lambda batches: link(batches, kind), "a long, b long").distinct())

    # Half of each hash tells shingles apart nearly always, and a set goes to many buckets. Where a link turns out
    # wrong, it may have stood in for a right one, so all classes connected with it are searched by whole hashes.
    likely = links(met, full.mapInArrow(halves, "class long, shingles binary"), np.uint32).checkpoint()
    right = _similar(likely, classes, percent, lambda wanted: full).checkpoint()
    wrong = likely.join(right, ["a", "b"], "left_anti").checkpoint()
    if wrong.isEmpty():
        return right
    connected = _groups(docs.sparkSession, likely)
    doubtful = connected.join(connected.join(wrong.select(F.col("a").alias("class")), "class").select("group").distinct(), "group")
    return right.union(links(met.join(doubtful.select("class"), "class", "left_semi"), full, np.uint64))


def similarity_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked, directly or through others, by similar sets of word shingles.

    Reads `doc_id` (integer) and `text` of `docs`; other columns are ignored. Returns one row per
    row of `docs`: doc_id, n_shingles (size of its set of distinct `width`-word shingles, A-Z
    folded to a-z) and component_id, the smallest doc_id of its group. Two documents are linked
    when their intersection is at least `percent` per cent of their union. A document with fewer
    than `width` words has one shingle, all its words; one without words (or with a null text) has
    none and is linked with nothing. Rows without a doc_id are linked with nothing and have a null
    component_id; rows that repeat a doc_id with the same text keep that id.
    """
    spark = docs.sparkSession
    work_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = shingle_classes(docs, width).checkpoint()
    classes = described.filter("doc_id is not null and n_shingles > 0")
    known = docs.filter("doc_id is not null")
    frequencies = spark.sparkContext.broadcast(shingle_frequencies(known, width))
    again = (filed_shingles(known, width, percent, frequencies).groupBy("shingle").count()
             .filter("count > 1").select("shingle").checkpoint())
    bits = min(27, max(16, (16 * again.count()).bit_length()))
    wanted = spark.sparkContext.broadcast(mark_slots(again, bits))
    entries = filed_shingles(known, width, percent, frequencies, wanted).distinct().checkpoint()
    shared = (entries.groupBy("shingle").agg(F.min("class").alias("pivot"), F.max("class").alias("last"))
              .filter("pivot <> last").select("shingle", "pivot"))
    filed = entries.join(shared, "shingle").checkpoint()
    closest = (filed.filter("class <> pivot").groupBy("class", "pivot").count()
               .groupBy("class").agg(F.max(F.struct("count", "pivot"))["pivot"].alias("b")).withColumnRenamed("class", "a"))
    links = _similar(closest.checkpoint(), classes, percent,
                     lambda wanted: _class_sets(wanted, classes, docs, width)).checkpoint()
    rest = tree_links(filed, _groups(spark, links), classes, docs, width, percent)
    groups = _groups(spark, links.union(rest).checkpoint())

    members = classes.groupBy("class").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    linked = members.join(groups, "class", "left").filter("copies > 1 or group is not null")
    linked = linked.withColumn("group", F.coalesce("group", "class")).checkpoint()
    smallest = linked.groupBy("group").agg(F.min("first").alias("component_id"))
    # Many documents can be copies of one text, so the rows of a class are spread over several keys.
    labels = (linked.join(smallest, "group").select("class", "component_id")
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(COPY_SALTS - 1)))))
    return (described.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("class")).alias("class"),
                             F.pmod(F.xxhash64("doc_id"), F.lit(COPY_SALTS)).cast("int").alias("salt"))
            .join(labels, ["class", "salt"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return similarity_components(read(spark, tables, "documents"))
