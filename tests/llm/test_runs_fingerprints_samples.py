"""Periodic runs, additive fingerprints and resampling against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from postlake.llm.multiset_hash import (decoded, encoded, fingerprint_likeness, likeness, summed_fingerprints,
                                        with_fingerprints)
from postlake.llm.periodic_runs import collapse_runs, find_runs, run_digests
from postlake.llm.target_sampling import key_at, resample

ODD_TEXTS = [None, "", " \n\t ", "one", "x" * 100_000, "a " * 50_000, "same words here", "same words here", "é ü\x1c ß\x85é", "\n\n\n"]


def expected_runs(words: list) -> list[tuple]:
    """Every period at every position."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def repetitive_words(rng: random.Random, size: int, kinds: int) -> list[int]:
    words = [rng.randrange(kinds) for _ in range(size)]
    for _ in range(rng.randrange(5) if size else 0):
        start, period = rng.randrange(size), rng.randint(1, size // 4 + 1)
        for at in range(start + period, min(size, start + period * rng.choice([3, 4, 5, 9]) + rng.randrange(period))):
            words[at] = words[at - period]
    return words


def test_runs_equal_all_periods_at_all_positions():
    rng = random.Random(3)
    for _ in range(600):
        words = repetitive_words(rng, rng.choice([0, 1, 5, 6, 9, 40, 130, 500]), rng.choice([1, 2, 3, 60]))
        found = find_runs(np.array(words, dtype=np.uint64), len(words)).tolist()
        assert [(start, period, length) for start, length, period in found] == expected_runs(words)


def test_runs_of_texts_and_what_is_left(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{k}" for k in repetitive_words(rng, 200, 40)) for _ in range(40)] + ODD_TEXTS
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)] + [(None, "b " * 9, "x", 1), (3, texts[3], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, `start` int")
    found = Counter((r.doc_id, r.n_words, tuple((s, p, n) for s, n, p in r.runs), r.collapsed) for r in collapse_runs(docs).collect())
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = expected_runs(words) if len(words) < 10_000 else [(0, 1, len(words))]
        gone = {at for start, period, length in runs for at in range(start + period, start + length)}
        expected[doc_id, len(words), tuple(runs), " ".join(w for at, w in enumerate(words) if at not in gone)] += 1
    assert found == expected
    assert run_digests(docs).filter("doc_id is null").first()[1:6] == (1, 0, 9, 1, 9000)
    assert run_digests(docs).filter("n_runs = 0 and length is null").count() > 0


def test_runs_of_nothing(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def fingerprints(spark, texts: list) -> list:
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    return [r.f for r in sorted(with_fingerprints(docs, {"text": "f"}).collect())]


def test_fingerprints_ignore_order_and_add_up(spark):
    a, b, swapped, both, twice, null, empty = fingerprints(
        spark, ["one two three four\nsecond line", "other\n", "second line\none two three four",
                "other\n\none two three four\nsecond line", "second line\nsecond line", None, ""])
    assert a == swapped and null == empty and len({a, b, both, twice, null}) == 5
    left, right = decoded([a]), decoded([b])
    total = left.copy()
    for part in left.dtype.names:
        total[part] += right[part]
    assert encoded(total) == [both]


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(5)
    words = [[f"w{rng.randrange(3000)}" for _ in range(1000)] for _ in range(2)]
    made = decoded(fingerprints(spark, [" ".join(words[0][:1000 - cut] + words[1][:cut]) for cut in (0, 250, 500, 1000)]))
    same, most, half, none = likeness(np.repeat(made[:1], 4), made)
    assert same == 1 and 0.65 < most < 0.85 and 0.35 < half < 0.65 and none < 0.2


def test_documents_go_in_and_out_of_a_source(spark):
    rows = [(source, 1, text) for source in ("web", None) for text in ["a b c\nd", "x y", "x y", None, "gone\nlater"] * 30]
    rows += [(source, -1, "gone\nlater") for source in ("web", None) for _ in range(30)] + [("web", None, "unsure"), ("books", 1, "x y")]
    docs = spark.createDataFrame(rows, "source string, sign int, text string").repartition(7)
    found = {r.source: r.fingerprint for r in summed_fingerprints(
        with_fingerprints(docs, {"text": "fingerprint"}), "source", sign="sign").collect()}
    whole, book = fingerprints(spark, ["\n".join(["a b c\nd\nx y\nx y\n"] * 30), "x y"])
    assert found == {"web": whole, None: whole, "books": book}
    pairs = spark.createDataFrame([(whole, whole), (whole, None)], "a string, b string")
    assert [r[0] for r in pairs.select(fingerprint_likeness("a", "b")).collect()] == [1.0, None]


def test_fingerprints_of_odd_and_no_texts(spark):
    made = fingerprints(spark, ODD_TEXTS)
    assert [made.index(f) for f in made] == [0, 0, 2, 3, 4, 5, 6, 6, 8, 9]
    nothing = with_fingerprints(spark.createDataFrame([], "source string, text string"), {"text": "fingerprint"})
    assert nothing.collect() == [] and summed_fingerprints(nothing, "source").collect() == []


@pytest.mark.parametrize("longest", [1, 2])
def test_draws_equal_a_full_sort(spark, longest):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["Apple", "pear,", "Größe", "x1_y2", "fig.", "plum"], k=rng.choice([5, 19, 20, 60]))) for _ in range(300)]
    rows = [(k, text, 1, "x") for k, text in enumerate(texts + ODD_TEXTS)] + [(7, texts[7], 1, "x"), (None, texts[8], 1, "x")]
    target = ["apple APPLE fig", None, "größe pear"]
    found = resample(spark.createDataFrame(rows, "doc_id long, text string, score int, place string").repartition(5),
                     spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)

    def features(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        runs = [" ".join(words[k:k + width]) for width in range(1, longest + 1) for k in range(len(words) - width + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    own = [(doc_id, *features(text)) for doc_id, text, *_ in rows]
    have = Counter(bucket for *_, found_in in own for bucket in found_in)
    want = Counter(bucket for text in target for bucket in features(text)[1])
    scored = []
    for doc_id, n_words, buckets in own:
        weight = sum(math.floor(1000 * math.log((want[b] + 1) * (have.total() + 10_000) / ((have[b] + 1) * (want.total() + 10_000))))
                     for b in buckets)
        share = (int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log(share)))
        scored.append([doc_id, len(buckets), weight, score, None, n_words])
    able = sorted((row for row in scored if row[5] >= 20 and row[0] is not None), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(able[:len(able) // 10], 1):
        row[4] = rank
    assert Counter(tuple(r) for r in found.collect()) == Counter(tuple(row[:5]) for row in scored)


def test_cutoff_key_among_ties(spark):
    keys = [(k // 50 * 50, k % 40) for k in range(2_000)]
    stored = spark.createDataFrame(keys, "place long, doc_id long").repartition(6).checkpoint()
    for rank in (1, 2, 333, 1_000, 1_999, 2_000):
        assert key_at(stored, rank) == sorted(keys)[rank - 1]


def test_draws_from_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert resample(nothing, nothing).collect() == []
