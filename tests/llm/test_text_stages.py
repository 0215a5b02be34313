"""Joins, line de-duplication, packing and decontamination against plain Python on small made-up texts."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlake.llm.cuckoo import CuckooFilter
from postlake.llm.decontamination import benchmark_matches
from postlake.llm.line_dedup import add_documents, build_index, drop_repeated_lines, remove_documents
from postlake.llm.ngram_join import shingle_classes, similarity_components, tree_links
from postlake.llm.packing import pack_documents
from postlake.llm.tokens import encoder

SCHEMA = "doc_id long, text string, filed string, `class` int"


def made_up_texts() -> list[tuple]:
    """Random words with near copies, shared lines and odd rows; the extra columns clash with internal names."""
    rng = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    line = " ".join(rng.choices(words, k=9))
    rows = []
    for doc_id in range(60):
        own = rng.choices(words, k=rng.choice([3, 5, 40, 120]))
        rows.append(" ".join(own) + (f"\n{line}\nend" if doc_id % 3 == 0 else ""))
        for _ in range(doc_id % 4):
            changed = list(own)
            changed[rng.randrange(len(own))] = "other"
            rows.append(" ".join(changed))
    rows += [None, "", " \n\t ", "One two THREE four five", "one  two three\nfour five", "x", "X", "é " * 3000, rows[5], rows[5]]
    return [(k, text, "x", 1) for k, text in enumerate(rows)]


def expected_components(rows: list[tuple]) -> dict:
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: (len(sets[k]), root(k)) for k in sets}


def test_components_equal_all_pairs(spark):
    rows = made_up_texts()
    found = similarity_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_components(rows)


def test_a_large_group_of_near_copies_gives_fewer_links_than_members(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(300)]
    texts = []
    for k in range(150):
        changed = list(words)
        changed[rng.randrange(300)] = f"new{k}"
        texts.append((k, " ".join(changed)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    classes = shingle_classes(docs, 5).checkpoint()
    filed = classes.select(F.lit(1).cast("long").alias("shingle"), "class")
    groups = spark.createDataFrame([], "class long, group long")
    links = tree_links(filed, groups, classes, docs, 5, 80).collect()
    assert len(links) == 149 and len({end for link in links for end in link}) == 150


def test_components_of_nothing(spark):
    assert similarity_components(spark.createDataFrame([], SCHEMA)).collect() == []


def cleaned(rows: list[tuple]) -> dict:
    holders = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(" \t\r\v\f").lower()].add(doc_id)
    out = {}
    for doc_id, text, *_ in rows:
        keys = [(line, line.strip(" \t\r\v\f").lower()) for line in (text or "").split("\n")]
        out[doc_id] = "\n".join(line for line, key in keys
                                if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == doc_id)
    return out


def test_lines_drop_and_return_when_documents_leave(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA)
    index = build_index(docs)

    def result(frame, using):
        return {r.document.doc_id: r.kept for r in drop_repeated_lines(frame, using).collect()}

    assert result(docs, index) == cleaned(rows)
    gone = [row for row in rows if row[0] % 2]
    left = [row for row in rows if not row[0] % 2]
    smaller = remove_documents(index, spark.createDataFrame(gone, SCHEMA).select("doc_id"))
    assert result(spark.createDataFrame(left, SCHEMA), smaller) == cleaned(left)
    assert result(docs, add_documents(smaller, spark.createDataFrame(gone, SCHEMA))) == cleaned(rows)


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000, dtype=np.uint64)
    held = CuckooFilter.of(keys[:10_000])
    assert held.contains(keys[:10_000]).all()
    assert held.contains(keys[10_000:]).mean() < 0.01
    held.remove(keys[:5_000])
    assert held.contains(keys[5_000:10_000]).all()
    assert held.contains(keys[:5_000]).mean() < 0.01


def test_packing_returns_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = made_up_texts()
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA), folder).collect()
    texts = {doc_id: reference.encode(text or "", add_special_tokens=False).ids + [0] for doc_id, text, *_ in rows}
    found = collections.defaultdict(list)
    sequences = collections.defaultdict(list)
    for p in pieces:
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, dtype=np.uint32).tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert {k: [i for _, ids in sorted(v) for i in ids] for k, v in found.items()} == texts
    for own in sequences.values():
        total = 0
        for offset, length in sorted(own):
            assert offset == total
            total += length
        assert total <= 1024 and total & (total - 1) == 0


@pytest.mark.parametrize("text", ["a  b", " lead", "trail ", "a \n b", "x\t y\n\n  z", "it's 12,5 <|endoftext|> ok", "é  ü", "\r\n \r\n"])
def test_ids_equal_the_tokenizer_file(text):
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    assert encoder(folder, "byte_bpe_50k")(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_changed_questions_are_found_when_values_change_consistently(spark):
    item = "A farmer called Tom sells 12 apples and 7 pears to his neighbour, and then 12 more apples; how many has he sold?"
    docs = [(1, f"Some words first. {item} And more."), (2, item.replace("12", "30").replace("Tom", "Ann")),
            (3, item.replace("12", "30", 1)), (4, "Nothing of the kind is in here, only other words that a farmer may say."),
            (5, None), (None, item)]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame([(9, item), (8, "short one"), (7, None)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.changed for r in found} == {(1, 9): False, (2, 9): True}


def test_questions_are_found_in_any_case(spark):
    # Made-up sentences with many names.
    item = "In Köln the größte Bank lent Anna Weiß and Otto Groß 40 euros, which Anna and Otto gave to Ćiro Ñandu from León."
    docs = [(1, item), (2, item.upper()), (3, item.lower()), (4, item.title()), (5, item.upper().replace("40", "75")),
            (6, "SOME OTHER WORDS IN CAPITALS THAT ONLY SHARE THE BANK LENT ANNA WITH THE QUESTION.")]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.changed for r in found} == {1: False, 2: False, 3: False, 4: False, 5: True}
    assert {r.share for r in found} == {1.0}
