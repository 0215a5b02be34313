"""Benchmark items without templates: short ones and ones made of numbers. The texts are made up for the test."""

from __future__ import annotations

from postlake.llm.decontamination import benchmark_matches

LONG = "A farmer sells twelve baskets of ripe apples at the market and keeps three more for his own family"


def test_items_without_templates(spark):
    items = {1: "Name the largest moon known", 2: "1 2 3 5 8 13 21 34 55 89", 3: "Yes it is", 4: "", 5: None, 6: LONG,
             7: "one two three four five one two three four five six"}
    docs = {
        1: "He said: name the LARGEST moon known to us.", 2: "name the largest known moon", 3: "so 1 2 3 5 8 13 21 34 55 89 144",
        4: "1 2 3 5 8 and then 13 21 34 55 89", 5: "yes it is", 6: "Yes it is late", 7: "", 8: None, 9: f"Well. {LONG}. Right",
        10: "1 2 3 5 8 13 21 34 55 90", 11: LONG.replace("twelve", "12"),
        # All windows of item 1 and half of item 2, far apart.
        12: "1 2 3 5 8 13 21 34 " + "other words " * 50_000 + "Name the largest moon known",
    }
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    corpus = spark.createDataFrame([(k, t, "x") for k, t in docs.items()], "doc_id long, text string, item_id string").repartition(3)
    found = {(r.doc_id, r.item_id): (r.share, r.changed) for r in benchmark_matches(corpus, benchmark).collect()}
    assert {pair for pair in found if pair[1] != 6} == {(1, 1), (12, 1), (3, 2), (5, 3)}
    assert {pair[0] for pair in found if pair[1] == 6} >= {9}
    assert all(found[pair] == (1.0, False) for pair in found if pair[1] != 6)
    assert not benchmark_matches(corpus.limit(0), benchmark).collect()
    assert not benchmark_matches(corpus, benchmark.limit(0)).collect()
