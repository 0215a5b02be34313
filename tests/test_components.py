"""Connected components: labels, and how much work a simple group takes."""

from __future__ import annotations

import random

from postlake.operators.components import connected_components


def _jobs(spark, links) -> int:
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("components", "count the jobs")
    before = len(tracker.getJobIdsForGroup("components"))
    connected_components(spark, links)
    jobs = len(tracker.getJobIdsForGroup("components")) - before
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return jobs


def test_labels_of_chains_and_random_links(spark):
    rng = random.Random(5)
    links = [(n, f"chain{v}") for v in range(60) for n in (v, v + 1)]
    links += [(rng.randrange(100, 400), f"r{rng.randrange(200)}") for _ in range(350)] + [(900, "alone"), (None, "r1"), (901, None)]
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    known = [(n, v) for n, v in links if n is not None and v is not None]
    for n, v in known:
        parent[root(n)] = root(v)
    smallest: dict = {}
    for n, _ in known:
        smallest[root(n)] = min(n, smallest.get(root(n), n))
    rows = connected_components(spark, spark.createDataFrame(links, "node int, via string")).collect()
    assert sorted((r.node, r.component) for r in rows) == sorted({(n, smallest[root(n)]) for n, _ in known})


def test_a_star_is_settled_after_one_round(spark):
    star = spark.createDataFrame([(n, v) for v in range(1, 40) for n in (0, v)], "node int, via int")
    assert _jobs(spark, star) < 22
