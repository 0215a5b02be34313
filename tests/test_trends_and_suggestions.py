"""Trending tags and category suggestions against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from postlake.domain import ALLOWED_CATEGORIES
from postlake.functions import suggestions
from postlake.plans.audits import suggest_allowed_categories
from postlake.plans.messages import stream_clean_rows
from postlake.plans.trends import trending_tags, trending_tags_daily


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def meant(text: str) -> list[str]:
    found = set()
    for piece in text.split(","):
        distance = {c: edits(piece.strip().lower(), c) for c in ALLOWED_CATEGORIES}
        if min(distance.values()) <= 2:
            found |= {c for c, d in distance.items() if d == min(distance.values())}
    return sorted(found)


def test_suggestions(spark):
    known = {"Art": ["art"], "art,travel": ["art", "travel"], "home decor": ["home-decor"], "gardening": [], "": [], ",": [],
             "\t Travle ,TRAVEL,, beauti": ["beauty", "travel"], "aüt": ["art"], "qoutes" * 500: []}
    rows = spark.createDataFrame([(t,) for t in known], "t string").select("t", suggestions("t").alias("s")).collect()
    assert {r.t: r.s for r in rows} == known == {t: meant(t) for t in known}


def test_suggestions_for_all_rejected_texts(spark, odd):
    found = {r.category_text: (r.posts, r.suggestions) for r in suggest_allowed_categories(spark, odd).collect()}
    assert found and not set(found) & set(ALLOWED_CATEGORIES)
    assert all(near == meant(text) for text, (_, near) in found.items())
    rejected = stream_clean_rows(spark, odd).filter("category_outlier is not null").select("category_outlier", "unique_id").distinct()
    posts = Counter(r.category_outlier for r in rejected.collect() if r.unique_id is not None)
    assert all(found[text][0] >= count for text, count in posts.items())


def trends(rows: list[tuple]) -> list[tuple]:
    days, posts = set(), defaultdict(set)
    for day, key, tags in rows:
        if key is not None:
            days.add(day)
            for tag in (tags or "").split(","):
                if tag.strip() and tag.strip().lower() != "no tags":
                    posts[day, tag.strip().lower()].add(key)
    found = []
    for day in sorted(days):
        if day < min(days) + dt.timedelta(7):
            continue
        gains = []
        for held, tag in posts:
            if held == day:
                week = sum(len(posts.get((day - dt.timedelta(k), tag), ())) for k in range(1, 8))
                gains.append((week - 7 * len(posts[day, tag]), tag, len(posts[day, tag]), week))
        found += [(day, k, tag, n, week, -gain) for k, (gain, tag, n, week) in enumerate(sorted(g for g in gains if g[0] < 0)[:10], 1)]
    return found


def test_trending_tags(spark, odd):
    rows = [(dt.date(r.timestamp.year, r.timestamp.month, r.timestamp.day), r.unique_id, r.tag_list)
            for r in stream_clean_rows(spark, odd).selectExpr("timestamp", "unique_id", "tag_list").collect()]
    found = [tuple(r) for r in trending_tags_daily(spark, odd).orderBy("day", "rank").collect()]
    assert found and found == trends(rows)


def test_trending_tags_after_gaps(spark):
    day = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(0, "p", None), (7, "p", "B, a,a"), (7, "p", "b"), (7, None, "c"), (9, "p", "a"), (9, "q", "A "), (20, "r", "no tags")]
    df = spark.createDataFrame([(day + dt.timedelta(d), k, t) for d, k, t in rows], "timestamp timestamp, unique_id string, tag_list string")
    found = [tuple(r) for r in trending_tags(df).orderBy("day", "rank").collect()]
    assert found == trends([((day + dt.timedelta(d)).date(), k, t) for d, k, t in rows]) and len(found) == 3
    assert not trending_tags(df.limit(0)).collect()
