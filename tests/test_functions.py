"""Column rules on small rows built here, including odd ones (NULL, empty, padded, mixed case)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlake.functions import (
    allowed_or_null,
    expand_suffix,
    normalized_tags,
    outlier,
    parse_count,
    replace_placeholders,
    split_list,
    strip_separator,
)

COUNTS = [
    ("25", 25), ("25k", 25000), ("25K", 25000), ("2M", 2000000), ("2m", 2000000), ("1.5k", 1500),
    ("1.2345k", 1234), ("1.5", 1), ("3000M", 3000000000), ("3000m", 3000000000), ("-5", None),
    ("1,200", None), ("k", None), ("unknown", None), ("", None), (None, None), (" 12k ", 12000),
    ("n/a", None), ("12kk", None), ("1.", None), (".5k", None), ("1234567890123", None),
    ("999999999999.999999M", 999999999999999999), ("\t7\n", 7), ("0", 0), ("007k", 7000),
]


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_count(spark):
    got = _one(spark, [c for c, _ in COUNTS], parse_count)
    assert got == [want for _, want in COUNTS]


def test_expand_suffix_as_coded(spark):
    cases = [("25", "25"), ("25k", "25000"), ("25K", "25K"), ("2M", "2000000"), ("2m", "2m"), ("1.5k", "1.5000"),
             ("3000M", "3000000000"), ("k", "000"), (" 12k ", " 12k "), ("", ""), (None, None), ("kMk", "000M000")]
    assert _one(spark, [c for c, _ in cases], expand_suffix) == [w for _, w in cases]


def test_placeholders_tags_and_categories(spark):
    descriptions = ["No description available Story format", "", "null", "  ", "no description available story format",
                    None, "Brush work"]
    assert _one(spark, descriptions, replace_placeholders) == [None, None, "null", "  ",
                                                               "no description available story format", None,
                                                               "Brush work"]
    assert _one(spark, ["a, b,,c", "diy,home decor", "", None, "solo"], strip_separator) == [
        "a bc", "diyhome decor", "", None, "solo"]
    cats = ["art", "Art", "art,travel", "travel ", "", None, "finance"]
    assert _one(spark, cats, allowed_or_null) == ["art", None, None, None, None, None, "finance"]
    assert _one(spark, cats, outlier) == [None, "Art", "art,travel", "travel ", "", None, None]
    assert _one(spark, cats, lambda c: split_list(allowed_or_null(c))) == [
        ["art"], None, None, None, None, None, ["finance"]]
    # Law: exactly one of the validated category and the outlier is set, unless the input is NULL.
    for cat, kept, out in zip(cats, _one(spark, cats, allowed_or_null), _one(spark, cats, outlier)):
        assert (cat is None and kept is None and out is None) or ((kept is None) != (out is None))


def test_split_list_separator_is_literal(spark):
    assert _one(spark, ["a.b", "a|b", "a,b"], lambda c: split_list(c, ".")) == [["a", "b"], ["a|b"], ["a,b"]]


@pytest.mark.parametrize("text, tags", [
    ("diy, Home Decor ,,DIY", ["diy", "home decor"]), ("No tags", []), ("", []), (None, []),
    (" ÉTÉ ,été", ["été"]), ("a,b,a", ["a", "b"]), ("no tags, x", ["x"]),
])
def test_normalized_tags(spark, text, tags):
    assert sorted(_one(spark, [text], normalized_tags)[0]) == sorted(tags)
