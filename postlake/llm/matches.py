"""Positions of pattern matches in texts, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def match_rows(docs: DataFrame, patterns: dict[str, str], signs: dict[str, Column]) -> DataFrame:
    """doc_id, digest (of the text), kind, number, value, start and end of each match of each pattern.

    `docs` has doc_id and text. `signs` gives per kind a cheap condition on `text` that holds for all
    texts with a match; the pattern is only tried on these. Offsets count code points; the end is exclusive. Every text
    also gives one row with a null kind. Equal rows of `docs` count as one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def found(kind: str, pattern: str) -> Column:
        there = F.col(f"has_{kind}")
        return F.struct(F.lit(kind).alias("kind"),
                        F.when(there, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("vals"),
                        F.when(there, F.transform(F.split("text", pattern, -1), F.length)).alias("gaps"))

    each = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("digest"))
            .withColumns({f"has_{kind}": sign for kind, sign in signs.items()})
            .select("doc_id", "digest", F.inline(F.array(*[found(k, p) for k, p in patterns.items()],
                                                         F.struct(F.lit(None).cast("string").alias("kind"), F.array(F.lit("")).alias("vals"),
                                                                  F.array(F.lit(0)).alias("gaps"))))))
    matches = (each.select("doc_id", "digest", "kind", F.posexplode(F.arrays_zip("vals", "gaps")).alias("number", "m"))
               .select("doc_id", "digest", "kind", "number", F.col("m.vals").alias("value"), F.col("m.gaps").alias("gap"))
               .filter("value is not null").dropDuplicates(["doc_id", "digest", "kind", "number"]))
    before = Window.partitionBy("doc_id", "digest", "kind").orderBy("number")
    return (matches.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(before))
            .withColumn("start", F.col("end") - F.length("value"))
            .select("doc_id", "digest", "kind", "number", "value", "start", "end"))
