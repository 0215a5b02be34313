"""Finds secrets in texts by their form and by how random their characters are.

Patterns find assignments to names such as `password`, access keys and long hexadecimal strings.
Other long strings are scored by two Markov models of character pairs, one of random strings and
one of ordinary words and identifiers; where the first explains a string much better, it is reported
too. Everything runs as SQL functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.catalog import read
from postlake.llm.matches import match_rows
from postlake.operators.barrier import computed_once

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of secrets with a form of their own, in the order in which spans of one start are listed.
PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"(?<![0-9a-f])[0-9a-f]{24,}"}
MIN_ASSIGNED = 6
LONG_STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Least advantage of the random model over the whole string, and per character, in natural logarithms.
MIN_RATIO, MIN_RATE = 12.0, 0.5
SAMPLE_DOCS = 2_000
PRIOR_PAIRS = 5.0
#: One identifier is made for so many words of a sampled text.
IDENTIFIER_STEP = 12


def _codes(text: Column) -> Column:
    """Positions of the characters in ALPHABET, from 0."""
    return F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)


def _pairs(codes: Column) -> Column:
    """One number per pair of neighbouring characters."""
    size = F.size(codes) - 1
    return F.zip_with(F.slice(codes, 1, size), F.slice(codes, 2, size), lambda a, b: a * len(ALPHABET) + b)


def train_pair_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each character given the one before it.

    `samples` has `text` and the label `random`. Characters outside ALPHABET must have been removed;
    null, empty and one-character texts teach nothing. Rare pairs are judged by the second character alone.
    """
    size = len(ALPHABET)
    rows = (samples.filter(F.length("text") > 1).select("random", F.explode(_pairs(_codes(F.col("text")))).alias("pair"))
            .groupBy("pair").agg(F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("ordinary")))
    counts = {row.pair: (row.random, row.ordinary) for row in rows.collect()}
    # How often each character follows any other: what a rarely seen first character is judged by.
    follows = [[0.5 + sum(counts.get(first * size + second, (0, 0))[k] for first in range(size)) for second in range(size)]
               for k in (0, 1)]
    model = []
    for first in range(size):
        own = [counts.get(first * size + second, (0, 0)) for second in range(size)]
        likely = [[(own[second][k] + PRIOR_PAIRS * follows[k][second] / sum(follows[k]))
                   / (sum(pair[k] for pair in own) + PRIOR_PAIRS) for second in range(size)] for k in (0, 1)]
        model += [math.log(r) - math.log(o) for r, o in zip(*likely)]
    return model


def identifiers(words: Column) -> Column:
    """Identifiers, paths and file names made of three neighbours at regular places in an array of words."""

    def join(at: Column) -> Column:
        a, b, c = (F.lower(F.get(words, at + k)) for k in range(3))
        number = F.pmod(F.xxhash64(a, b, c), F.lit(10 ** 9))
        date = F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), (number % 10_000).cast("int")), "yyyyMMdd")
        styles = [F.concat(a, F.initcap(b), F.initcap(c)), F.concat(F.initcap(a), F.initcap(b), F.initcap(c), number % 10),
                  F.concat_ws("_", a, b, c), F.concat_ws("/", a, b, F.concat(F.initcap(c), number % 10)),
                  F.concat(F.upper(F.substring(a, 1, 4)), F.initcap(b), F.initcap(c)), F.concat_ws("_", F.upper(a), F.upper(b)),
                  F.concat_ws("_", F.upper(F.substring(a, 1, 3)), date, number, b), F.concat_ws("-", a, b, date)]
        return F.get(F.array(*styles), F.pmod(F.hash(a, b, c), F.lit(len(styles))))

    return F.when(F.size(words) > 2, F.transform(F.sequence(F.lit(0), F.size(words) - 3, F.lit(IDENTIFIER_STEP)), join)).otherwise(F.array())


def labelled_samples(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Ordinary strings from about `sample_docs` of the documents, and as many random ones drawn from digests of them.

    Ordinary are runs of letters of at least eight characters, and identifiers in the usual styles made of words
    that follow each other in a text; the random ones are hexadecimal, base 64, and base 64 with folded case.
    """
    share = min(1.0, sample_docs / max(1, docs.count()))
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # Each identifier looks into the array again, so it is made first.
    split = computed_once(chosen.select("doc_id", F.regexp_extract_all(F.col("text").cast("string"), F.lit(r"[A-Za-z]{3,}"), F.lit(0))
                                        .alias("words")))
    words = split.select("doc_id", F.explode(F.array_distinct(F.concat(
        F.filter("words", lambda word: F.length(word) >= 8), identifiers(F.col("words"))))).alias("text"))
    digest = F.sha2(F.concat_ws(" ", "doc_id", "text"), 256)
    dense = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    drawn = words.select(F.element_at(F.array(digest, dense, F.upper(dense)), F.pmod(F.xxhash64("text"), F.lit(3)).cast("int") + 1)
                         .alias("text"))
    return words.select("text").withColumn("random", F.lit(False)).union(drawn.withColumn("random", F.lit(True)))


def randomness(text: Column, model: list[float]) -> Column:
    """By how much the random model explains the string better than the ordinary one."""
    weights = F.split(F.lit(",".join(f"{w:.4f}" for w in model)), ",").cast("array<double>")
    return F.aggregate(_pairs(_codes(text)), F.lit(0.0), lambda total, pair: total + F.get(weights, pair))


def find_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """doc_id, digest (of the text), kind, start and end of each secret in `docs` (doc_id, text).

    Every text also gives one row with a null kind. Kinds are those of PATTERNS and `random`, for
    strings that the model finds random and that overlap no other secret. Offsets count code points.
    """
    lower, long = F.lower("text"), F.col("text").rlike(LONG_STRING)
    names = [lower.contains(name) for name in ("passw", "secret", "token", "apikey", "api_key")]
    signs = {"assign": reduce(Column.__or__, names), "access": F.col("text").contains("AKIA"), "hex": long, "random": long}
    hits = match_rows(docs, PATTERNS | {"random": LONG_STRING}, signs)
    value = F.col("value")
    valid = (F.when(F.col("kind") == "assign", F.length(F.regexp_extract(value, ASSIGNMENT, 2)) >= MIN_ASSIGNED)
             .when(F.col("kind") == "random", randomness(value, model)
                   >= F.greatest(F.lit(MIN_RATIO), MIN_RATE * F.length(value)))
             .otherwise(F.lit(True)))
    known = F.when(F.col("kind").isin(list(PATTERNS)), F.struct("start", "end"))
    by_start = Window.partitionBy("doc_id", "digest").orderBy("start", "end", "kind")
    earlier = F.max(known["end"]).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(known["start"]).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    return (hits.filter(valid).withColumn("covered", (F.coalesce(earlier, F.lit(0)) > F.col("start"))
                                          | (F.coalesce(later, F.col("end")) < F.col("end")))
            .filter("kind is null or kind <> 'random' or not covered")
            .select("doc_id", "digest", "kind", "start", "end"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: s["span"]), ",")


def secrets_by_document(spark: SparkSession, tables: str) -> DataFrame:
    """Per document the number of secrets of each form, a digest of these spans, and all spans."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_pair_model(labelled_samples(docs)))
    order = F.array_position(F.array(*[F.lit(k) for k in (*PATTERNS, "random")]), F.col("kind"))
    span = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in PATTERNS]
    return (found.groupBy("doc_id", "digest")
            .agg(*counts, F.collect_list(F.when(F.col("kind").isin(list(PATTERNS)), span)).alias("base"),
                 F.collect_list(F.when(F.col("kind").isNotNull(), span)).alias("all"))
            .select("doc_id", *[f"n_{k}" for k in PATTERNS], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                    _listed(F.col("all")).alias("spans")))
