"""Which page captures were on a URL list when they were fetched.

Lists change over time: entries are added and removed on known dates. Each entry becomes validity
intervals, and a capture is matched against the entries that were valid at its fetch time. An entry
names a host, which covers its subdomains, or a host with a path, which covers everything below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 16


def url_keys(url: Column) -> Column:
    """All list entries that would cover a URL: its host and parent domains, and the host with each leading path.

    Case and port, user name, query and fragment do not matter. A value without a host has no keys.
    """
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^:/?#]+)", 1)
    path = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    labels = F.split(F.regexp_replace(host, r"\.$", ""), r"\.")
    steps = F.filter(F.split(path, "/"), lambda step: step != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    paths = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.size(steps)),
        lambda k: F.concat_ws("/", F.array_join(labels, "."), F.array_join(F.slice(steps, 1, k), "/"))))
    return F.when(host != "", F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals (list, entry, valid_from, valid_to) from changes (list, entry, changed_at, listed).

    An entry is valid from a change that lists it until the next one that does not; valid_to is null
    while it stays. Of changes at one time, a removal decides. Changes without an entry or a time are
    ignored. Entries are compared in lower case, without a scheme or a closing slash.
    """
    entry = F.regexp_replace(F.lower("entry"), r"^[a-z][a-z0-9+.-]*://|/+$", "")
    at_once = (changes.select("list", entry.alias("entry"), "changed_at", "listed")
               .filter("entry <> '' and changed_at is not null and listed is not null")
               .groupBy("list", "entry", "changed_at").agg(F.bool_and("listed").alias("listed")))
    order = Window.partitionBy("list", "entry").orderBy("changed_at")
    turns = (at_once.withColumn("before", F.lag("listed").over(order))
             .filter(F.col("before").isNull() | (F.col("before") != F.col("listed"))))
    return (turns.withColumn("valid_to", F.lead("changed_at").over(order)).filter("listed")
            .select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def listed_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Per row of `captures` (page_id, url, fetched_at) the list entries that covered it when it was fetched.

    Returns page_id, fetched_at, blocked and entries, a sorted array of `list:entry`. A capture without a
    usable url or time is not blocked. Rows that repeat page_id and fetched_at give one row with the
    entries of all. Other columns are ignored.
    """
    # Few hosts have most captures, so the captures of a host are spread over several keys.
    intervals = validity_intervals(changes).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    keys = (captures.select("page_id", "fetched_at", F.explode_outer(url_keys(F.col("url"))).alias("entry"))
            .withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int")))
    valid = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    return (keys.join(intervals, ["entry", "salt"], "left")
            .groupBy("page_id", "fetched_at")
            .agg(F.array_sort(F.collect_set(F.when(valid, F.concat_ws(":", "list", "entry")))).alias("entries"))
            .select("page_id", "fetched_at", (F.size("entries") > 0).alias("blocked"), "entries"))
