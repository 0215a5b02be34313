"""Filters, de-duplication and keyed exclusion.

De-duplication by key is an aggregate, not a window: Spark combines rows map-side
(partial aggregation) before the shuffle, so a key that holds a large share of all
rows reaches the final aggregate as one row per input partition instead of as one
huge group in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_allowed(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose column equals one of `values` exactly; NULL is dropped."""
    return df.filter(F.col(column).isin(list(values)))


def distinct_rows(df: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """Full-row distinct after dropping columns; NULLs compare equal."""
    return df.drop(*drop).distinct()


def _by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      F.struct(*rest).alias("_row"))
    return (df.groupBy(*keys).agg(pick(ranked).alias("_best"))
            .select(*keys, "_best._row.*").select(*df.columns))


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the lowest `order` values. NULL keys form one group."""
    return _by_key(df, keys, order, F.min)


def last_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the highest `order` values. NULL keys form one group."""
    return _by_key(df, keys, order, F.max)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key: any row without `order_by`, else the one with the lowest order values.

    NULL keys form one group, as in every Spark grouping.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    return first_by_key(df, keys, order_by)


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (keyed, null_keyed): a row is null-keyed when any key column is NULL."""
    any_null: Column = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return df.filter(~any_null), df.filter(any_null)


def exclude_stored(batch: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of a small `batch` whose keys a large `table` lacks.

    The keys that both hold are found first, so at most these rows of the table reach the anti
    join. Fill the cache of `batch` before, so that Spark plans from its real size.
    """
    held = table.select(*keys).join(batch.select(*keys), list(keys), "left_semi")
    return exclude_known(batch, held, keys)


def exclude_known(df: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `df` whose keys match no row of `known` (left anti equi-join).

    NULL keys never match, so they pass. Only the key columns of `known` are read, and
    no broadcast is forced: the known table grows without bound, so Spark (and AQE at
    run time) chooses the join from measured sizes.
    """
    keys = list(keys)
    return df.join(known.select(*keys), keys, "left_anti").select(*df.columns)
