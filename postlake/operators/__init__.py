"""DataFrame -> DataFrame operators, composed with `df.transform` by the jobs in `postlake.plans`."""

from postlake.operators.relational import (
    dedup_by_key,
    distinct_rows,
    exclude_known,
    exclude_stored,
    first_by_key,
    keep_allowed,
    last_by_key,
    split_null_keys,
)
from postlake.operators.slicing import preview, sample_with_replacement, slice_rows, with_position

__all__ = [
    "dedup_by_key", "distinct_rows", "exclude_known", "exclude_stored", "first_by_key", "keep_allowed", "last_by_key", "preview",
    "sample_with_replacement", "slice_rows", "split_null_keys", "with_position",
]
