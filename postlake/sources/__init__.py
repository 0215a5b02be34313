"""Sources and sinks: the raw JSON lake, the message log, and keyed tables."""

from postlake.sources.lake import (
    lake_lines,
    corrupt_lines,
    lake_rejects,
    read_json,
    read_lake_files,
    read_lake_records,
    split_corrupt,
)
from postlake.sources.messages import (
    decode_envelopes,
    message_rejects,
    reject_columns,
    with_payload,
    message_stream,
    parse_messages,
    read_messages,
    stream_glob,
)
from postlake.sources.tables import append_table, overwrite_table, range_predicates, read_table

__all__ = [
    "append_table", "decode_envelopes", "message_rejects", "reject_columns", "with_payload", "corrupt_lines", "lake_lines", "lake_rejects", "message_stream", "overwrite_table",
    "parse_messages", "range_predicates", "read_json", "read_lake_files", "read_lake_records", "read_messages",
    "read_table", "split_corrupt", "stream_glob",
]
