"""Streaming jobs: durable batch numbering, insert-if-absent loads, archiving and aggregates."""

from postlake.streaming.ledger import batch_number, current_batch_number, grant_numbers
from postlake.streaming.load import insert_new, start_load

__all__ = ["batch_number", "current_batch_number", "grant_numbers", "insert_new", "start_load"]
