"""postlake: ingest, clean and load social-media post records with Spark, in batch and as a stream.

Layers:

* `postlake.functions` - column functions (count parsing, placeholders, categories, tags).
* `postlake.sources` - the raw JSON lake, the message log and keyed tables.
* `postlake.operators` - DataFrame operators (dedup, anti join, slices, contract, sketches).
* `postlake.plans` - the batch jobs and reports, each a function of (spark, tables folder).
* `postlake.streaming` - the streaming jobs: durable batch numbering, insert-if-absent loads,
  archiving and streaming aggregates.
"""

__version__ = "0.1.0"
