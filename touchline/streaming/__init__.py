"""Structured Streaming jobs over arriving feed files.

Every job keeps its progress in a checkpoint folder and writes with
exactly-once effect: append-only outputs use the Parquet file sink (whose
commit log makes replays harmless), and outputs that replace earlier rows use
``foreachBatch`` with writes keyed by batch id or by dynamic partition
overwrite, so a replayed batch rewrites the same files.
"""
