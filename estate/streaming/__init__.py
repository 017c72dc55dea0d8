"""Structured Streaming jobs: bill and resident intake, running totals and hourly counts.

Every query keeps its progress (source offsets, deduplication and
aggregation state) in a checkpoint folder, so a stopped or failed query
resumes where it left off.  Outputs written from `foreachBatch` are keyed by
the micro-batch id and overwrite that batch's folder, so a batch replayed
after a failure replaces its own output instead of adding to it.
"""
