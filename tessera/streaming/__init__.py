"""Structured Streaming jobs: incremental dormitory loads and live rental reports.

Every job keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off, and writes through ``foreachBatch`` sinks that
are idempotent per batch id, so a batch replayed after a failure is not
applied twice.
"""
