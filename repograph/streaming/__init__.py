"""Structured Streaming jobs that keep the published tables current.

All of them read archive files as they land in a folder, keep their progress
(and any aggregation state) in a checkpoint location, and write through
``foreachBatch`` into versioned tables keyed by the micro-batch id: a batch
replayed after a restart rewrites the same version instead of applying its
rows twice, so stops never lose or duplicate rows.
"""
