"""Structured Streaming jobs: the store kept current as rows arrive.

Every job reads its table as a file stream, checkpoints its progress and
state under its output location, and writes through ``foreachBatch`` with
outputs keyed by the micro-batch id, so a replayed micro-batch finds its
output already published and changes nothing (exactly-once effects).
"""
