"""Structured Streaming versions of the incremental jobs.

Each stream reads a Parquet table folder as files arrive, keeps its progress
and state in a checkpoint folder, and writes results so that a stopped and
restarted run neither loses nor doubles a row. Run functions take explicit
output and checkpoint paths; on a cluster these must be shared storage.
"""
