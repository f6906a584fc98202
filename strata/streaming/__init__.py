"""Structured Streaming versions of the lake's jobs.

Each stream reads a table as files arriving in a folder, keeps its progress in a
checkpoint under the session's shared folder, and writes through ``foreachBatch`` into
tables whose final contents do not depend on how input is split into micro-batches.
"""
