"""Structured Streaming jobs over arriving raw files.

The jobs use ``foreachBatch`` with a checkpoint location: the stream's offsets
say which files each micro-batch holds, and every batch writes only partitions
named by its batch id (dynamic partition overwrite), so a batch that is replayed
after a restart replaces its own earlier output instead of adding to it. No
row is lost or counted twice.
"""
