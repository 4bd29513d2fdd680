"""Readers and writers: the given tables, the arrival-time log and the compacted table."""
