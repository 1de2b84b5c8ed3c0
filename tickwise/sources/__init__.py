"""Readers and writers: stored tables, the tick topic, quote files, result tables."""
