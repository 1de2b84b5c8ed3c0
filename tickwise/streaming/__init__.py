"""The signal job as Structured Streaming queries.

Streams share every column expression with the batch jobs; only the
watermark, the exactly-once sinks and the per-symbol EMA state differ.
"""
