"""Structured Streaming jobs that incrementally update tables as extracts and feeds arrive.

Records may be redelivered or arrive weeks late, and each must be counted exactly once. The jobs
therefore use no watermarks and produce the same result regardless of micro-batch boundaries.
"""
