"""Ingestion and analytics for patients, practitioners, encounters, observations and prescriptions.

Every function accepts raw extracts. Unless documented otherwise, duplicate rows are counted once,
strings are compared exactly, and records are included regardless of status.
"""
