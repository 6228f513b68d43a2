"""Table readers and writers. Caller-provided data is never overwritten or deleted."""
