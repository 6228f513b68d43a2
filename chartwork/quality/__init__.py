"""Data-quality checks. Each returns its violations, so valid data produces an empty result."""
