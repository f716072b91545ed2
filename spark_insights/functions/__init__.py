"""Column-expression helpers: dates, JSON payloads, text, statistics."""
