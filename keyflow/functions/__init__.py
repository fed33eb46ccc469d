"""Column expressions: line splitting, JSON payloads, times and wire forms."""
