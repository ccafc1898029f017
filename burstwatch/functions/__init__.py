"""Column-level building blocks: JSON parsing, record encoding, time helpers."""
