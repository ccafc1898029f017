"""Structured Streaming versions of the detectors, with checkpointed state."""
