"""Generic table operators: per-key choice, insert-only deltas, ordered offsets."""
