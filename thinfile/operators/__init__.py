"""Skew-resistant DataFrame operators. None processes an entire group in a single task."""
