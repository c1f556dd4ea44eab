"""Structured Streaming versions of the load: file arrival, running counts, stateful numbering."""
