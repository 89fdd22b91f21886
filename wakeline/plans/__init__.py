"""Batch jobs. Each job validates its input, composes operators and publishes the result to a folder."""
