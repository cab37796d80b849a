"""Batch jobs. Each job composes operators, commits the result to a store and is safe to rerun."""
