"""Reusable DataFrame transformations. None of them modify stored tables."""
