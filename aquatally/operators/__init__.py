"""Reusable DataFrame transformations for building jobs, parameterized by column name."""
